"""Measure cost by function call count, which, unlike wall-clock time, is reproducible across machines."""

from __future__ import annotations

import cProfile
import pstats
from collections.abc import Callable


def count_function_calls(func: Callable[[], object]) -> int:
    """Count the function calls made while running ``func``. A vectorized NumPy operation counts as one call."""
    profile = cProfile.Profile()
    profile.runcall(func)
    return pstats.Stats(profile).total_calls
