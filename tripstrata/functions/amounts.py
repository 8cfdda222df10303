"""Sums, ratios and rounding of amounts that are stored as doubles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Adding this and truncating rounds exact halves up without rounding up any smaller fraction.
JUST_UNDER_HALF = math.nextafter(0.5, 0)


def hundredths_sql(amount: str) -> str:
    """Return SQL that scales an amount by 100, giving an exact integer if it has at most two decimals.

    Doubles add integers exactly up to 2**53. A sum of hundredths is therefore independent of row order
    and partitioning, whereas a plain sum of billions of fares drifts by cents. Other values, including
    NaN and infinities, are scaled without rounding.
    """
    rounded = f"rint({amount} * 100)"
    return f"if({rounded} / 100 = {amount}, {rounded}, {amount} * 100)"


def sum_hundredths(amount: str) -> Column:
    """Sum an amount exactly in hundredths, ignoring nulls. The result is null if there are no values."""
    return F.expr(f"sum({hundredths_sql(amount)})")


def from_hundredths(value: Column) -> Column:
    """Convert hundredths to an amount with two decimals, rounding half away from zero."""
    return F.round(value) / 100


def money_sum(amount: str) -> Column:
    """Sum an amount to the cent, ignoring nulls. The result is null if there are no values."""
    return from_hundredths(sum_hundredths(amount))


def two_decimals(value: Column) -> Column:
    """Round to two decimals by rounding the scaled double half away from zero."""
    return from_hundredths(value * 100)


def two_decimals_sql(value: str) -> str:
    """Return the SQL equivalent of :func:`two_decimals`, for use in a view."""
    return f"round(({value}) * 100) / 100"


def whole_cents_sql(amount: str) -> str:
    """Return SQL that converts to integer cents, rounding half away from zero; null if not a valid ``bigint``.

    Intended for per-row use: unlike ``round``, it does not allocate a decimal object.
    """
    return f"try_cast({amount} * 100 + signum({amount}) * {JUST_UNDER_HALF}D AS bigint)"


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return F.try_divide(numerator.cast("double"), denominator)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above every number."""
    return F.abs(value) < float("inf")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def sum_where(condition: Column, value: Column) -> Column:
    """Sum a value over the rows matching a condition, returning 0 if none match."""
    return F.sum(F.when(condition, value).otherwise(0))
