"""Streaming Viterbi segmentation of characters into vocabulary pieces, buffering only the unresolved suffix.

For each boundary, the search stores the last piece of the best path to it as a backpointer. A later piece can start
at most the maximum piece length back, so only the paths to those boundaries survive. Once all survivor paths
converge on one boundary, everything before it is final and is emitted and dropped from the buffer.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

STEP_CACHE_SIZE = 60_000

# A unigram model scores an unknown character as its lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0

# The last piece of the best path to a boundary, and that path's score.
Step = tuple[str, float]


class StreamingViterbi(ABC):
    """Base class for the search; subclasses define which path is best. Any single character is a valid piece."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._prefixes = {
            piece[:length] for piece in scores for length in range(len(piece) + 1)
        }
        self._advance = lru_cache(STEP_CACHE_SIZE)(self._match)
        self.longest = max(map(len, scores))

    @abstractmethod
    def _best(self, candidates: tuple[str, ...], window: list[Step]) -> Step:
        """Select the best piece ending at the current position. Each starts at the boundary ``window[-len(piece)]``."""

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path, checking the survivor paths for convergence whenever the window fills."""
        window = [("", 0.0)]
        prefix = ""
        capacity = self.longest
        advance, select_best = self._advance, self._best
        for character in characters:
            prefix, candidates = advance(prefix + character)
            window.append(select_best(candidates, window))
            if len(window) > capacity:
                convergence_point = _find_convergence_point(window, len(prefix))
                yield from _backtrack(window, convergence_point)
                del window[:convergence_point]
                capacity = max(self.longest, 2 * len(window))
        yield from _backtrack(window, len(window) - 1)

    def _match(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix of ``text`` that can start a piece, and all suffix pieces, longest first."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        candidates = tuple(
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        )
        return (
            next(suffix for suffix in suffixes if suffix in self._prefixes),
            candidates,
        )


class UnigramViterbi(StreamingViterbi):
    """Unigram segmentation: scores are log-probabilities, and the best path maximizes their sum."""

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY

    def _best(self, candidates: tuple[str, ...], window: list[Step]) -> Step:
        path_scores = [
            window[-len(piece)][1] + self._scores.get(piece, self._unknown)
            for piece in candidates
        ]
        return candidates[path_scores.index(max(path_scores))], max(path_scores)


class MergeViterbi(StreamingViterbi):
    """Byte-pair encoding (BPE) segmentation: scores are merge ranks, and the best path is the one BPE produces.

    Summing ranks would produce different token ids from those the model was trained with. Instead, this relies on a
    sequence being a valid BPE encoding if and only if every adjacent pair is the BPE encoding of its own characters
    (Berglund and van der Merwe, 2023). Each transition is therefore either zero-cost or invalid, and exactly one path
    reaches each boundary.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._may_follow = lru_cache(STEP_CACHE_SIZE)(self._survives_merging)

    def _best(self, candidates: tuple[str, ...], window: list[Step]) -> Step:
        for piece in candidates[:-1]:
            if self._may_follow(window[-len(piece)][0], piece):
                return piece, 0.0
        return candidates[-1], 0.0

    def _survives_merging(self, left: str, right: str) -> bool:
        parts, scores = list(left + right), self._scores
        while merges := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in scores
        ]:
            i = min(merges)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == [left, right] if left else parts == [right]


def _find_convergence_point(window: list[Step], lookback: int) -> int:
    """Return the last boundary shared by the paths to all boundaries within ``lookback`` of the window's end."""
    survivors = set(range(max(len(window) - 1 - lookback, 0), len(window)))
    while len(survivors) > 1:
        latest = max(survivors)
        survivors.remove(latest)
        survivors.add(latest - len(window[latest][0]))
    return survivors.pop()


def _backtrack(window: list[Step], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(window[boundary][0])
        boundary -= len(pieces[-1])
    return pieces[::-1]
