"""Vectorised search for similar spans in pairs of shingle sequences.

The sequences are concatenated, with the two sequences of each pair adjacent. A *part* holds one span from each
sequence of a pair, so an array of parts has the axes (part, side, start/end).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tripstrata.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    parent_indices,
    concat_ranges,
    row_sums,
    stable_argsort,
)

# Splitting one side duplicates the other, so parts are processed in batches to keep the working arrays small.
SHINGLES_AT_ONCE = 262_144


class SimilarSpans(NamedTuple):
    """Matching parts, their pair indices (``pairs``), and the parts trimmed to their outermost ``shared`` shingles."""

    pairs: np.ndarray
    parts: np.ndarray
    shared: np.ndarray
    similarity: np.ndarray


def find_similar_spans(
    shingles: np.ndarray, offsets: np.ndarray, width: int, threshold: float
) -> Iterator[SimilarSpans]:
    """Trim each pair of sequences to its shared shingles, and split at the widest gap until the parts match.

    A match has at least ``width`` shingles per side, no gap that wide, and Jaccard similarity >= ``threshold``.
    """
    occurrences = _Occurrences(shingles, offsets)
    full_spans = np.column_stack([offsets[:-1], offsets[1:]]).reshape(-1, 2, 2)
    pending = full_spans[_lengths(full_spans).min(axis=1) >= width]
    while len(pending):
        batch_end = np.searchsorted(
            np.cumsum(_lengths(pending).sum(axis=1)), SHINGLES_AT_ONCE
        )
        parts, pending = np.split(pending, [batch_end + 1])
        positions, counts = occurrences.shared(parts)
        is_candidate = counts.min(axis=1) >= max(threshold * width, 1)
        parts, positions, side_offsets = (
            parts[is_candidate],
            positions[np.repeat(is_candidate, counts.sum(axis=1))],
            lengths_to_offsets(counts[is_candidate]),
        )
        pairs = np.searchsorted(offsets[::2], parts[:, 0, 0], "right") - 1
        shared = np.column_stack(
            [positions[side_offsets[:-1]], positions[side_offsets[1:] - 1] + 1]
        ).reshape(-1, 2, 2)
        widened = _widen_spans(shared, width, full_spans[pairs, :, 1])
        gaps, split_points = (
            array.reshape(-1, 2) for array in _widest_gaps(positions, side_offsets)
        )

        similarity = np.full(len(parts), -np.inf)
        within_gap_limit = gaps.max(axis=1) < width
        similarity[within_gap_limit] = occurrences.similarity(widened[within_gap_limit])
        is_match = similarity >= threshold
        yield SimilarSpans(
            pairs[is_match], widened[is_match], shared[is_match], similarity[is_match]
        )

        # Break ties between equal gaps by splitting at the one further into its sequence.
        priorities = gaps * len(shingles) + split_points - full_spans[pairs, :, 0]
        to_split = np.flatnonzero(~is_match & gaps.any(axis=1))
        side = (priorities[to_split, 1] >= priorities[to_split, 0]).astype(np.intp)
        pending = np.concatenate(
            [
                *_split_spans(parts[to_split], side, split_points[to_split, side]),
                pending,
            ]
        )


class _Occurrences:
    """Index of each shingle's first position in the opposite sequence and previous position in its own; -1 if none.

    A shingle that repeats within a sequence has a positive ID there, and its repeats are sorted by ID and position.
    """

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        order = stable_argsort(shingles)
        shingles = shingles[order]
        sequence_ids = parent_indices(offsets)[order]
        is_first = change_mask(shingles, sequence_ids)
        group_ids = np.cumsum(is_first)
        first_positions = np.append(-1, order[is_first])
        right_ids = group_ids[is_first & ~change_mask(shingles, sequence_ids >> 1)]
        opposite = np.full(len(first_positions), -1)
        opposite[right_ids - 1], opposite[right_ids] = (
            first_positions[right_ids],
            first_positions[right_ids - 1],
        )
        self._opposite, self._previous = np.full((2, len(order)), -1)
        self._opposite[order] = opposite[group_ids]

        repeats = np.flatnonzero(~is_first)
        self._number = np.zeros_like(order)
        previous_positions = order[repeats - 1]
        repeat_positions = order[repeats]
        group_ids = group_ids[repeats] * len(order)
        self._previous[repeat_positions], self._number[previous_positions] = (
            previous_positions,
            group_ids,
        )
        self._repeats = np.append(group_ids + repeat_positions, np.iinfo(np.int64).max)

    def shared(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of shingles that also occur on the other side, and their count per side."""
        lengths = _lengths(parts).ravel()
        positions = concat_ranges(parts[:, :, 0].ravel(), lengths)
        is_shared = self._stand_in(positions, parts[:, ::-1].reshape(-1, 2), lengths)
        return positions[is_shared], row_sums(
            is_shared, lengths_to_offsets(lengths)
        ).reshape(-1, 2)

    def similarity(self, parts: np.ndarray) -> np.ndarray:
        """Compute the Jaccard similarity between the two sides of each part."""
        (positions, left_counts), (_, right_counts) = self._distinct(
            parts[:, 0]
        ), self._distinct(parts[:, 1])
        intersection = row_sums(
            self._stand_in(positions, parts[:, 1], left_counts),
            lengths_to_offsets(left_counts),
        )
        return intersection / (left_counts + right_counts - intersection)

    def _distinct(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first position of each distinct shingle in each span, and the distinct count per span."""
        lengths = _lengths(spans)
        positions = concat_ranges(spans[:, 0], lengths)
        is_first = self._previous[positions] < np.repeat(spans[:, 0], lengths)
        return positions[is_first], row_sums(is_first, lengths_to_offsets(lengths))

    def _stand_in(
        self, positions: np.ndarray, spans: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Check whether shingles occur in spans of the opposite sequence. Span i applies to ``counts[i]`` positions."""
        start = np.repeat(spans[:, 0], counts)
        end = np.repeat(spans[:, 1], counts)
        matches = self._opposite[positions]
        before_start = np.flatnonzero((matches >= 0) & (matches < start))
        before_start = before_start[self._number[matches[before_start]] > 0]
        group_ids = self._number[matches[before_start]]
        matches[before_start] = (
            self._repeats[
                np.searchsorted(self._repeats, group_ids + start[before_start])
            ]
            - group_ids
        )
        return (start <= matches) & (matches < end)


def _lengths(spans: np.ndarray) -> np.ndarray:
    return spans[..., 1] - spans[..., 0]


def _widen_spans(spans: np.ndarray, width: int, limits: np.ndarray) -> np.ndarray:
    """Widen spans to at least ``width``, extending the end up to ``limits`` and the start by the remainder."""
    ends = np.minimum(np.maximum(spans[..., 1], spans[..., 0] + width), limits)
    return np.stack([np.minimum(spans[..., 0], ends - width), ends], axis=-1)


def _widest_gaps(
    positions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each row's widest gap and the position after it. Ties resolve to the middle gap."""
    gaps = np.diff(positions, prepend=0) - 1
    gaps[offsets[:-1]] = 0
    max_gaps = np.maximum.reduceat(gaps, offsets[:-1])
    tie_indices = np.flatnonzero(gaps == np.repeat(max_gaps, np.diff(offsets)))
    tie_offsets = np.searchsorted(tie_indices, offsets)
    return max_gaps, positions[tie_indices[(tie_offsets[:-1] + tie_offsets[1:]) // 2]]


def _split_spans(
    parts: np.ndarray, sides: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split one side of each part, returning the parts before and after the split point."""
    before = parts.copy()
    after = parts.copy()
    indices = np.arange(len(parts))
    before[indices, sides, 1] = after[indices, sides, 0] = split_points
    return before, after
