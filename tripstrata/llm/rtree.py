"""A packed R-tree over count vectors, used to find candidate sets that may meet a Jaccard similarity threshold."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from tripstrata.llm.arrays import parent_indices

FANOUT = 8
MIN_GROUPS, MAX_GROUPS = 16, 4096


def build_count_vectors(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return one vector per set of hashed tokens, holding its token count in each hash bucket.

    The sum of two vectors' element-wise minima is an upper bound on the overlap of their sets. With about as many
    buckets as tokens per set, the bound is close to the true overlap of similar sets.
    """
    n_sets = len(bounds) - 1
    n_buckets = min(max(len(tokens) // n_sets, MIN_GROUPS), MAX_GROUPS)
    counts = np.bincount(
        parent_indices(bounds) * n_buckets + tokens % n_buckets,
        minlength=n_sets * n_buckets,
    )
    return counts.astype(np.min_scalar_type(counts.max())).reshape(n_sets, n_buckets)


class RTree:
    """Each node stores its minimum set size and its bounding box's upper corner, the only one that bounds overlap."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = _compute_packing_order(points, np.arange(len(points)))
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > 1:
            corners, min_sizes = self._levels[0]
            nodes = np.arange(0, len(min_sizes), FANOUT)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(corners, nodes),
                    np.minimum.reduceat(min_sizes, nodes),
                ),
            )

    def search(self, point: np.ndarray, size: int, threshold: Fraction) -> np.ndarray:
        """Return the indices of sets whose Jaccard similarity to the query set may reach ``threshold``."""
        nodes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            max_overlap = np.minimum(corners[nodes], point).sum(axis=1, dtype=np.int64)
            nodes = nodes[
                meets_jaccard_threshold(max_overlap, size + min_sizes[nodes], threshold)
            ]
        return self._order[nodes]


def meets_jaccard_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Check whether intersection over union is at least ``threshold``, using integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _compute_packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Recursively bisect the points along their widest dimension so that nearby points share a node."""
    if len(indices) <= FANOUT:
        return indices
    split_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _compute_packing_order(points, indices[:split]),
            _compute_packing_order(points, indices[split:]),
        ]
    )
