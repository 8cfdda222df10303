"""Represent the min-hashes of all long subsequences of a text as a few intervals (Peng, Wang and Deng, 2023).

In the Cartesian tree of a text's token hashes, each node holds the minimum of its subtree. Every subsequence that lies
within the subtree and contains that token therefore has the same min-hash, and one *compact window* represents them
all. A text of n tokens has about 2n/w windows of at least w tokens per hash function.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tripstrata.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    hash_rows,
    parent_indices,
    concat_ranges,
)

# Multiplying by an odd number permutes 32-bit positions, and multiplying by its modular inverse recovers them.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 2**32))
_HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)


class Windows(NamedTuple):
    """Compact windows: every subsequence of ``left:right`` that contains ``centre`` has its min-hash at ``centre``."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


class Signatures(NamedTuple):
    """Band signatures, each shared by the minimum-width subsequences that start from ``first`` through ``last``."""

    value: np.ndarray
    first: np.ndarray
    last: np.ndarray


def compact_windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> Windows:
    """Return the subtrees of each text's Cartesian tree that span at least ``width`` tokens, in text order.

    Hashes are compared by their upper 32 bits. All trees are built together, level by level. Ties are broken
    pseudo-randomly, which keeps the tree shallow even for a text that repeats a single phrase.
    """
    ranks = np.zeros(len(hashes) + 1, np.uint64)
    ranks[:-1] = (
        hashes & _HIGH_32_MASK
        | np.arange(len(hashes), dtype=np.uint32) * _HASH_MULTIPLIER
    )
    subtrees = np.column_stack([offsets[:-1], offsets[1:]])
    levels = [np.zeros((0, 4), np.int64)]
    while len(subtrees := subtrees[subtrees[:, 1] - subtrees[:, 0] >= width]):
        minima = np.minimum.reduceat(ranks[: subtrees[-1, 1] + 1], subtrees.ravel())[
            ::2
        ]
        centres = minima.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE
        levels.append(
            np.column_stack([subtrees[:, 0], centres, centres + 1, subtrees[:, 1]])
        )
        subtrees = levels[-1].reshape(-1, 2)
    left, centre, _, right = np.concatenate(levels).T
    order = np.argsort(centre)
    return Windows(left[order], centre[order], right[order])


def band_signatures(
    tokens: np.ndarray, offsets: np.ndarray, width: int, band: int, hashes: int
) -> Signatures:
    """Compute an LSH band's signatures by intersecting the start-position intervals of its hash functions' windows."""
    multipliers = hash_rows([np.full(hashes, band), np.arange(hashes)]) | np.uint64(1)
    trees = [
        compact_windows(tokens * multiplier, offsets, width)
        for multiplier in multipliers
    ]
    tree_starts = [np.maximum(tree.left, tree.centre - width + 1) for tree in trees]
    # Each tree's start positions are already sorted, so a stable sort only has to merge them.
    starts = np.concatenate(tree_starts)
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    tree_ids = parent_indices(lengths_to_offsets(list(map(len, tree_starts))))[order]
    group_ends = np.flatnonzero(np.roll(change_mask(starts), -1))
    first = starts[group_ends]
    window_ids = [np.cumsum(tree_ids == i)[group_ends] - 1 for i in range(hashes)]
    minima = [
        tokens[tree.centre][idx] for tree, idx in zip(trees, window_ids, strict=True)
    ]
    ends = [
        np.minimum(tree.centre, tree.right - width)[idx]
        for tree, idx in zip(trees, window_ids, strict=True)
    ]
    signatures = hash_rows([np.full(len(first), band), *minima])
    run_starts = np.flatnonzero(
        change_mask(signatures, parent_indices(np.searchsorted(first, offsets)))
    )
    return Signatures(
        signatures[run_starts],
        first[run_starts],
        np.maximum.reduceat(np.min(ends, axis=0), run_starts),
    )


def full_signatures(tokens: np.ndarray, offsets: np.ndarray, width: int) -> Signatures:
    """Compute signatures over all tokens of each minimum-width subsequence, the limit of increasing the band size."""
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    prefix_sums = np.cumsum(np.append(np.uint64(0), tokens))
    return Signatures(prefix_sums[starts + width] - prefix_sums[starts], starts, starts)
