"""NumPy helpers for ragged arrays, stored as flat values in which ``offsets[i]:offsets[i + 1]`` selects row i."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start .. start + length - 1`` of every range."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def max_bit_length(values: np.ndarray) -> int:
    """Return the bit length of the largest value in an array of non-negative integers."""
    return int(values.max(initial=0)).bit_length()


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``uint64`` keys.

    ``sort`` is several times faster than ``argsort``, so each key's index is packed into its low bits. If truncating
    keys to make room leaves them out of order, a second pass over the nearly sorted keys corrects it.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(max_bit_length(keys) + index_bits - 64, 0)
    packed = keys >> np.uint64(dropped_bits)
    packed <<= np.uint64(index_bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= np.uint64(2**index_bits - 1)
    order = packed.view(np.int64)
    if dropped_bits and ((nearly_sorted := keys[order])[1:] < nearly_sorted[:-1]).any():
        return order[np.argsort(nearly_sorted, kind="stable")]
    return order


def group_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and the start offset of each distinct key in that order."""
    order = stable_argsort(keys)
    return order, np.flatnonzero(change_mask(keys[order]))


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row over integer columns. The hash depends on column order."""
    state = GOLDEN_RATIO_64
    for column in columns:
        state = state + column.astype(np.uint64, copy=False)
        for shift in (32, 29):
            state *= GOLDEN_RATIO_64
            state ^= state >> np.uint64(shift)
    return state


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )
