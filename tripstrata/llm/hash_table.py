"""A read-only map from 64-bit hashes to numeric rows, stored as sorted arrays that workers memory-map.

Each shard is an Arrow file written by a single task. The table never passes through the driver, and a worker only
loads the pages it accesses, which are shared with the other workers on the same machine.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm import files
from tripstrata.llm.arrays import change_mask, hash_rows, to_list_array, stable_argsort
from tripstrata.llm.corpus import run_for_side_effects
from tripstrata.sources.storage import Folder

MAX_MAPPED_SHARDS = 16_384

# Describes a model and its tables. It is the last file written to the model's folder.
METADATA_FILE = "model.json"

_HALF_HASH_BITS = np.uint64(32)

# The minimum key count at which interpolation search pays off, and the search radius around each estimated
# position. Nearly all keys fall within that radius.
_MANY_KEYS, _REACH = 512, 16


class _Shard(NamedTuple):
    """Sorted hashes, split into upper halves and remaining bits, with a dictionary (``palette``) of distinct value rows.

    Most keys share the same values, such as a count of one, so the encoding is sparse. ``unusual`` holds the positions
    of the other keys and ``codes`` their dictionary indices. A final sentinel entry, positioned past the last key,
    holds the default code.
    """

    heads: np.ndarray
    tails: np.ndarray
    unusual: np.ndarray
    codes: np.ndarray
    palette: np.ndarray

    def values_at(self, positions: np.ndarray) -> np.ndarray:
        sparse_idx = _interpolation_search(
            self.unusual, positions.astype(self.unusual.dtype)
        )
        return self.palette.take(
            self.codes[np.where(self.unusual[sparse_idx] == positions, sparse_idx, -1)],
            axis=0,
        )


@dataclass(frozen=True)
class HashTable:
    """The location and layout of a sharded hash table.

    The lower half of a hash modulo the shard count selects the shard. ``tail_bits`` bits of the quotient are stored
    with the upper half: 32 preserves the full hash, while 16 gives a false positive rate of about four per billion
    for a shard of one million keys.
    """

    folder: str
    shards: int
    tail_bits: int = 32

    @classmethod
    def load(cls, spark: SparkSession, parent: Folder, metadata: dict) -> HashTable:
        """Load a table from its metadata. The path is resolved under ``parent``, so a model can be moved or copied."""
        table = cls(
            **metadata | {"folder": parent / posixpath.basename(metadata["folder"])}
        )
        table.distribute(spark)
        return table

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint32) % np.uint32(self.shards)).astype(
            np.min_scalar_type(self.shards)
        )

    def write_shard(self, shard_id: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write all of a shard's keys and values. ``values`` is ``uint64`` or ``float64``, with one row per field.

        Every shard must be written, even if empty. The write is idempotent, so task retries are safe.
        """
        heads, tails = self._split(keys)
        order = stable_argsort(heads.astype(np.uint64) << _HALF_HASH_BITS | tails)
        encoded = pa.array(hash_rows(values.view(np.uint64))[order]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        source_idx = np.zeros(len(encoded.dictionary), np.int64)
        source_idx[codes] = order
        default_code = np.bincount(codes, minlength=1).argmax()
        positions = np.append(np.flatnonzero(codes != default_code), len(codes))
        sparse = (
            positions,
            np.append(codes, default_code)[positions],
            values[:, source_idx].T.ravel(),
        )
        columns = [
            to_list_array(arr, [0, len(arr)])
            for arr in (heads[order], tails[order], *map(_downcast, sparse))
        ]
        batch = pa.record_batch([*columns, [len(values)]], [*_Shard._fields, "fields"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        files.write_atomic(f"{self.folder}/{shard_id}.arrow", sink.getvalue())

    def write(self, rows: DataFrame) -> None:
        """Write a DataFrame of ``key`` followed by value columns, stored as doubles, and distribute it to executors."""

        def write_group(group_key: tuple, group: pa.Table) -> pa.Table:
            keys, *values = (
                column.to_numpy()
                for column in group.drop_columns("shard").drop_null().columns
            )
            self.write_shard(
                group_key[0].as_py(), keys.view(np.uint64), np.array(values, np.float64)
            )
            return pa.table({"keys": [len(keys)]})

        sharded = rows.withColumn(
            "shard", F.col("key").bitwiseAND(0xFFFFFFFF) % self.shards
        )
        all_shards = rows.sparkSession.range(self.shards, numPartitions=1).toDF("shard")
        grouped = sharded.unionByName(all_shards, allowMissingColumns=True).groupBy(
            "shard"
        )
        run_for_side_effects(grouped.applyInArrow(write_group, "keys long"))
        self.distribute(rows.sparkSession)

    def distribute(self, spark: SparkSession) -> None:
        """Copy a fully written table to the executors, unless they can memory-map it from a mounted path."""
        if not files.mounted_path(self.folder):
            spark.sparkContext.addFile(self.folder, recursive=True)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the values for ``keys`` as doubles, with one row per field. Missing keys yield 0."""
        # Probe each shard in ascending key order so that its pages are read once, sequentially.
        shard_ids = self.shard_of(keys)
        order = stable_argsort(
            shard_ids.astype(np.uint64) << _HALF_HASH_BITS | keys >> _HALF_HASH_BITS
        )
        shard_ids, (heads, tails) = shard_ids[order], self._split(keys[order])
        values = np.zeros((len(keys), self._open(0).palette.shape[1]))
        for start, end in pairwise(
            [*np.flatnonzero(change_mask(shard_ids)).tolist(), len(keys)]
        ):
            shard = self._open(shard_ids[start])
            pending = np.arange(start, end)
            pos = _interpolation_search(shard.heads, heads[start:end])
            while len(pending) and len(shard.heads):
                same_head = (pos < len(shard.heads)) & (
                    shard.heads.take(pos, mode="clip") == heads[pending]
                )
                pending, pos = pending[same_head], pos[same_head]
                hit = shard.tails[pos] == tails[pending]
                _as_row_view(values)[order[pending[hit]]] = _as_row_view(
                    shard.values_at(pos[hit]).astype(np.float64)
                )
                pending, pos = pending[~hit], pos[~hit] + 1
        return values.T

    def values_in(self, shard_id: int, field: int) -> np.ndarray:
        """Return the value of ``field`` for every key in a shard."""
        shard = self._open(shard_id)
        codes = np.full(len(shard.heads), shard.codes[-1])
        codes[shard.unusual[:-1]] = shard.codes[:-1]
        return shard.palette[:, field][codes]

    def _open(self, shard_id: int) -> _Shard:
        folder = files.mounted_path(self.folder) or SparkFiles.get(
            posixpath.basename(self.folder)
        )
        return _mmap_shard(f"{folder}/{shard_id}.arrow")

    def _split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tails = keys.astype(np.uint32) // np.uint32(self.shards)
        return (keys >> _HALF_HASH_BITS).astype(np.uint32), tails.astype(
            f"uint{self.tail_bits}"
        )


def _interpolation_search(values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Equivalent to ``np.searchsorted``, but with fewer reads for uniformly distributed values such as hashes."""
    if min(len(values), len(queries)) < _MANY_KEYS:
        return np.searchsorted(values, queries)
    density = len(values) / (int(values[-1]) + 1)
    targets = queries.astype(np.float64)
    estimate = targets * density
    for _ in range(2):
        estimate += (
            targets - values.take(estimate.astype(np.intp), mode="clip")
        ) * density
    pos = np.clip(estimate.astype(np.intp) - _REACH, 0, len(values) - 2 * _REACH)
    step = 2 * _REACH
    while step := step // 2:
        pos += (values[pos + (step - 1)] < queries) * step
    missed = np.flatnonzero((values[pos] < queries) | (values[pos - 1] >= queries))
    pos[missed] = np.searchsorted(values, queries[missed])
    return pos


def _as_row_view(values: np.ndarray) -> np.ndarray:
    """Return a view with one element per row, which NumPy copies much faster than multi-element rows."""
    return values.view(f"V{values.itemsize * values.shape[1]}")[:, 0]


def _downcast(values: np.ndarray) -> np.ndarray:
    return (
        values
        if values.dtype.kind == "f"
        else values.astype(np.min_scalar_type(values.max(initial=0)))
    )


@lru_cache(MAX_MAPPED_SHARDS)
def _mmap_shard(path: str) -> _Shard:
    with pa.memory_map(path) as source:
        *columns, num_fields = pa.ipc.open_file(source).get_batch(0).columns
    *arrays, palette = (column.flatten().to_numpy() for column in columns)
    return _Shard(*arrays, palette.reshape(-1, num_fields[0].as_py()))
