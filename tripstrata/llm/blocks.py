"""Shuffle large numbers of small integer records as a few compressed rows.

Each row in a Spark shuffle costs tens of bytes and about a microsecond, which is too expensive for one record per word
of a corpus. Each task therefore packs all its records for a *bin* (a logical partition) into one *block*, and Spark
groups the blocks by bin. Records are stored in two-dimensional ``uint64`` arrays with one row per field.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm.arrays import (
    max_bit_length,
    change_mask,
    group_by_key,
    hash_rows,
    stable_argsort,
)
from tripstrata.settings import Setting

# Maximum number of blocks that a task splits its records into.
FAN_OUT = Setting("spark.tripstrata.blockFanOut", 512)

BLOCK_DDL = "bin int, block binary"
BLOCK_SCHEMA = pa.schema([("bin", pa.int32()), ("block", pa.binary())])

# Block header: record count and field count.
_HEADER = struct.Struct("<IB")

# Byte planes are skewed but not repetitive, so encoding short matches costs more than it saves.
_ENTROPY_CODING = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_FAST, min_match=7, hash_log=6
)


def make_records(*fields: np.ndarray | int) -> np.ndarray:
    """Stack fields into a record array, broadcasting any scalars."""
    return np.stack(np.broadcast_arrays(*fields), dtype=np.uint64, casting="unsafe")


def sum_by_key(records: np.ndarray, num_key_fields: int) -> np.ndarray:
    """Group records by their first ``num_key_fields`` fields and sum the remaining fields."""
    order, starts = group_by_key(hash_rows(records[:num_key_fields]))
    merged = np.zeros((len(records), len(starts)), records.dtype)
    merged[:num_key_fields] = records[:num_key_fields].take(order[starts], axis=1)
    for field in num_key_fields + np.flatnonzero(
        records[num_key_fields:].max(axis=1, initial=0)
    ):
        np.add.reduceat(records[field].take(order), starts, out=merged[field])
    return merged


def pack(bins: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``BLOCK_DDL`` row per non-empty bin. Record order is not preserved.

    Each block is sorted by its first field, which is delta-encoded. Fields are compressed by byte plane (the bytes
    of equal significance), and all-zero high-order planes are omitted.
    """
    order = _block_order(bins, records[0])
    starts = np.flatnonzero(change_mask(bins[order]))
    deltas = np.diff(records[0][order], prepend=np.uint64(0))
    deltas[starts] = records[0][order[starts]]
    fields = [
        _byte_planes(deltas),
        *(_byte_planes(field, order) for field in records[1:]),
    ]
    widths = bytes(map(len, fields))
    planes = [plane for field in fields for plane in field]
    compressor = zstandard.ZstdCompressor(compression_params=_ENTROPY_CODING)
    blocks = []
    for start, end in pairwise([*starts.tolist(), len(order)]):
        stream = compressor.compressobj((end - start) * len(planes))
        parts = [
            stream.compress(p[start:end])
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for p in planes
        ]
        blocks.append(
            b"".join(
                [_HEADER.pack(end - start, len(fields)), widths, *parts, stream.flush()]
            )
        )
    return pa.record_batch(
        [bins[order[starts]].astype(np.int32), blocks], schema=BLOCK_SCHEMA
    )


def unpack_blocks(blocks: pa.Table, num_fields: int) -> np.ndarray:
    """Decode ``BLOCK_DDL`` rows into a single record array."""
    packed = blocks["block"].drop_null().to_pylist()
    counts = [_HEADER.unpack_from(block)[0] for block in packed]
    records = np.zeros((num_fields, sum(counts)), "<u8")
    byte_view = records.view(np.uint8).reshape(num_fields, sum(counts), 8)
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    for block, count in zip(packed, counts, strict=True):
        widths = block[_HEADER.size : _HEADER.size + num_fields]
        body = block[_HEADER.size + num_fields :]
        planes = iter(
            np.frombuffer(decompressor.decompress(body), np.uint8).reshape(
                sum(widths), count
            )
        )
        block_slice = slice(start, start + count)
        for field, width in enumerate(widths):
            for byte_idx in range(width):
                byte_view[field, block_slice, byte_idx] = next(planes)
        np.cumsum(records[0, block_slice], out=records[0, block_slice])
        start += count
    return records


@dataclass(frozen=True)
class Exchange:
    """Shuffles records into ``bins`` logical partitions.

    With a very large number of bins, a task would have only one or two records for each. Records are then routed to
    bin ranges first, and further shuffle stages merge and split each range's blocks, so blocks stay large at any scale.
    """

    bins: int
    fan_out: int

    @classmethod
    def over(cls, spark: SparkSession, num_bins: int) -> Exchange:
        return cls(num_bins, max(FAN_OUT.of(spark), 2))

    def send(self, bins: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
        """Pack a task's records into map-side output blocks, given each record's destination bin."""
        return _pack_bin_ranges(bins.astype(np.int64), records, self._range_sizes()[0])

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Split the blocks from :meth:`send` until each belongs to a single bin."""
        for size, next_size in pairwise(self._range_sizes()):
            blocks = _split_bin_ranges(blocks, size, next_size)
        return blocks

    def per_bin(
        self,
        blocks: DataFrame,
        func: Callable[[int, pa.Table], Iterable[pa.RecordBatch]],
    ) -> DataFrame:
        """Shuffle blocks, call ``func`` once per bin (including empty bins) and return the blocks it yields."""

        def process_bin(key: tuple, table: pa.Table) -> pa.Table:
            return pa.Table.from_batches(func(key[0].as_py(), table), BLOCK_SCHEMA)

        all_bins = blocks.sparkSession.range(self.bins, numPartitions=1).select(
            F.col("id").cast("int"), F.lit(None)
        )
        return (
            self.deliver(blocks)
            .union(all_bins)
            .groupBy("bin")
            .applyInArrow(process_bin, BLOCK_DDL)
        )

    def _range_sizes(self) -> list[int]:
        sizes = [1]
        while sizes[0] * self.fan_out < self.bins:
            sizes.insert(0, sizes[0] * self.fan_out)
        return sizes


def _pack_bin_ranges(
    bins: np.ndarray, records: np.ndarray, size: int
) -> pa.RecordBatch:
    """Pack one block per range of ``size`` bins. If ``size > 1``, append the bin's offset in its range as a field."""
    return (
        pack(bins, records)
        if size == 1
        else pack(bins // size, make_records(*records, bins % size))
    )


def _split_bin_ranges(blocks: DataFrame, size: int, next_size: int) -> DataFrame:
    def split_range(key: tuple, table: pa.Table) -> pa.Table:
        records = unpack_blocks(table, _field_count(table["block"][0].as_py()))
        return pa.table(
            _pack_bin_ranges(
                key[0].as_py() * size + records[-1].astype(np.int64),
                records[:-1],
                next_size,
            )
        )

    # Split each range into as many groups as it has bins, so that each group is about the size of one bin.
    grouped = blocks.withColumn("part", F.pmod(F.hash("block"), F.lit(size))).groupBy(
        "bin", "part"
    )
    return grouped.applyInArrow(split_range, BLOCK_DDL)


def _block_order(bins: np.ndarray, first_field: np.ndarray) -> np.ndarray:
    """Return the indices that sort by bin, then by first field. Uses a single sort if both fit in one integer."""
    bits = max_bit_length(first_field)
    if bits + max_bit_length(bins) < 64:
        return stable_argsort(bins.astype(np.uint64) << np.uint64(bits) | first_field)
    order = stable_argsort(first_field)
    return order[
        np.argsort(bins.astype(np.min_scalar_type(bins.max()))[order], kind="stable")
    ]


def _field_count(block: bytes) -> int:
    return _HEADER.unpack_from(block)[1]


def _byte_planes(
    values: np.ndarray, order: np.ndarray | slice = slice(None)
) -> np.ndarray:
    width = (max_bit_length(values) + 7) // 8
    if not width:
        return np.zeros((0, len(values)), np.uint8)
    downcast = values.astype(f"<u{2 ** (width - 1).bit_length()}", copy=False)[order]
    return downcast.view(np.uint8).reshape(len(values), -1)[:, :width].T.copy()
