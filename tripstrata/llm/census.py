"""Compute corpus-wide aggregates for each document's hashes without materializing a table of all hashes.

Documents are hash-partitioned into chunks of a few megabytes. Each chunk sends a partial aggregate per hash to that
hash's bin. The bin merges the partials and sends an update back only where the global aggregate differs. Each chunk is
then cogrouped with its updates. Texts are shuffled once, and a hash that occurs in every document costs one record per
chunk. Rows with the same id and text are processed once, since all copies of a row might not fit in one chunk.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tripstrata.llm import blocks
from tripstrata.llm.arrays import group_by_key, parent_indices
from tripstrata.llm.corpus import (
    IdSet,
    required_partitions,
    materialize_with_cleanup,
    total_text_bytes,
    select_texts,
)
from tripstrata.llm.workers import (
    PORTION_BYTES,
    arrow_schema,
    release_memory,
    ship_package,
    sanitized_text,
)

TEXT_BYTES_PER_BIN = 12 * 1024 * 1024
EXPAND_BATCH_SIZE = 4096


class CorpusAggregation(ABC):
    """Defines how to extract hashes and values from a chunk, merge the values per hash and build the output."""

    # The number of values per hash, the number of key bits that distinguish hashes within a bin, and the output DDL.
    fields: ClassVar[int]
    key_bits: ClassVar[int]
    columns: ClassVar[str]

    # Whether the output has one row per chunk row, in order. If so, duplicate input rows yield duplicate output rows.
    per_row: ClassVar[bool] = False

    # Whether observations are shuffled back to their chunk instead of being recomputed. Requires a merge that selects
    # one of its inputs. The context is then (row indices, observed values, texts), and unique hashes are dropped.
    recalls: ClassVar[bool] = False

    @abstractmethod
    def observe(
        self, ids: pa.Array, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, Any]:
        """Return a chunk's hashes, their values as records, and any context that :meth:`conclude` needs."""

    @abstractmethod
    def merge(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Reduce each group of values with an associative and commutative operation."""

    @abstractmethod
    def conclude(self, ids: pa.Array, context: Any, merged: np.ndarray) -> list:
        """Return a chunk's output columns, given the global aggregates of its hashes in observation order."""

    def take(self, documents: DataFrame) -> DataFrame:
        """Run the aggregation over all documents and return the results."""
        spark = documents.sparkSession
        texts = _collapse_duplicates(select_texts(documents))
        ship_package(spark)
        total_bytes = total_text_bytes(texts)
        to_chunks = blocks.Exchange.over(
            spark, required_partitions(spark, total_bytes, PORTION_BYTES)
        )
        to_bins = blocks.Exchange.over(
            spark, required_partitions(spark, total_bytes, TEXT_BYTES_PER_BIN)
        )
        schema = f"{self.columns}, copies long" if self.per_row else self.columns
        steps = (_RowTrackingSteps if self.recalls else _ExecutorSteps)(
            self, to_bins, to_chunks, arrow_schema(schema)
        )
        chunk_id = F.pmod(F.hash("doc_id", "text"), F.lit(to_chunks.bins))

        def group_by_chunk() -> GroupedData:
            return texts.select(
                chunk_id.alias("chunk"),
                "doc_id",
                sanitized_text().alias("text"),
                "copies",
            ).groupBy("chunk")

        # Wrap the methods in lambdas: Spark inspects a grouped function's arity and would count `self`.
        partials = group_by_chunk().applyInArrow(
            lambda chunk: steps.report(chunk), blocks.BLOCK_DDL
        )
        updates = to_chunks.deliver(to_bins.per_bin(partials, steps.answer)).groupBy(
            "bin"
        )
        result = (
            group_by_chunk()
            .cogroup(updates)
            .applyInArrow(lambda left, right: steps.conclude(left, right), schema)
        )
        return _expand_duplicates(result) if self.per_row else result


def _collapse_duplicates(texts: DataFrame) -> DataFrame:
    """Deduplicate rows and add their count as ``copies``. Only texts with duplicate ids are shuffled."""
    with materialize_with_cleanup(
        texts.groupBy("doc_id").count().filter("count > 1")
    ) as id_counts:
        if not id_counts.count:
            return texts.withColumn("copies", F.lit(1).cast("long"))
        dup_ids = IdSet(id_counts.rows)
    deduped = materialize_with_cleanup(
        dup_ids.among(texts).groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    ).rows
    return deduped.union(dup_ids.apart_from(texts).withColumn("copies", F.lit(1)))


def _expand_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in batches so that no task holds all copies in memory."""
    batches = df.withColumn(
        "done",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(EXPAND_BATCH_SIZE))),
    )
    copy_idx = F.explode(
        F.sequence(
            F.lit(1), F.least(F.col("copies") - F.col("done"), F.lit(EXPAND_BATCH_SIZE))
        )
    )
    return batches.withColumn("copy", copy_idx).drop("copies", "done", "copy")


def _with_memory_release(step: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """Wrap a step to release its working memory after it returns."""

    def wrapper(*args: Any) -> pa.Table:
        result = step(*args)
        release_memory()
        return result

    return wrapper


@dataclass(frozen=True)
class _ExecutorSteps:
    """The executor-side steps of a :class:`CorpusAggregation`."""

    census: CorpusAggregation
    to_bins: blocks.Exchange
    to_chunks: blocks.Exchange
    schema: pa.Schema

    @_with_memory_release
    def report(self, chunk: pa.Table) -> pa.Table:
        keys, values, _, _ = self._observe(chunk)
        records = blocks.make_records(keys, chunk["chunk"][0].as_py(), *values)
        return pa.table(
            self.to_bins.send(keys >> np.uint64(self.census.key_bits), records)
        )

    def answer(self, _: int, partials: pa.Table) -> Iterator[pa.RecordBatch]:
        (keys, chunks), values = np.split(
            blocks.unpack_blocks(partials, 2 + self.census.fields), [2]
        )
        _, merged, group = self._merge(keys, values)
        stale = np.flatnonzero((merged.take(group, axis=1) != values).any(axis=0))
        yield self.to_chunks.send(
            chunks[stale],
            blocks.make_records(keys[stale], *merged.take(group[stale], axis=1)),
        )

    @_with_memory_release
    def conclude(self, chunk: pa.Table, update_blocks: pa.Table) -> pa.Table:
        keys, values, group, context = self._observe(chunk)
        updates = blocks.unpack_blocks(update_blocks, 1 + self.census.fields)
        values[:, np.searchsorted(keys, updates[0])] = updates[1:]
        columns = self.census.conclude(
            chunk["doc_id"].combine_chunks(), context, values.take(group, axis=1)
        )
        return pa.table(
            [*columns, chunk["copies"]] if self.census.per_row else columns,
            schema=self.schema,
        )

    def _observe(
        self, chunk: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, Any]:
        hashes, values, context = self.census.observe(
            chunk["doc_id"].combine_chunks(), chunk["text"].combine_chunks()
        )
        return (
            *self._merge(
                hashes % np.uint64(self.to_bins.bins << self.census.key_bits), values
            ),
            context,
        )

    def _merge(
        self, keys: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct keys, their merged values and the group index of each input key."""
        order, starts = group_by_key(keys)
        group = np.empty(len(keys), np.int64)
        group[order] = parent_indices(np.append(starts, len(keys)))
        return (
            keys[order[starts]],
            self.census.merge(values.take(order, axis=1), starts),
            group,
        )


class _RowTrackingSteps(_ExecutorSteps):
    """Executor steps whose records also carry their 1-based source row number, or 0 for a merged value.

    If a hash occurs once in a chunk, its observation is sent back only along with an update. Observations of all other
    hashes are always sent back. They pass through a bin chosen by chunk id, so a hot hash still costs its own bin only
    one record per chunk.
    """

    @_with_memory_release
    def report(self, chunk: pa.Table) -> pa.Table:
        chunk_id = chunk["chunk"][0].as_py()
        keys, merged, group, (rows, values, _) = self._observe(_sort_chunk(chunk))
        repeated = np.flatnonzero(np.bincount(group)[group] > 1)
        source_rows = np.empty(len(keys), np.int64)
        source_rows[group] = rows + 1
        source_rows[group[repeated]] = 0
        partials = blocks.make_records(keys, chunk_id, False, source_rows, *merged)
        passthrough = blocks.make_records(
            keys[group[repeated]],
            chunk_id,
            True,
            rows[repeated] + 1,
            *values[:, repeated],
        )
        bins = keys >> np.uint64(self.census.key_bits), np.full(
            len(repeated), chunk_id % self.to_bins.bins, np.uint64
        )
        return pa.table(
            self.to_bins.send(
                np.concatenate(bins), np.concatenate([partials, passthrough], axis=1)
            )
        )

    def answer(self, _: int, partials: pa.Table) -> Iterator[pa.RecordBatch]:
        (keys, chunks, passthrough, rows), values = np.split(
            blocks.unpack_blocks(partials, 4 + self.census.fields), [4]
        )
        partial_idx = np.flatnonzero(passthrough == 0)
        partial_values = values.take(partial_idx, axis=1)
        _, merged, group = self._merge(keys[partial_idx], partial_values)
        is_stale = (merged.take(group, axis=1) != partial_values).any(axis=0)
        stale = partial_idx[is_stale]
        to_return = np.append(stale[rows[stale] > 0], np.flatnonzero(passthrough))
        updates = blocks.make_records(
            keys[stale], 0, *merged.take(group[is_stale], axis=1)
        )
        observations = blocks.make_records(
            keys[to_return], rows[to_return], *values.take(to_return, axis=1)
        )
        yield self.to_chunks.send(
            chunks[np.append(stale, to_return)],
            np.concatenate([updates, observations], axis=1),
        )

    @_with_memory_release
    def conclude(self, chunk: pa.Table, update_blocks: pa.Table) -> pa.Table:
        ids, texts = (
            column.combine_chunks()
            for column in _sort_chunk(chunk).select(["doc_id", "text"]).columns
        )
        (keys, rows), values = np.split(
            blocks.unpack_blocks(update_blocks, 2 + self.census.fields), [2]
        )
        _, merged, group = self._merge(keys, values)
        obs_idx = np.flatnonzero(rows)
        context = rows[obs_idx].view(np.int64) - 1, values.take(obs_idx, axis=1), texts
        return pa.table(
            self.census.conclude(ids, context, merged.take(group[obs_idx], axis=1)),
            schema=self.schema,
        )


def _sort_chunk(chunk: pa.Table) -> pa.Table:
    """Sort a chunk by id and text so that row order is deterministic."""
    return chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])
