"""Helpers for running streams with the ``availableNow`` trigger and exactly-once batch writes."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripstrata.sources.commit_log import Version
from tripstrata.sources.versioned import VersionedTable

BatchSink = Callable[[DataFrame, int], None]


def start_available_now(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint`` and processes all available data."""
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start a query with :func:`start_available_now` and block until it terminates."""
    start_available_now(writer, checkpoint).awaitTermination()


def make_idempotent_sink(
    table: VersionedTable, write_fn: Callable[[Version, DataFrame, Mapping], object]
) -> BatchSink:
    """Build a sink that skips committed batches, since Spark retries a batch if it stops before checkpointing it.

    ``write_fn`` receives the current version, the batch, and metadata that it must include in its commit's
    ``notes``. The metadata identifies the batch, so retries are detected from the table itself.
    """

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        base = table.current()
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if base.notes.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"{table.path} was filled from another checkpoint; its rows would be counted twice"
            )
        if batch_id > base.notes.get("batch_id", -1):
            write_fn(base, batch_df, {"stream_id": stream_id, "batch_id": batch_id})

    return sink
