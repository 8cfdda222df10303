"""Materialize intermediate results so they are computed once and survive executor loss."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripstrata.sources.scratch import ScratchFolder


@dataclass(frozen=True)
class Materialized:
    """A materialized DataFrame with its row count and the metrics observed during the write.

    As a context manager, deletes the files on exit. Otherwise they remain for lazily evaluated results to read.
    """

    rows: DataFrame
    count: int
    measured: Mapping[str, Any]
    folder: ScratchFolder

    def __getitem__(self, name: str) -> Any:
        return self.measured[name]

    def __enter__(self) -> Materialized:
        return self

    def __exit__(self, *_: object) -> None:
        self.folder.discard()


def materialize(rows: DataFrame, **aggregates: Column) -> Materialized:
    """Write rows to the shared checkpoint folder and read them back.

    This truncates the lineage, lets several branches share one computation, and gives the optimizer the actual size.
    The named aggregates are observed during the write, so a convergence check needs no extra Spark job.
    """
    spark = rows.sparkSession
    observation = Observation()
    folder = ScratchFolder(spark, "step")
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    rows.observe(
        observation, F.expr("count(*) AS _count"), *metric_exprs
    ).write.parquet(folder.path)
    metrics = observation.get
    return Materialized(
        spark.read.schema(rows.schema).parquet(folder.path),
        metrics["_count"],
        metrics,
        folder,
    )


class IterationState:
    """Checkpointed state of an iterative algorithm. Only the latest iteration is retained."""

    def __init__(self) -> None:
        self._previous: Materialized | None = None

    def store(self, rows: DataFrame, **aggregates: Column) -> Materialized:
        """Call :func:`materialize`, then delete the previous iteration's result, which can no longer be read."""
        checkpoint = materialize(rows, **aggregates)
        if self._previous:
            self._previous.folder.discard()
        self._previous = checkpoint
        return checkpoint
