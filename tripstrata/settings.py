"""Tuning parameters read from the session config. They affect the execution strategy but never the results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting and its default."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Data whose measured size exceeds this threshold is never broadcast.
BROADCAST_BYTES = Setting("spark.tripstrata.broadcastBytes", 64 * 1024 * 1024)

# A key with more rows than this is treated as skewed: too large to sort in a single task.
SKEW_THRESHOLD_ROWS = Setting("spark.tripstrata.hotKeyRows", 100_000)

# Number of state store partitions for a new summary stream. With map-side aggregation and only a few keys per
# day, a few stores are enough, and each store writes a file per micro-batch.
STATE_PARTITIONS = Setting("spark.tripstrata.statePartitions", 4)
