"""Deterministic sampling of silver trips and sample-based estimates for quick exploration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.bags import row_hash
from tripstrata.operators.joins import as_lookup


def draw_sample(trips: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample each silver trip with probability ``fraction``. Duplicate rows are sampled independently.

    Selection is based on a hash of the seed, the trip's values and its occurrence number among duplicates. The
    sample is therefore independent of file layout, partitioning and load times, and is stable across compaction.
    First occurrences are sampled without a shuffle; only hashes are shuffled to find the duplicates.
    """

    def is_sampled(occurrence: Column) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "row_hash", occurrence.cast("long")), 11
        ) < int(fraction * 2**53)

    hashed = trips.withColumn(
        "row_hash", row_hash(name for name in trips.columns if not name.startswith("_"))
    )
    duplicate_counts = hashed.groupBy("row_hash").count().filter("count > 1")
    duplicates = duplicate_counts.selectExpr(
        "row_hash", "explode(sequence(2, count)) AS copy"
    )
    sampled_counts = as_lookup(
        duplicates.filter(is_sampled(F.col("copy"))).groupBy("row_hash").count()
    )
    sampled_duplicates = (
        hashed.join(sampled_counts, "row_hash")
        .dropDuplicates(["row_hash"])
        .selectExpr("*", "explode(sequence(1, count))")
    )
    return (
        hashed.filter(is_sampled(F.lit(1)))
        .select(trips.columns)
        .union(sampled_duplicates.select(trips.columns))
    )


def estimate_hourly_summary(
    trips: DataFrame, sample: DataFrame, fraction: float
) -> DataFrame:
    """Return the actual trip count per pickup hour, with the count and mean fare estimated from the sample."""
    actual = trips.groupBy("pickup_hour").agg(F.count("*").alias("total_trips"))
    estimated = sample.groupBy("pickup_hour").agg(
        F.count("*").alias("sampled_trips"),
        F.round(F.count("*") / fraction).cast("long").alias("estimated_trips"),
        F.avg("fare_amount").alias("estimated_avg_fare"),
    )
    return actual.join(estimated, "pickup_hour", "left").fillna(
        0, ["sampled_trips", "estimated_trips"]
    )
