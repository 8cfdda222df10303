"""Quantiles, distinct counts and frequent routes of silver trips, computed from mergeable summaries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.times import month_label, pickup_date, trip_minutes
from tripstrata.operators.cleaning import filter_known_routes
from tripstrata.operators.materialize import materialize
from tripstrata.schemas import ROUTE_KEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# About 100 KiB per sketch, with a rank error below 0.1 percent.
QUANTILE_SKETCH_SIZE = 4096

# 2**14 registers: 8 KiB per sketch, and a standard error of about 0.8 percent.
SKETCH_PRECISION = 14


def hourly_quantiles(
    trips: DataFrame, fractions: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate fare, distance and duration quantiles per pickup hour, using one KLL sketch per measure."""

    def summarise_measure(name: str) -> Column:
        sketch = F.kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE).alias("sketch")
        return F.struct(
            F.lit(name).alias("measure_name"),
            F.count(name).alias("value_count"),
            sketch,
        )

    return (
        trips.withColumn("duration_minutes", trip_minutes())
        .groupBy("pickup_hour")
        .agg(
            F.array(
                *map(
                    summarise_measure,
                    ("fare_amount", "trip_distance", "duration_minutes"),
                )
            ).alias("summaries")
        )
        .select("pickup_hour", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {
                name: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
                for name, q in fractions.items()
            }
        )
        .drop("sketch")
    )


def daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Count trips with a known route and build a HyperLogLog sketch of their routes, per pickup date."""
    sketch = F.hll_sketch_agg(F.xxhash64(*ROUTE_KEY), SKETCH_PRECISION)
    return (
        filter_known_routes(trips)
        .groupBy(pickup_date())
        .agg(F.count("*").alias("total_trips"), sketch.alias("routes"))
    )


def estimate_distinct_routes(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct route counts per day, per month and overall by merging the daily sketches."""
    day, overall = F.col("pickup_date"), F.lit("all")
    periods = F.create_map(
        F.lit("day"),
        day.cast("string"),
        F.lit("month"),
        month_label(day),
        overall,
        overall,
    )
    return (
        daily_sketches.select(
            F.explode(periods).alias("grain", "period_key"), "total_trips", "routes"
        )
        .groupBy("grain", "period_key")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("distinct_routes"),
        )
    )


def frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips with a known route.

    Partial counts per route are already a small mergeable summary, and are cheaper to update than a
    frequent-items sketch. The resulting counts are therefore exact.
    """
    counts = (
        filter_known_routes(trips)
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("estimated_trips"))
    )
    routes = materialize(counts, all_trips=F.sum("estimated_trips"))
    with_total = routes.rows.withColumn(
        "all_trips", F.lit(routes["all_trips"]).cast("long")
    )
    return with_total.filter(F.col("estimated_trips") / F.col("all_trips") >= min_share)
