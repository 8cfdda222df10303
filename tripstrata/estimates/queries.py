"""Approximate queries over a folder of input tables. Summaries are persisted to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstrata.estimates import sampling, sketches
from tripstrata.sources.inputs import read_clean_trips
from tripstrata.sources.scratch import new_scratch_path
from tripstrata.sources.versioned import VersionedTable

SAMPLE_FRACTION = 0.1


def _write_and_reload(df: DataFrame, name: str) -> DataFrame:
    table = VersionedTable(df.sparkSession, new_scratch_path(df.sparkSession, name))
    table.overwrite(table.current(), df)
    return table.read()


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of fare, distance and duration per pickup hour."""
    return sketches.hourly_quantiles(read_clean_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route counts per day, per month and overall from persisted daily sketches."""
    daily_sketches = sketches.daily_route_sketches(read_clean_trips(spark, data_dir))
    return sketches.estimate_distinct_routes(
        _write_and_reload(daily_sketches, "route-sketches")
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of trips with a known route."""
    return sketches.frequent_routes(read_clean_trips(spark, data_dir))


def sampled_hourly_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a 10% random sample of the clean trips and estimate the hourly summary from it."""
    trips = read_clean_trips(spark, data_dir)
    sample = _write_and_reload(sampling.draw_sample(trips, SAMPLE_FRACTION), "sample")
    return sampling.estimate_hourly_summary(trips, sample, SAMPLE_FRACTION)
