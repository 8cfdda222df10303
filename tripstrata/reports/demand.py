"""Demand over time: by hour of the week, and by zone and day.

Every function takes silver trips. Window functions run over aggregates whose size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.amounts import percent, safe_divide
from tripstrata.functions.times import PLAUSIBLE_MINUTES, pickup_date, trip_minutes
from tripstrata.operators.materialize import Materialized, materialize


def by_hour_of_week(trips: DataFrame) -> DataFrame:
    """Compute trip count, mean fare and speed for all 168 hours of the week. Speed uses only plausible durations."""
    keys = ["pickup_day_of_week", "pickup_hour"]
    minutes = F.col("minutes")
    is_plausible = minutes.between(*PLAUSIBLE_MINUTES)
    hourly_stats = (
        trips.withColumn("minutes", trip_minutes())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("total_trips"),
            F.avg("fare_amount").alias("avg_fare"),
            safe_divide(
                F.sum(F.when(is_plausible, F.col("trip_distance"))),
                F.sum(F.when(is_plausible, minutes)) / 60,
            ).alias("speed_mph"),
        )
    )
    hours = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23)))
    hour_spine = (
        trips.sparkSession.range(0, 7, numPartitions=1).select("id", hours).toDF(*keys)
    )
    weekday_pct = percent(
        F.col("total_trips"),
        F.sum("total_trips").over(Window.partitionBy("pickup_day_of_week")),
    )
    # The spine covers all keys. A left join would make Spark infer a filter that computes each trip's keys twice.
    return (
        hour_spine.join(hourly_stats, keys, "full")
        .fillna(0, ["total_trips"])
        .select(
            *keys,
            "total_trips",
            weekday_pct.alias("pct_of_weekday_trips"),
            "avg_fare",
            "speed_mph",
        )
    )


def daily_pickups(trips: DataFrame) -> Materialized:
    """Materialize ``total_trips`` per pickup zone and date, with the overall ``first`` and ``last`` pickup date."""
    counts = trips.groupBy("pickup_location_id", pickup_date()).agg(
        F.count("*").alias("total_trips")
    )
    return materialize(counts, first=F.min("pickup_date"), last=F.max("pickup_date"))


def zone_daily_series(trips: DataFrame) -> DataFrame:
    """Build zero-filled daily trip counts per pickup zone, with day-over-day change and a 7-day moving average."""
    pickups = daily_pickups(trips)
    first_date, last_date = (
        F.lit(pickups[name]).cast("date") for name in ("first", "last")
    )
    day = F.col("pickup_date")
    zone_window = Window.partitionBy("pickup_location_id").orderBy("pickup_date")

    # Fill the full date range: each row generates the missing days after it, and a zone's first row also those before.
    start_date = F.when(F.lag(day).over(zone_window).isNull(), first_date).otherwise(
        day
    )
    end_date = F.coalesce(F.lead(day).over(zone_window) - 1, last_date)
    series = (
        pickups.rows.filter(F.col("pickup_location_id").isNotNull())
        .select(
            "pickup_location_id",
            day.alias("busy_day"),
            "total_trips",
            F.sequence(start_date, end_date).alias("days"),
        )
        .withColumn("pickup_date", F.explode("days"))
        .withColumn(
            "total_trips",
            F.when(day == F.col("busy_day"), F.col("total_trips")).otherwise(0),
        )
    )
    return series.select(
        "pickup_location_id",
        day,
        "total_trips",
        (F.col("total_trips") - F.lag("total_trips").over(zone_window)).alias(
            "trips_vs_prev_day"
        ),
        F.avg("total_trips").over(zone_window.rowsBetween(-6, 0)).alias("avg_trips_7d"),
    )


def find_spikes(
    trips: DataFrame, weeks: int = 4, factor: float = 3.0, min_trips: int = 5
) -> DataFrame:
    """Find days when a zone's pickups exceed ``factor`` times its same-weekday mean over the previous ``weeks``.

    Days without trips count as zero. Dates with less than ``weeks`` weeks of history are skipped.
    """
    pickups = daily_pickups(trips)
    lookback_days = 7 * weeks
    weekday_window = (
        Window.partitionBy("pickup_location_id", F.weekday("pickup_date"))
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        pickups.rows.filter(F.col("pickup_location_id").isNotNull())
        .withColumn(
            "usual_trips",
            F.coalesce(F.sum("total_trips").over(weekday_window), F.lit(0)) / weeks,
        )
        .filter(
            F.datediff("pickup_date", F.lit(pickups["first"]).cast("date"))
            >= lookback_days
        )
        .filter(
            (F.col("total_trips") >= min_trips)
            & (F.col("total_trips") > factor * F.col("usual_trips"))
        )
    )
