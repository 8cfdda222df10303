"""Forecast daily pickups per zone as the recent demand level multiplied by day-of-week seasonality."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.reports.demand import daily_pickups
from tripstrata.sources.literals import create_small_dataframe

BACKTEST_SCHEMA = "pickup_location_id bigint, pickup_date date, actual_trips bigint, predicted_trips double"

WEEKDAYS = range(7)
HALF_LIFE_WEEKS = 6

# Pseudo-count, in trips per weekday, that shrinks a zone's seasonality towards the citywide seasonality.
PRIOR_TRIPS = 50


def forecast_pickups(
    history: DataFrame, start_date: date, end_date: date, horizon_days: int
) -> DataFrame:
    """Return ``predicted_trips`` per zone for the days after ``end_date``, from daily counts since ``start_date``.

    Missing days count as zero trips. The level is an exponentially weighted mean. Weights are constant within
    each week, so day-of-week seasonality does not leak into the level. A single aggregation by zone fits all zones.
    """
    ages = range((end_date - start_date).days + 1)
    total_weight = sum(0.5 ** (age // 7 / HALF_LIFE_WEEKS) for age in ages)
    weekday_counts = Counter((end_date - timedelta(age)).weekday() for age in ages)
    weekday = F.weekday("pickup_date")
    trip_count = F.col("total_trips")
    citywide_trips = Counter(
        dict(history.groupBy(weekday).agg(F.sum(trip_count)).collect())
    )

    factors = []
    for day in WEEKDAYS:
        uniform_share = weekday_counts[day] / len(ages)
        citywide_factor = (citywide_trips[day] + PRIOR_TRIPS) / (
            citywide_trips.total() * uniform_share + PRIOR_TRIPS
        )
        zone_trips = F.sum(F.when(weekday == day, trip_count).otherwise(0))
        factors.append(
            (zone_trips + PRIOR_TRIPS * citywide_factor)
            / (F.sum(trip_count) * uniform_share + PRIOR_TRIPS)
        )

    weight = F.pow(
        0.5, F.floor(F.datediff(F.lit(end_date), "pickup_date") / 7) / HALF_LIFE_WEEKS
    )
    horizon = F.sequence(
        F.lit(end_date + timedelta(1)), F.lit(end_date + timedelta(horizon_days))
    )
    prediction = F.col("level") * F.col("factors")[weekday]
    return (
        history.groupBy("pickup_location_id")
        .agg(
            (F.sum(trip_count * weight) / total_weight).alias("level"),
            F.array(*factors).alias("factors"),
        )
        .withColumn("pickup_date", F.explode(horizon))
        .select(
            "pickup_location_id", "pickup_date", prediction.alias("predicted_trips")
        )
    )


def outlook(trips: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast the ``horizon_days`` after the latest pickup date in the silver trips."""
    pickups = daily_pickups(trips.filter(F.col("pickup_location_id").isNotNull()))
    if not pickups.count:
        return create_small_dataframe(trips.sparkSession, [], BACKTEST_SCHEMA).drop(
            "actual_trips"
        )
    return forecast_pickups(
        pickups.rows, pickups["first"], pickups["last"], horizon_days
    )


def backtest(trips: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Hold out the last ``horizon_days`` of the silver trips and return their predicted and actual counts."""
    pickups = daily_pickups(trips.filter(F.col("pickup_location_id").isNotNull()))
    if not pickups.count or (pickups["last"] - pickups["first"]).days < horizon_days:
        return create_small_dataframe(trips.sparkSession, [], BACKTEST_SCHEMA)

    join_keys = ["pickup_location_id", "pickup_date"]
    cutoff_date = pickups["last"] - timedelta(horizon_days)
    is_train = F.col("pickup_date") <= cutoff_date
    forecast_df = forecast_pickups(
        pickups.rows.filter(is_train), pickups["first"], cutoff_date, horizon_days
    )
    return forecast_df.join(pickups.rows.filter(~is_train), join_keys, "left").select(
        *join_keys,
        F.coalesce("total_trips", F.lit(0)).alias("actual_trips"),
        "predicted_trips",
    )
