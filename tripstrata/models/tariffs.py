"""Estimate meter rates from observed fares, to show when a tariff changed and by how much.

A fare is a base amount plus a rate per mile and a rate per minute. With two features, least squares has a closed
form in means and covariances, so one aggregation fits every month and tariff at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.labels import TARIFFS, decode_sql, first_matching_label
from tripstrata.functions.times import (
    has_plausible_duration,
    month_label,
    pickup_month,
    trip_minutes,
)
from tripstrata.operators.joins import as_lookup

RATE_CARD_KEY = ["pickup_month", "ratecode_id"]

# Above this squared correlation between miles and minutes, their rates cannot be estimated separately.
MAX_COLLINEARITY = 0.999999

# Meters charge in discrete increments, so a residual of this size is always tolerated.
METER_STEP = 1.0


def rate_cards(
    trips: DataFrame, min_trips: int = 20, max_errors: float = 3.0
) -> DataFrame:
    """Estimate the base fare and the per-mile and per-minute rates for each month and tariff from silver trips.

    Fits in two passes. The second excludes fares whose first-pass residual exceeds ``METER_STEP`` plus ``max_errors``
    times the RMSE, since a few mistyped fares would otherwise bias the rates. ``timed_trips`` counts the trips with a
    plausible duration. If no rates can be fitted, ``unfitted`` holds the reason: ``too_few_trips`` or ``collinear``.
    """
    fare = F.col("fare_amount")
    is_eligible = F.col("ratecode_id").isin(*TARIFFS) & has_plausible_duration()
    tariff = F.when(is_eligible, F.col("ratecode_id")).alias("ratecode_id")
    train_df = trips.select(
        pickup_month(), tariff, "trip_distance", trip_minutes().alias("minutes"), fare
    )
    first_fit = as_lookup(_fit_rates(train_df))
    predicted_fare = F.expr(
        "base_fare + per_mile * trip_distance + per_minute * minutes"
    )
    is_inlier = F.abs(fare - predicted_fare) <= METER_STEP + max_errors * F.col(
        "typical_error"
    )
    refit = _fit_rates(
        train_df.join(first_fit, RATE_CARD_KEY).filter(
            is_inlier & (F.col("fitted_trips") >= min_trips)
        )
    ).dropna()

    all_tariffs = F.explode(F.lit([float(code) for code in TARIFFS])).alias(
        "ratecode_id"
    )
    unfitted_reasons = {
        "too_few_trips": F.col("timed_trips") < min_trips,
        "collinear": F.col("per_mile").isNull(),
    }
    rate_cards_df = (
        first_fit.select("pickup_month")
        .distinct()
        .select("pickup_month", all_tariffs)
        .join(refit, RATE_CARD_KEY, "left")
        .join(
            first_fit.select(
                *RATE_CARD_KEY, F.col("fitted_trips").alias("timed_trips")
            ),
            RATE_CARD_KEY,
            "left",
        )
        .fillna(0, ["fitted_trips", "timed_trips"])
        .withColumn("unfitted", first_matching_label(unfitted_reasons))
    )
    labels = {
        "pickup_month": month_label(F.col("pickup_month")),
        "tariff": F.expr(decode_sql("tariff", TARIFFS)),
    }
    return rate_cards_df.withColumnRenamed("ratecode_id", "tariff").withColumns(labels)


def _fit_rates(train_df: DataFrame) -> DataFrame:
    miles = "trip_distance"
    minutes = "minutes"
    fare = "fare_amount"
    var_product = F.var_pop(miles) * F.var_pop(minutes)
    cov_miles_minutes = F.covar_pop(miles, minutes)
    cov_miles_fare = F.covar_pop(miles, fare)
    cov_minutes_fare = F.covar_pop(minutes, fare)
    determinant = F.when(
        cov_miles_minutes**2 < MAX_COLLINEARITY * var_product,
        var_product - cov_miles_minutes**2,
    )
    per_mile = (
        cov_miles_fare * F.var_pop(minutes) - cov_minutes_fare * cov_miles_minutes
    ) / determinant
    per_minute = (
        cov_minutes_fare * F.var_pop(miles) - cov_miles_fare * cov_miles_minutes
    ) / determinant
    residual_var = (
        F.var_pop(fare) - per_mile * cov_miles_fare - per_minute * cov_minutes_fare
    )
    return train_df.groupBy(*RATE_CARD_KEY).agg(
        F.count("*").alias("fitted_trips"),
        (F.avg(fare) - per_mile * F.avg(miles) - per_minute * F.avg(minutes)).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        F.sqrt(F.greatest(residual_var, F.lit(0.0))).alias("typical_error"),
    )
