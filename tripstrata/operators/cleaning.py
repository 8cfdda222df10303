"""Validation rules for raw trips and the projection of valid trips to the silver schema.

Everything here is a filter or a projection, so cleaning never shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.labels import (
    PAYMENT_METHODS,
    VENDORS,
    all_matching_labels,
    decode_sql,
)
from tripstrata.functions.months import file_month, file_month_sql
from tripstrata.functions.times import duration_sql, month_number
from tripstrata.schemas import CHARGE_COLUMNS

# Columns that determine whether a raw row is valid.
VALIDATED_COLUMNS = (
    "source_file",
    "tpep_pickup_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
)

# Expressions that derive the silver trip columns from a raw row.
SILVER_SELECT_EXPRS = (
    f"{decode_sql('vendorid', VENDORS)} AS vendor_name",
    "tpep_pickup_datetime AS pickup_datetime",
    "tpep_dropoff_datetime AS dropoff_datetime",
    "bigint(hour(tpep_pickup_datetime)) AS pickup_hour",
    "bigint(weekday(tpep_pickup_datetime)) AS pickup_day_of_week",
    "passenger_count",
    "trip_distance",
    f"{duration_sql('tpep_pickup_datetime', 'tpep_dropoff_datetime')} AS trip_duration_minutes",
    "pulocationid AS pickup_location_id",
    "dolocationid AS dropoff_location_id",
    "ratecodeid AS ratecode_id",
    "store_and_fwd_flag",
    *CHARGE_COLUMNS,
    "total_amount",
    f"{decode_sql('payment_type', PAYMENT_METHODS)} AS payment_type",
    "source_file AS _source_file",
)


@dataclass(frozen=True)
class TripLimits:
    """Inclusive upper bounds on the fare and distance (in miles) of a valid trip."""

    max_fare: float = 500.0
    max_distance: float = 100.0


DEFAULT_LIMITS = TripLimits()


def has_valid_charge(limits: TripLimits = DEFAULT_LIMITS) -> Column:
    """Check that fare and distance are positive and within the limits.

    Uses simple comparisons to allow predicate pushdown to the Parquet scan. Spark orders NaN above every
    number, so the upper limits exclude it.
    """
    return F.expr(f"""
        fare_amount > 0 AND fare_amount <= double('{limits.max_fare}')
        AND trip_distance > 0 AND trip_distance <= double('{limits.max_distance}')
        """)


def has_valid_values(limits: TripLimits = DEFAULT_LIMITS) -> Column:
    """Check that fare and distance are valid and the passenger count is positive."""
    return has_valid_charge(limits) & F.expr(
        "passenger_count > 0 AND NOT isnan(passenger_count)"
    )


def in_file_month() -> Column:
    """Check that the pickup falls in the source file's month; null if the pickup time is null."""
    return F.expr(
        f"trunc(date(tpep_pickup_datetime), 'month') = {file_month_sql('source_file')}"
    )


def months_from_file_month() -> Column:
    """Return the pickup's offset from the file's month in calendar months; negative for earlier pickups."""
    return month_number(F.col("tpep_pickup_datetime")) - month_number(
        file_month("source_file")
    )


def is_clean(limits: TripLimits = DEFAULT_LIMITS) -> Column:
    """Return true for raw rows that qualify for silver, and false or null otherwise."""
    return has_valid_values(limits) & in_file_month()


def is_rejected(limits: TripLimits = DEFAULT_LIMITS) -> Column:
    """Return true where :func:`is_clean` is false or null. The result is never null."""
    return ~F.coalesce(is_clean(limits), F.lit(False))


def reject_conditions(limits: TripLimits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Map each rejection reason to its condition, in reporting order. A row is clean if none is true."""

    def missing_or_nonpositive_conditions(
        prefix: str, column: str
    ) -> dict[str, Column]:
        value = F.col(column)
        return {
            f"{prefix}_missing": value.isNull() | F.isnan(value),
            f"{prefix}_not_positive": value <= 0,
        }

    def exceeds_limit(column: str, limit: float) -> Column:
        return (F.col(column) > limit) & ~F.isnan(column)

    return {
        **missing_or_nonpositive_conditions("fare", "fare_amount"),
        "fare_too_high": exceeds_limit("fare_amount", limits.max_fare),
        **missing_or_nonpositive_conditions("distance", "trip_distance"),
        "distance_too_long": exceeds_limit("trip_distance", limits.max_distance),
        **missing_or_nonpositive_conditions("passengers", "passenger_count"),
        "pickup_missing": F.col("tpep_pickup_datetime").isNull(),
        "pickup_outside_month": ~in_file_month(),
    }


def select_silver_columns(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Decode, derive and rename raw columns into the silver trip columns, followed by ``extra_columns``."""
    return raw_df.selectExpr(*SILVER_SELECT_EXPRS, *extra_columns)


def clean_trips(raw_df: DataFrame, limits: TripLimits = DEFAULT_LIMITS) -> DataFrame:
    """Return valid trips in the silver schema, without load timestamps. Supports batch and streaming input."""
    return select_silver_columns(raw_df.filter(is_clean(limits)))


def rejected_rows(raw_df: DataFrame, limits: TripLimits = DEFAULT_LIMITS) -> DataFrame:
    """Return the raw rows that :func:`clean_trips` drops, with a comma-separated ``reasons`` column."""
    return raw_df.filter(is_rejected(limits)).withColumn(
        "reasons", all_matching_labels(reject_conditions(limits))
    )


def filter_known_routes(trips_df: DataFrame) -> DataFrame:
    """Keep silver trips with non-null pickup and dropoff zones."""
    return trips_df.filter(
        F.col("pickup_location_id").isNotNull()
        & F.col("dropoff_location_id").isNotNull()
    )
