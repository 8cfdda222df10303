"""Audits of the codes, durations and distributions of the trips that pass cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.amounts import percent, safe_divide
from tripstrata.functions.labels import PAYMENT_METHODS, VENDORS, first_matching_label
from tripstrata.functions.months import file_month, file_name_for_date
from tripstrata.functions.times import (
    PLAUSIBLE_MINUTES,
    month_label,
    pickup_month,
    trip_minutes,
)
from tripstrata.operators.cleaning import DEFAULT_LIMITS, TripLimits, is_clean
from tripstrata.operators.histograms import value_counts
from tripstrata.operators.ordered import running_totals

CODE_LISTS = {"vendorid": VENDORS, "payment_type": PAYMENT_METHODS}
ZONE_COLUMNS = ("pulocationid", "dolocationid")
DRIFT_MEASURES = ("fare_amount", "trip_distance", "tip_amount")


def find_unmapped_codes(
    delivered: DataFrame, zones: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Find unmapped vendor, payment and zone codes in clean trips, with their trip count and first and last file.

    Reads raw rows because silver stores only labels. Codes are aggregated first, so the anti join with the
    zone lookup processes one row per code and file.
    """
    column = F.col("column_name")
    code = F.col("value")
    month = file_month("source_file").alias("month")
    counts = value_counts(
        delivered.filter(is_clean(limits)), month, [*CODE_LISTS, *ZONE_COLUMNS]
    )
    for name, labels in CODE_LISTS.items():
        counts = counts.filter((column != name) | code.isNull() | ~code.isin(*labels))
    zone_ids = zones.select(F.explode(F.lit(list(ZONE_COLUMNS))), "locationid").toDF(
        "column_name", "value"
    )
    return (
        counts.join(zone_ids, ["column_name", "value"], "left_anti")
        .groupBy(column, code.alias("raw_code"))
        .agg(
            F.sum("copies").alias("total_trips"),
            file_name_for_date(F.min("month")).alias("first_file"),
            file_name_for_date(F.max("month")).alias("last_file"),
        )
    )


def audit_durations(trips: DataFrame) -> DataFrame:
    """Count silver trips by vendor and duration class. Invalid durations pass cleaning and affect the averages."""
    minutes, (min_minutes, max_minutes) = F.col("minutes"), PLAUSIBLE_MINUTES
    duration_classes = {
        "missing": minutes.isNull(),
        "negative": minutes < 0,
        "zero": minutes == 0,
        "short": minutes < min_minutes,
        "normal": minutes <= max_minutes,
    }
    vendor_trips = F.sum("total_trips").over(Window.partitionBy("vendor_name"))
    return (
        trips.withColumn("minutes", trip_minutes())
        .groupBy(
            "vendor_name",
            first_matching_label(duration_classes, "long").alias("duration_class"),
        )
        .agg(F.count("*").alias("total_trips"), F.avg(minutes).alias("avg_minutes"))
        .withColumn("pct_of_vendor_trips", percent(F.col("total_trips"), vendor_trips))
        .select(
            "vendor_name",
            "duration_class",
            "total_trips",
            "pct_of_vendor_trips",
            "avg_minutes",
        )
    )


def measure_drift(
    trips: DataFrame, measures: Sequence[str] = DRIFT_MEASURES
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each month's values and the previous month's.

    Each month's histogram is used twice: as the current distribution for that month and as the baseline for
    the next. The CDFs come from blockwise running totals, which avoids sorting a whole month in one task.
    """
    keys = ["measure_name", "pickup_month"]
    value = F.col("value")
    histogram = value_counts(trips, pickup_month(), measures).filter(
        value.isNotNull() & ~F.isnan(value)
    )
    month = F.col("pickup_month")
    frequency = F.col("copies")
    zero = F.lit(0).cast("long")
    stacked_counts = F.stack(
        F.lit(2), month, frequency, zero, F.add_months(month, 1), zero, frequency
    )
    paired_counts = (
        histogram.withColumnRenamed("column_name", "measure_name")
        .select(
            "measure_name",
            value,
            stacked_counts.alias("pickup_month", "current", "previous"),
        )
        .groupBy(*keys, value)
        .agg(F.sum("current").alias("current"), F.sum("previous").alias("previous"))
    )
    current_cdf, previous_cdf = (
        safe_divide(F.col(f"{period}_running"), F.col(f"{period}_total"))
        for period in ("current", "previous")
    )
    return (
        running_totals(paired_counts, keys, ["value"], ["current", "previous"])
        .groupBy(*keys)
        .agg(
            F.max("current_total").alias("value_count"),
            F.max("previous_total").alias("previous_count"),
            F.max(F.abs(current_cdf - previous_cdf)).alias("max_share_gap"),
        )
        .filter(F.col("max_share_gap").isNotNull())
        .withColumn("pickup_month", month_label(month))
    )
