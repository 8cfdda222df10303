"""Audits of the rows rejected by cleaning: reasons, source files and the resulting bias in the summaries.

Every function takes raw rows and scans them once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.amounts import money_sum, percent, sum_where
from tripstrata.functions.labels import all_matching_labels, first_matching_label
from tripstrata.functions.months import file_month
from tripstrata.functions.quoting import array_literal
from tripstrata.operators.cleaning import (
    DEFAULT_LIMITS,
    TripLimits,
    has_valid_charge,
    in_file_month,
    is_rejected,
    months_from_file_month,
    reject_conditions,
    select_silver_columns,
)


@dataclass(frozen=True)
class QualityThresholds:
    """The maximum reject rate and change in rows per day before a delivery is flagged for review."""

    max_rejected_pct: float = 20.0
    max_volume_change_pct: float = 25.0


DEFAULT_QUALITY_THRESHOLDS = QualityThresholds()


def count_reject_reasons(
    delivered: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the rows per file that fail each cleaning rule, and those that fail only that rule.

    The second count is the number of rows that relaxing the rule would recover. Each row's reasons are encoded
    as a bitmask, so the scan feeds a single small aggregation and the reasons are exploded afterwards.
    """
    conditions = reject_conditions(limits)
    row_count = F.col("count")
    reason_bit = F.expr("shiftleft(1, position)")
    bitmask = sum(
        F.when(condition, 1 << position).otherwise(0)
        for position, condition in enumerate(conditions.values())
    )
    return (
        delivered.groupBy("source_file", bitmask.alias("packed"))
        .count()
        .select(
            "*",
            F.posexplode(array_literal(list(conditions), "array<string>")).alias(
                "position", "reason"
            ),
        )
        .groupBy("source_file", "reason")
        .agg(
            F.sum(row_count).alias("file_rows"),
            sum_where(F.col("packed").bitwiseAND(reason_bit) != 0, row_count).alias(
                "failing_rows"
            ),
            sum_where(F.col("packed") == reason_bit, row_count).alias(
                "sole_reason_rows"
            ),
        )
    )


def classify_misdated(delivered: DataFrame) -> DataFrame:
    """Count pickups outside each file's month by category: adjacent-month spillover, clock error or missing."""
    pickup = F.col("tpep_pickup_datetime")
    month_offset = months_from_file_month()
    offset_conditions = {
        "previous_month": month_offset == -1,
        "next_month": month_offset == 1,
        "far_past": month_offset < 0,
        "far_future": month_offset > 0,
    }
    return (
        delivered.filter(pickup.isNull() | ~in_file_month())
        .groupBy(
            "source_file",
            first_matching_label(offset_conditions, "missing").alias("offset_kind"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min(pickup).alias("earliest_pickup"),
            F.max(pickup).alias("latest_pickup"),
        )
    )


def score_deliveries(
    delivered: DataFrame,
    limits: TripLimits = DEFAULT_LIMITS,
    expected: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS,
) -> DataFrame:
    """Assess each file's completeness from its reject rate, days without a clean trip, and volume.

    Volume is measured in rows per calendar day and compared with the previous file. ``findings`` lists the
    failed checks and is empty for a file that can be loaded without review.
    """
    rejected = is_rejected(limits)
    calendar_days = F.day(F.last_day(file_month("source_file")))
    day_bit = F.when(
        ~rejected, F.expr("shiftleft(1L, day(tpep_pickup_datetime))")
    ).otherwise(0)
    rows_per_day = F.col("file_rows") / calendar_days
    previous_rows_per_day = F.lag(rows_per_day).over(
        Window.orderBy("source_file")
    )  # Only one row per month
    findings = {
        "many_rejects": F.col("rejected_pct") > expected.max_rejected_pct,
        "empty_days": F.col("empty_days") > 0,
        "volume_jump": F.abs("volume_change_pct") > expected.max_volume_change_pct,
    }
    return (
        delivered.groupBy("source_file")
        .agg(
            F.count("*").alias("file_rows"),
            percent(F.count_if(rejected), F.count("*")).alias("rejected_pct"),
            (calendar_days - F.bit_count(F.bit_or(day_bit)))
            .cast("long")
            .alias("empty_days"),
        )
        .withColumn(
            "volume_change_pct",
            percent(rows_per_day - previous_rows_per_day, previous_rows_per_day),
        )
        .withColumn("findings", all_matching_labels(findings))
    )


def measure_cleaning_bias(
    delivered: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Measure the paid trips and revenue dropped by the passenger count rule, by vendor and payment method.

    The count is entered manually, so a row that fails only that rule is most likely a real trip. If such rows
    are unevenly distributed, dropping them biases the market and payment shares published from gold.
    """
    paid_df = delivered.filter(has_valid_charge(limits) & in_file_month()).withColumn(
        "dropped", is_rejected(limits)
    )
    return (
        select_silver_columns(paid_df, "dropped")
        .groupBy("vendor_name", "payment_type")
        .agg(
            F.count("*").alias("paid_trips"),
            F.count_if("dropped").alias("dropped_trips"),
            percent(F.count_if("dropped"), F.count("*")).alias("dropped_pct"),
            money_sum("total_amount").alias("paid_revenue"),
            money_sum("if(dropped, total_amount, NULL)").alias("dropped_revenue"),
        )
    )
