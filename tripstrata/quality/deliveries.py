"""Audits of the raw rows as delivered, before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from tripstrata.functions.amounts import is_finite, safe_divide, sum_where
from tripstrata.functions.labels import first_matching_label
from tripstrata.functions.months import file_month, file_name_for_date
from tripstrata.functions.times import minutes_between
from tripstrata.operators.bags import repeated_values, row_hash
from tripstrata.operators.checks import evaluate_checks
from tripstrata.operators.cleaning import in_file_month
from tripstrata.operators.histograms import value_counts
from tripstrata.operators.joins import as_lookup, union_by_name
from tripstrata.schemas import RIDE_KEY, RIDE_DETAIL_COLUMNS


def run_declared_checks(rows: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the failing row count and verdict (``pass``, ``fail`` or ``error``) of each check on one table."""
    failing_rows = F.col("failing_rows")
    verdict = first_matching_label(
        {"pass": failing_rows == 0, "fail": failing_rows > 0}, "error"
    )
    results = evaluate_checks(
        {"table": rows}, checks.withColumn("model_name", F.lit("table"))
    )
    return results.select(
        "check_id", "column_name", "check_kind", failing_rows, verdict.alias("verdict")
    )


def find_duplicates(delivered: DataFrame) -> DataFrame:
    """Find duplicate ride keys and count their rows, distinct variants, source files and negative totals.

    Almost all ride keys are unique, so a first pass shuffles only a hash of the key to find candidates. Before
    the join, rows are projected to their key, month and a 64-bit hash of the other columns, which only has to
    distinguish variants of one ride. Full rows are never shuffled, even with too many candidates to broadcast.
    """
    hashed_df = delivered.filter(F.col("tpep_pickup_datetime").isNotNull()).select(
        *RIDE_KEY,
        F.xxhash64(*RIDE_KEY).alias("ride_hash"),
        file_month("source_file").alias("month"),
        row_hash(RIDE_DETAIL_COLUMNS).alias("variant"),
        (F.col("total_amount") < 0).alias("is_negative"),
    )
    # Use an inner join: Spark would push a semi join below the projection and shuffle full-width rows.
    return (
        hashed_df.join(as_lookup(repeated_values(hashed_df, "ride_hash")), "ride_hash")
        .groupBy(*RIDE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("variant").alias("variant_count"),
            F.count_distinct("month").alias("file_count"),
            F.count_if("is_negative").alias("negative_rows"),
        )
        .filter(F.col("row_count") > 1)
    )


def profile_columns(delivered: DataFrame) -> DataFrame:
    """Profile each numeric column per file: missing, zero, negative and exact distinct counts, min, max and mean.

    Null, NaN and infinite values count as missing. All statistics are derived from value counts. Each
    column is scanned once, together with the other columns of the same data type.
    """
    columns_by_type: dict[DataType, list[str]] = {}
    for field in delivered.schema:
        if isinstance(field.dataType, NumericType):
            columns_by_type.setdefault(field.dataType, []).append(field.name)
    month = file_month("source_file").alias("month")
    histogram = union_by_name(
        value_counts(delivered, month, columns) for columns in columns_by_type.values()
    )

    numeric_value = F.col("value").cast("double")
    frequency = F.col("copies")
    value = F.when(is_finite(numeric_value), numeric_value)
    return histogram.groupBy(
        file_name_for_date(F.col("month")).alias("source_file"), "column_name"
    ).agg(
        F.sum(frequency).alias("row_count"),
        sum_where(value.isNull(), frequency).alias("missing_count"),
        sum_where(value == 0, frequency).alias("zero_count"),
        sum_where(value < 0, frequency).alias("negative_count"),
        F.count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        safe_divide(
            F.sum(value * frequency), sum_where(value.isNotNull(), frequency)
        ).alias("mean_value"),
    )


def find_feed_gaps(delivered: DataFrame, longer_than_minutes: int = 60) -> DataFrame:
    """Find gaps between a vendor's consecutive pickups, which may indicate missing data.

    Each day is split into buckets no longer than the gap threshold, so no reportable gap fits inside one and
    only its first and last pickup matter. The per-vendor window then runs over buckets rather than trips.
    """
    pickup = F.col("tpep_pickup_datetime")
    time_bucket = F.floor(
        (F.hour(pickup) * 60 + F.minute(pickup)) / longer_than_minutes
    )
    previous_pickup = F.lag("last_pickup").over(
        Window.partitionBy("vendorid").orderBy("gap_end")
    )
    return (
        delivered.filter(F.col("vendorid").isNotNull() & in_file_month())
        .groupBy(
            "vendorid", pickup.cast("date").alias("day"), time_bucket.alias("slot")
        )
        .agg(F.min(pickup).alias("gap_end"), F.max(pickup).alias("last_pickup"))
        .select("vendorid", previous_pickup.alias("gap_start"), "gap_end")
        .withColumn("gap_minutes", minutes_between("gap_start", "gap_end"))
        .filter(F.col("gap_minutes") > longer_than_minutes)
    )
