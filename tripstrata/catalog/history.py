"""Table history reports based on the snapshot log. Counts are reported as logged, never recomputed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.times import from_epoch_millis
from tripstrata.operators.ordered import with_row_number

COMMIT_ORDER = ("sequence_number", "snapshot_id")


def summary_count_or_null(field_name: str) -> Column:
    """Parse a snapshot summary count from its string value, returning null unless it is 1 to 18 digits."""
    raw_value = F.col("summary")[field_name]
    return F.when(raw_value.rlike(r"\A[0-9]{1,18}\z"), raw_value.try_cast("long"))


def summary_count_or_zero(field_name: str) -> Column:
    """Parse a snapshot summary count, defaulting to 0 if it is missing or invalid."""
    return F.coalesce(summary_count_or_null(field_name), F.lit(0))


def with_current_flag(snapshots: DataFrame, tables: DataFrame) -> DataFrame:
    """Add an ``is_current`` column that flags each table's current snapshot."""
    current = tables.selectExpr(
        "table_id", "current_snapshot_id AS snapshot_id", "true AS is_current"
    )
    return snapshots.join(current, ["table_id", "snapshot_id"], "left").fillna(
        False, ["is_current"]
    )


def list_versions(snapshots: DataFrame, tables: DataFrame) -> DataFrame:
    """List every snapshot with its commit ordinal, UTC commit time, operation, row counts and ``is_current`` flag."""
    numbered = with_row_number(snapshots, "ordinal", ["table_id"], COMMIT_ORDER)
    truncated_ms = F.col("timestamp_ms") - F.pmod("timestamp_ms", F.lit(1000))
    return with_current_flag(numbered, tables).select(
        "table_id",
        "snapshot_id",
        "ordinal",
        from_epoch_millis(truncated_ms).cast("string").alias("committed_utc"),
        F.coalesce("summary.operation", F.lit("?")).alias("operation"),
        summary_count_or_zero("added_records").alias("rows_added"),
        summary_count_or_zero("total_records").alias("total_rows"),
        "is_current",
    )


def summarise_growth(snapshots: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the first, latest and current row totals and a rollback flag for each table with multiple snapshots."""
    total = summary_count_or_zero("total_records")
    commit = F.struct(*COMMIT_ORDER, total.alias("total"))
    table_stats = (
        with_current_flag(snapshots, tables)
        .groupBy("table_id")
        .agg(
            F.count("*").alias("snapshot_count"),
            F.min(commit).alias("first"),
            F.max(commit).alias("last"),
            F.max(F.when(F.col("is_current"), total)).alias("current_total"),
        )
        .filter(F.col("snapshot_count") > 1)
    )
    return tables.join(table_stats, "table_id").select(
        "table_id",
        "snapshot_count",
        F.col("first.snapshot_id").alias("first_snapshot_id"),
        F.col("first.total").alias("first_total"),
        F.col("last.total").alias("last_total"),
        F.coalesce(
            F.col("current_snapshot_id") != F.col("last.snapshot_id"), F.lit(False)
        ).alias("rolled_back"),
        "current_total",
    )
