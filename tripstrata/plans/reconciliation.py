"""Reconciliation metrics per monthly source file, read independently from each layer's stored table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tripstrata.functions.amounts import (
    from_hundredths,
    money_sum,
    percent,
    sum_hundredths,
)
from tripstrata.functions.months import file_name_for_date, file_of_month
from tripstrata.functions.times import pickup_month
from tripstrata.operators.joins import union_by_name
from tripstrata.plans import gold, views
from tripstrata.plans.loading import find_out_of_sync_files
from tripstrata.plans.warehouse import Warehouse
from tripstrata.sources.literals import create_small_dataframe
from tripstrata.sources.versioned import VersionedTable


def aggregate_per_file(
    df: DataFrame, count_alias: str, amount_alias: str | None = None
) -> DataFrame:
    """Count bronze or silver rows per ``source_file``, and sum ``total_amount`` if ``amount_alias`` is given."""
    amount_aggs = (
        [money_sum("total_amount").alias(amount_alias)] if amount_alias else []
    )
    return df.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count("*").alias(count_alias), *amount_aggs
    )


def gold_trips(warehouse: Warehouse) -> DataFrame:
    """Sum the daily summary's trip counts by month, keyed by that month's ``source_file``."""
    source_file_col = file_name_for_date(F.col("pickup_date")).alias("source_file")
    return (
        warehouse.gold(gold.BY_DAY.name)
        .read()
        .groupBy(source_file_col)
        .agg(F.sum("total_trips").alias("gold_trips"))
    )


def count_commits_per_file(table: VersionedTable, count_alias: str) -> DataFrame:
    """Count the readable versions that wrote rows for each ``source_file``, using only the commit log."""
    segments = {
        segment
        for version_number in table.log.readable()
        for segment in table.log[version_number].segments
    }
    commit_counts = Counter(segment.partition for segment in segments)
    return create_small_dataframe(
        table.spark, commit_counts.items(), f"source_file string, {count_alias} bigint"
    )


def join_file_metrics(files_df: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Left-join per-file metrics on ``source_file``. Counts default to 0 when a layer has no rows for a file."""
    for metric_df in metric_dfs:
        files_df = files_df.join(metric_df, "source_file", "left")
    return files_df.fillna(
        0, [field.name for field in files_df.schema if field.dataType == LongType()]
    )


def audit_loads(warehouse: Warehouse) -> DataFrame:
    """Reconcile row counts and amounts across bronze, silver and gold for every file present in any layer.

    A file is ``reconciled`` if its gold and silver trip counts match and all its silver data comes from the current
    bronze load. As in gold, a trip recovered from an adjacent month's file counts towards its pickup month.
    """
    bronze_version = warehouse.bronze.current()
    silver_version = warehouse.silver.current()
    stale_files = find_out_of_sync_files(silver_version, bronze_version)
    sync_statuses = [
        (name, name not in stale_files)
        for name in bronze_version.partitions | silver_version.partitions
    ]
    silver_metrics_df = (
        warehouse.silver.read()
        .groupBy(pickup_month())
        .agg(
            F.count("*").alias("silver_rows"),
            money_sum("total_amount").alias("silver_amount"),
        )
        .withColumn("source_file", file_name_for_date(F.col("pickup_month")))
    )
    files_df = create_small_dataframe(
        warehouse.spark, sync_statuses, "source_file string, in_step boolean"
    )
    layer_metrics_df = join_file_metrics(
        files_df.join(gold_trips(warehouse), "source_file", "full"),
        aggregate_per_file(warehouse.bronze.read(), "bronze_rows", "bronze_amount"),
        silver_metrics_df,
    )
    bronze_count = F.col("bronze_rows")
    silver_count = F.col("silver_rows")
    counts_match = F.col("gold_trips") == silver_count
    return layer_metrics_df.filter(F.col("in_step").isNotNull() | ~counts_match).select(
        "source_file",
        bronze_count,
        silver_count,
        (bronze_count - silver_count).alias("rejected_rows"),
        percent(silver_count, bronze_count).alias("kept_pct"),
        "bronze_amount",
        "silver_amount",
        "gold_trips",
        (counts_match & F.col("in_step")).alias("reconciled"),
    )


def monthly_progress(warehouse: Warehouse, months: Iterable[str]) -> DataFrame:
    """Return the number of rows each month added to bronze and silver, with cumulative row counts and revenue."""
    schedule = [(month, file_of_month(month)) for month in months]
    silver_metrics_df = (
        warehouse.silver.read()
        .groupBy(F.col("_source_file").alias("source_file"))
        .agg(
            F.count("*").alias("silver_added"),
            sum_hundredths("total_amount").alias("cents"),
        )
    )
    monthly_df = join_file_metrics(
        create_small_dataframe(
            warehouse.spark, schedule, "run_month string, source_file string"
        ),
        aggregate_per_file(warehouse.bronze.read(), "bronze_added"),
        silver_metrics_df,
    )
    cumulative_window = Window.orderBy(
        "run_month"
    )  # Safe without partitionBy: there is only one row per month
    return monthly_df.select(
        "run_month",
        "bronze_added",
        "silver_added",
        F.sum("bronze_added").over(cumulative_window).alias("bronze_total"),
        F.sum("silver_added").over(cumulative_window).alias("silver_total"),
        from_hundredths(F.sum("cents").over(cumulative_window)).alias(
            "revenue_to_date"
        ),
    )


def relation_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total trips for each bronze, silver and gold table and each published view."""
    layers = {"bronze": warehouse.bronze.read(), "silver": warehouse.silver.read()}
    summaries = gold.read_tables(warehouse) | views.read_views(warehouse)
    schema = "relation_name string, row_count bigint, total_trips bigint"
    zero_counts_df = create_small_dataframe(
        warehouse.spark, [(name, 0, 0) for name in layers | summaries], schema
    )
    count_dfs = [
        *(
            df.select(F.lit(name), F.count("*"), F.count("*"))
            for name, df in layers.items()
        ),
        *(
            df.select(F.lit(name), F.lit(1), "total_trips")
            for name, df in summaries.items()
        ),
    ]
    return (
        union_by_name(
            [zero_counts_df, *(df.toDF(*zero_counts_df.columns) for df in count_dfs)]
        )
        .groupBy("relation_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("total_trips").alias("total_trips"),
        )
    )
