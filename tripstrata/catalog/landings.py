"""Landing folder reports: invalid files, missing months, pending loads and load latency."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.catalog.files import current_files
from tripstrata.functions.labels import first_matching_label
from tripstrata.functions.months import (
    FILE_PATTERN,
    FILE_PREFIX,
    PARTIAL_FILE_SUFFIX,
    file_month,
    is_trip_file,
)
from tripstrata.functions.times import (
    from_epoch_millis,
    minutes_between,
    month_label,
    month_number,
)

LANDED_FILE_KEY = ["warehouse_id", "file_name"]
ROW_LAYERS = ("bronze", "silver")


def monthly_listings(listings: DataFrame) -> DataFrame:
    """Return each warehouse's files that match the monthly file name pattern, with their earliest ``landed_at``."""
    monthly_files = listings.filter(is_trip_file(F.col("file_name")))
    return monthly_files.groupBy(*LANDED_FILE_KEY).agg(
        F.min("modified_at").alias("landed_at")
    )


def find_pending_loads(
    listings: DataFrame, tables: DataFrame, snapshots: DataFrame, entries: DataFrame
) -> DataFrame:
    """Find each warehouse's landed monthly files missing from bronze or silver, with the next layer and load order."""
    month_window = Window.partitionBy("warehouse_id").orderBy(
        "file_name"
    )  # at most one row per month
    return (
        _with_loaded_flags(monthly_listings(listings), tables, snapshots, entries)
        .filter(~(F.col("in_bronze") & F.col("in_silver")))
        .select(
            *LANDED_FILE_KEY,
            F.when(F.col("in_bronze"), "silver")
            .otherwise("bronze")
            .alias("next_layer"),
            F.row_number().over(month_window).cast("long").alias("load_order"),
        )
    )


def find_landing_problems(listings: DataFrame) -> DataFrame:
    """Find listed files that ingestion would silently skip, or would load even though they may be incomplete.

    A monthly file is ``empty`` if no listing has a positive size, or ``changed_size`` if its size varies between
    listings. Other files are ``unfinished`` downloads, ``misnamed`` monthly files, or ``stray`` (unrecognised).
    """
    name = F.col("file_name")
    min_size = F.col("least_bytes")
    max_size = F.col("greatest_bytes")
    problems = {
        "empty": is_trip_file(name) & (max_size <= 0),
        "changed_size": is_trip_file(name) & (min_size != max_size),
        "unfinished": name.rlike(
            rf"\A{FILE_PATTERN}{re.escape(PARTIAL_FILE_SUFFIX)}\z"
        ),
        "misnamed": ~is_trip_file(name) & F.lower(name).contains(FILE_PREFIX),
        "stray": ~is_trip_file(name),
    }
    return (
        listings.groupBy(*LANDED_FILE_KEY)
        .agg(
            F.min("size_bytes").alias("least_bytes"),
            F.max("size_bytes").alias("greatest_bytes"),
            F.max("modified_at").alias("last_modified_at"),
        )
        .withColumn("problem", first_matching_label(problems))
        .filter(F.col("problem").isNotNull())
    )


def find_missing_months(listings: DataFrame) -> DataFrame:
    """Find ranges of months with no file between each warehouse's first and last landed month."""
    month = file_month("file_name")
    month_window = Window.partitionBy("warehouse_id").orderBy(
        "file_name"
    )  # at most one row per month
    previous_month = F.col("month_before")
    return (
        monthly_listings(listings)
        .withColumn("month_before", F.lag(month).over(month_window))
        .select(
            "warehouse_id",
            month_label(F.add_months(previous_month, 1)).alias("first_missing"),
            month_label(F.add_months(month, -1)).alias("last_missing"),
            (month_number(month) - month_number(previous_month) - 1)
            .cast("long")
            .alias("missing_months"),
        )
        .filter(F.col("missing_months") > 0)
    )


def measure_load_latency(
    listings: DataFrame, tables: DataFrame, snapshots: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return each landed monthly file's first bronze and silver commit times, and the latency of each step.

    Listing times are assumed to be UTC, like commit times. Steps that never ran are null. A load that was later
    rolled back or deleted keeps its timestamp; ``in_bronze`` and ``in_silver`` show whether the file is still live.
    """
    committed_at = from_epoch_millis(F.col("timestamp_ms"))
    first_commits = (
        entries.filter(F.col("entry_status") == "added")
        .select("snapshot_id", F.col("source_file").alias("file_name"))
        .distinct()
        .join(
            snapshots.join(tables.filter(F.col("layer").isin(*ROW_LAYERS)), "table_id"),
            "snapshot_id",
        )
        .groupBy(*LANDED_FILE_KEY)
        .agg(
            *(
                F.min(F.when(F.col("layer") == layer, committed_at)).alias(
                    f"{layer}_at"
                )
                for layer in ROW_LAYERS
            )
        )
    )
    latency_columns = {
        "minutes_to_bronze": minutes_between("landed_at", "bronze_at"),
        "minutes_to_silver": minutes_between("bronze_at", "silver_at"),
    }
    latencies = (
        monthly_listings(listings)
        .join(first_commits, LANDED_FILE_KEY, "left")
        .withColumns(latency_columns)
    )
    return _with_loaded_flags(latencies, tables, snapshots, entries)


def _with_loaded_flags(
    files: DataFrame, tables: DataFrame, snapshots: DataFrame, entries: DataFrame
) -> DataFrame:
    loaded_flags = (
        current_files(
            tables.filter(F.col("layer").isin(*ROW_LAYERS)), snapshots, entries
        )
        .groupBy("warehouse_id", F.col("source_file").alias("file_name"))
        .agg(
            *(
                F.bool_or(F.col("layer") == layer).alias(f"in_{layer}")
                for layer in ROW_LAYERS
            )
        )
    )
    return files.join(loaded_flags, LANDED_FILE_KEY, "left").fillna(False)
