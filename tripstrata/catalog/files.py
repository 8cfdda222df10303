"""Resolve the live data files of a snapshot, and report on compaction, expiry and storage usage.

A file is live in a snapshot if the snapshot's ancestry adds it and does not delete its path. Files added by
commits that were rolled back are therefore not live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.catalog.ancestry import Ancestry
from tripstrata.catalog.history import COMMIT_ORDER
from tripstrata.functions.amounts import percent, sum_where

MIB = 1024 * 1024
FILE_KEY = ["table_id", "file_path"]
TIP_SALTS = 16


def live_files(tips: DataFrame, snapshots: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each row of ``tips`` to the live manifest entries of the snapshot in its ``tip`` column."""
    ancestors = Ancestry(snapshots).of(tips.select("tip"))
    status = F.col("entry_status")
    added = ancestors.join(entries.filter(status == "added"), "snapshot_id")
    deleted = ancestors.join(entries.filter(status == "deleted"), "snapshot_id").select(
        "tip", "file_path"
    )
    live_entries = added.join(deleted.distinct(), ["tip", "file_path"], "left_anti")
    # Salt the join key to avoid skew, since one table may hold most of the files.
    salted_entries = live_entries.withColumn(
        "salt", F.pmod(F.hash("file_path"), F.lit(TIP_SALTS))
    )
    salted_tips = tips.withColumn(
        "salt", F.expr(f"explode(sequence(0, {TIP_SALTS - 1}))")
    )
    return salted_entries.join(salted_tips, ["tip", "salt"]).drop("salt")


def current_files(
    tables: DataFrame, snapshots: DataFrame, entries: DataFrame
) -> DataFrame:
    """Join each catalog table to the live manifest entries of its current snapshot."""
    return live_files(
        tables.withColumnRenamed("current_snapshot_id", "tip"), snapshots, entries
    )


def stored_files(
    tables: DataFrame, snapshots: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return every file added by any snapshot of a catalog table, with its maximum logged record count and size."""
    return (
        entries.filter(F.col("entry_status") == "added")
        .join(snapshots.join(tables, "table_id", "left_semi"), "snapshot_id")
        .groupBy(*FILE_KEY)
        .agg(
            F.max("record_count").alias("record_count"),
            F.max("file_size_bytes").alias("file_size_bytes"),
        )
    )


def find_compaction_candidates(
    tables: DataFrame,
    snapshots: DataFrame,
    entries: DataFrame,
    small_below: int = 32 * MIB,
    target_bytes: int = 128 * MIB,
) -> DataFrame:
    """Find monthly partitions with two or more small live files, and how many files those would compact into."""
    is_small = F.col("file_size_bytes") < small_below
    target_files = F.greatest(
        F.lit(1), F.expr(f"(small_bytes - 1) div {target_bytes} + 1")
    )
    return (
        current_files(tables, snapshots, entries)
        .groupBy("table_id", "source_file")
        .agg(
            F.count("*").alias("live_files"),
            F.count_if(is_small).alias("small_files"),
            F.sum(F.when(is_small, F.col("record_count"))).alias("small_records"),
            F.sum(F.when(is_small, F.col("file_size_bytes"))).alias("small_bytes"),
        )
        .filter(F.col("small_files") > 1)
        .withColumn("target_files", target_files)
    )


def find_expirable_files(
    tables: DataFrame, snapshots: DataFrame, entries: DataFrame, keep: int = 3
) -> DataFrame:
    """Find files that can be deleted if each table retains its latest ``keep`` snapshots and its current one."""
    newest_first = Window.partitionBy("table_id").orderBy(*map(F.desc, COMMIT_ORDER))
    # Spark applies the rank limit within each task before the shuffle (window group limit).
    recent = snapshots.withColumn("age", F.row_number().over(newest_first)).filter(
        F.col("age") <= keep
    )
    retained = tables.select("table_id", "current_snapshot_id").union(
        recent.select("table_id", "snapshot_id")
    )
    in_use = (
        live_files(retained.toDF("table_id", "tip").distinct(), snapshots, entries)
        .select(*FILE_KEY)
        .distinct()
    )
    return stored_files(tables, snapshots, entries).join(in_use, FILE_KEY, "left_anti")


def measure_storage(
    tables: DataFrame, snapshots: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return file and byte totals per warehouse and layer, and the share of bytes only non-current snapshots use."""
    live = (
        current_files(tables, snapshots, entries)
        .select(*FILE_KEY, F.lit(True).alias("is_live"))
        .distinct()
    )
    size = F.col("file_size_bytes")
    is_live = F.col("is_live")
    return (
        stored_files(tables, snapshots, entries)
        .join(live, FILE_KEY, "left")
        .groupBy("table_id", is_live)
        .agg(F.count("*").alias("files"), F.sum(size).alias("file_size_bytes"))
        .join(tables, "table_id")
        .groupBy("warehouse_id", "layer")
        .agg(
            F.sum("files").alias("stored_files"),
            F.sum(size).alias("stored_bytes"),
            sum_where(is_live, F.col("files")).alias("live_files"),
            sum_where(is_live, size).alias("live_bytes"),
            percent(sum_where(is_live.isNull(), size), F.sum(size)).alias(
                "history_pct"
            ),
        )
    )
