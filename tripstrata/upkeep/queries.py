"""End-to-end history, restatement and maintenance queries over a directory of input tables.

Queries that write tables create their own warehouse in the session's shared checkpoint directory.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.operators.cleaning import TripLimits, has_valid_charge
from tripstrata.operators.joins import union_by_name
from tripstrata.operators.materialize import materialize
from tripstrata.plans import bronze, gold, seeding, silver
from tripstrata.plans.loading import LOADED, commit_files
from tripstrata.plans.reconciliation import (
    gold_trips,
    aggregate_per_file,
    join_file_metrics,
)
from tripstrata.plans.warehouse import TRIP_LAYERS, Warehouse
from tripstrata.sources.inputs import (
    read_archive,
    read_clean_trips,
    read_raw_trips,
    read_table,
    read_tables,
)
from tripstrata.sources.landing import split_by_revision
from tripstrata.sources.literals import create_small_dataframe
from tripstrata.upkeep import history, restatement

REVISION_INPUT_TABLES = ("raw_trips", "reissued_trips")

REVISED_LIMITS = TripLimits(max_fare=1000.0, max_distance=30.0)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all months and list each bronze version's operation and row counts, using only the commit log."""
    versions = seeding.seed_bronze(read_raw_trips(spark, data_dir)).bronze.history()
    return versions.select(
        "version_no", "operation", "rows_added", "total_rows", "is_current"
    )


def load_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise bronze growth from the first monthly load to the last, using only the commit log."""
    return history.summarise_growth(
        seeding.seed_bronze(read_raw_trips(spark, data_dir)).bronze
    )


def as_of_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, billed amount and latest pickup per file as of each bronze version."""
    table = seeding.seed_bronze(read_raw_trips(spark, data_dir)).bronze
    return history.summarise_files_as_of(table, table.log.readable())


def rollback_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest bronze load, rerun ingestion for all files, and return per-file row counts at each step."""
    raw_trips = read_raw_trips(spark, data_dir)
    warehouse = seeding.seed_bronze(raw_trips)
    table = warehouse.bronze
    reverted_version = warehouse.bronze.current()
    table.rollback(max(reverted_version.number - 1, 0))
    after_rollback = table.read()
    before_rollback = table.scan(reverted_version)
    load_results = bronze.ingest_rows(warehouse, raw_trips, reverted_version.partitions)

    reload_flags = [
        (result.source_file, result.outcome == LOADED) for result in load_results
    ]
    metrics = join_file_metrics(
        create_small_dataframe(
            spark, reload_flags, "source_file string, reloaded boolean"
        ),
        aggregate_per_file(after_rollback, "rows_after_rollback"),
        aggregate_per_file(before_rollback, "rows_in_undone_version"),
        aggregate_per_file(table.read(), "rows_at_end"),
    )
    return metrics.select(
        "source_file",
        "rows_after_rollback",
        "rows_in_undone_version",
        "reloaded",
        "rows_at_end",
    )


def gold_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored versions of the payment summary before and after loading the latest month."""
    warehouse = Warehouse.scratch(spark)
    summary = gold.BY_PAYMENT
    trips = read_clean_trips(spark, data_dir)
    is_latest = F.col("_source_file").isin(read_archive(spark, data_dir).files()[-1:])
    gold.replace_table(warehouse, summary, summary.from_trips(trips.filter(~is_latest)))
    gold.replace_table(warehouse, summary, summary.from_trips(trips))
    return history.compare_revenue(
        warehouse.gold(summary.name), summary.key, earlier=1, later=2
    )


def restate_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the reissued months in all layers and return each file's stored revision, row counts and revenue."""
    original_trips, reissued_trips = read_tables(
        spark, data_dir, *REVISION_INPUT_TABLES
    )
    warehouse = seeding.seed_bronze_and_silver(original_trips)
    restatement.restate(warehouse, restatement.get_latest_revisions(reissued_trips))
    return join_file_metrics(
        create_small_dataframe(
            spark,
            warehouse.bronze.current().revisions.items(),
            "source_file string, revision bigint",
        ),
        aggregate_per_file(warehouse.bronze.read(), "bronze_rows"),
        aggregate_per_file(warehouse.silver.read(), "silver_rows", "total_revenue"),
    )


def publish_trip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the published bronze and silver tables by name after a load, a staged write, its commit and a rollback."""
    original_trips, reissued_trips = read_tables(
        spark, data_dir, *REVISION_INPUT_TABLES
    )
    warehouse = Warehouse.scratch(spark, publish_trips=True)
    reissues = restatement.get_latest_revisions(reissued_trips)
    tables = [getattr(warehouse, layer) for layer in TRIP_LAYERS]

    def snapshot_metrics(stage: str) -> DataFrame:
        metrics = (
            aggregate_per_file(
                spark.sql(f"SELECT * FROM {warehouse.trips_name(layer)}"),
                "row_count",
                "billed_amount",
            ).selectExpr(f"'{stage}' AS stage", f"'{layer}' AS layer", "*")
            for layer in TRIP_LAYERS
        )
        return materialize(union_by_name(metrics)).rows

    bronze.ingest_rows(warehouse, original_trips)
    silver.transform_files(warehouse)
    base_versions = [table.current() for table in tables]
    snapshots = [snapshot_metrics("loaded")]

    bronze_rows = bronze.with_provenance(reissues.rows)
    bronze_segments = warehouse.bronze.stage(bronze_rows, reissues.revisions)
    bronze_segments = [
        replace(segment, revision=reissues.revisions[segment.partition])
        for segment in bronze_segments
    ]
    silver_segments = warehouse.silver.stage(
        silver.silver_rows(warehouse.bronze.scan(base_versions[0], bronze_segments)),
        reissues.revisions,
    )
    snapshots.append(snapshot_metrics("uncommitted"))

    silver_segments = [
        segment.stemming_from(source)
        for segment, source in zip(silver_segments, bronze_segments, strict=True)
    ]
    for table, base, staged in zip(
        tables, base_versions, (bronze_segments, silver_segments), strict=True
    ):
        commit_files(table, base, staged, base.schema)
    snapshots.append(snapshot_metrics("restated"))

    for table, base in zip(tables, base_versions, strict=True):
        table.rollback(base.number)
    return union_by_name([*snapshots, snapshot_metrics("rolled_back")])


def reclean_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver with revised fare and distance limits and report each month's row and revenue changes."""
    warehouse = seeding.seed_bronze_and_silver(read_raw_trips(spark, data_dir))
    gold.refresh(warehouse)
    silver_before = warehouse.silver.read()
    old_limits = warehouse.limits
    restatement.reclean(warehouse, REVISED_LIMITS)
    silver_after = warehouse.silver.read()
    metrics = join_file_metrics(
        create_small_dataframe(
            spark, zip(warehouse.bronze.current().partitions), "source_file string"
        ),
        aggregate_per_file(silver_before, "rows_before", "revenue_before"),
        aggregate_per_file(
            silver_after.filter(~has_valid_charge(old_limits)), "admitted_rows"
        ),
        aggregate_per_file(
            silver_before.filter(~has_valid_charge(REVISED_LIMITS)), "dropped_rows"
        ),
        aggregate_per_file(silver_after, "rows_after", "revenue_after"),
        gold_trips(warehouse),
    )
    count_columns = "rows_before", "admitted_rows", "dropped_rows", "rows_after"
    return metrics.select(
        "source_file", *count_columns, "revenue_before", "revenue_after", "gold_trips"
    )


def resync_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back and restate only bronze, resync silver and gold, and report each month's action and row counts."""
    original_trips, reissued_trips = read_tables(
        spark, data_dir, *REVISION_INPUT_TABLES
    )
    warehouse = seeding.seed_bronze_and_silver(original_trips)
    reissues = restatement.get_latest_revisions(reissued_trips)
    gold.refresh(warehouse)
    silver_before = warehouse.silver.read()
    warehouse.bronze.rollback(max(warehouse.bronze.current().number - 1, 0))
    bronze.replace_files(warehouse, reissues.rows, reissues.revisions)
    actions = restatement.resync(warehouse)
    return join_file_metrics(
        create_small_dataframe(
            spark, actions.items(), "source_file string, action string"
        ),
        aggregate_per_file(warehouse.bronze.read(), "bronze_rows"),
        aggregate_per_file(silver_before, "silver_rows_before"),
        aggregate_per_file(warehouse.silver.read(), "silver_rows_after"),
        gold_trips(warehouse),
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and deletes that a silver replica must apply after the reissued months are restated."""
    original_trips, reissued_trips = read_tables(
        spark, data_dir, *REVISION_INPUT_TABLES
    )
    warehouse = seeding.seed_silver_only(original_trips)
    reissues = restatement.get_latest_revisions(reissued_trips)
    replica_version = warehouse.silver.current()
    bronze.replace_files(warehouse, reissues.rows, reissues.revisions)
    silver.transform_files(warehouse)
    return history.read_change_feed(
        warehouse.silver, replica_version, warehouse.silver.current()
    )


def daily_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reissued months into the daily totals table and return each day's change type."""
    warehouse = Warehouse.scratch(spark)
    restatement.store_daily_totals(warehouse, read_clean_trips(spark, data_dir))
    reissues = restatement.get_latest_revisions(
        read_table(spark, data_dir, "reissued_trips")
    )
    return restatement.upsert_daily_totals(warehouse, reissues)


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip rows added or removed by the latest revision of each reissued file."""
    original_trips, reissued_trips = read_tables(
        spark, data_dir, *REVISION_INPUT_TABLES
    )
    return restatement.get_changed_rows(
        original_trips, restatement.get_latest_revisions(reissued_trips)
    )


def reissue_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, withdrawn and corrected rides per reissued file, with the changed columns and net amount change."""
    return restatement.summarise_corrections(reissue_diff(spark, data_dir))


def expire_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every reissue to bronze, expire all but the current version, and count the rows removed from storage."""
    original_trips, reissued_trips = read_tables(
        spark, data_dir, *REVISION_INPUT_TABLES
    )
    warehouse = seeding.seed_bronze(original_trips)
    for revision, files, rows in split_by_revision(reissued_trips):
        bronze.replace_files(warehouse, rows, dict.fromkeys(files, revision))

    table = warehouse.bronze
    counts_before = materialize(
        aggregate_per_file(table.read_storage(), "stored_rows_before")
    ).rows
    table.expire(keep=1)
    metrics = join_file_metrics(
        counts_before,
        aggregate_per_file(table.read(), "current_rows"),
        aggregate_per_file(table.read_storage(), "stored_rows_after"),
    )
    return metrics.withColumn(
        "freed_rows", F.col("stored_rows_before") - F.col("stored_rows_after")
    )
