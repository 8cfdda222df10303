"""End-to-end queries that exercise the layers, views and pipeline runs on a directory of input tables.

Queries that write tables create their own scratch warehouse in the session's shared checkpoint directory.
"""

from __future__ import annotations

from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.months import month_of_file, month_range
from tripstrata.operators.cleaning import rejected_rows
from tripstrata.operators.joins import union_by_name
from tripstrata.operators.materialize import materialize
from tripstrata.plans import (
    bronze,
    gold,
    incremental,
    reconciliation,
    runs,
    seeding,
    silver,
    views,
)
from tripstrata.plans.declared_tests import run_test_file
from tripstrata.plans.loading import write_and_commit_files
from tripstrata.plans.reconciliation import aggregate_per_file, join_file_metrics
from tripstrata.plans.view_tests import run_tests
from tripstrata.plans.warehouse import Warehouse
from tripstrata.sources.inputs import (
    read_archive,
    read_clean_trips,
    read_raw_trips,
    read_tables,
)
from tripstrata.sources.landing import split_by_revision
from tripstrata.sources.literals import create_small_dataframe

# First and last month of the monthly schedule.
BACKFILL_RANGE = ("2024-01", "2024-10")

WIDER_REPORT_WINDOW = (date(2023, 12, 15), date(2024, 12, 15))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every monthly file twice and return bronze, with each row loaded once with its source file and load time."""
    warehouse = Warehouse.scratch(spark)
    archive = read_archive(spark, data_dir)
    bronze.ingest_files(warehouse, archive)
    for name in archive.files():
        bronze.ingest_month(warehouse, archive, month_of_file(name))
    return warehouse.bronze.read()


def skip_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest original (revision 0) and reissued files into bronze in order, and return the outcome of each load."""
    original_df, reissued_df = read_tables(
        spark, data_dir, "raw_trips", "reissued_trips"
    )
    all_revisions_df = reissued_df.unionByName(
        original_df.withColumn("revision", F.lit(bronze.INITIAL_REVISION))
    )
    warehouse, load_log = Warehouse.scratch(spark), []
    for revision, row_counts, revision_df in split_by_revision(all_revisions_df):
        for result in bronze.ingest_rows(warehouse, revision_df, row_counts):
            load_log.append(
                (
                    result.source_file,
                    revision,
                    row_counts[result.source_file],
                    result.outcome,
                )
            )
    outcomes_df = create_small_dataframe(
        spark,
        load_log,
        "source_file string, revision bigint, offered_rows bigint, outcome string",
    )
    return join_file_metrics(
        outcomes_df, aggregate_per_file(warehouse.bronze.read(), "stored_rows")
    )


def schema_evolution_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the original files, then files with a new column and different numeric types, and return bronze."""
    original_df, evolved_df = read_tables(spark, data_dir, "raw_trips", "evolved_trips")
    warehouse = seeding.seed_bronze(original_df)
    bronze.ingest_rows(warehouse, evolved_df)
    bronze_df = warehouse.bronze.read()
    # If every evolved file was skipped, the table lacks the new columns, so add them as nulls.
    missing_fields = [
        field
        for field in evolved_df.drop("source_file").schema
        if field.name not in bronze_df.columns
    ]
    null_cols = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in missing_fields
    ]
    return bronze_df.select(
        *bronze_df.drop("_source_file", "_ingested_at").columns,
        *null_cols,
        "_source_file",
    )


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every month through bronze and return silver, with one decoded and enriched row per clean trip."""
    return seeding.seed_bronze_and_silver(read_raw_trips(spark, data_dir)).silver.read()


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the quarantine table: every row that fails validation, with all its rejection reasons."""
    quarantine = Warehouse.scratch(spark).quarantine
    write_and_commit_files(quarantine, rejected_rows(read_raw_trips(spark, data_dir)))
    return quarantine.read()


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two full refreshes from the stored silver table and return the four gold tables, stacked."""
    warehouse = seeding.seed_silver_only(read_raw_trips(spark, data_dir))
    gold.refresh(warehouse)
    gold.refresh(warehouse)
    return gold.stack_summaries(gold.read_tables(warehouse), "gold_table")


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge one month at a time into the state table and return all metrics for every summary key."""
    warehouse = seeding.seed_silver_only(read_raw_trips(spark, data_dir))
    for name in warehouse.silver.current().partitions:
        incremental.merge_month(warehouse, month_of_file(name))
    return incremental.read_merged_metrics(warehouse)


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the gold table of trips, mean fare and mean distance per hour of the day."""
    return _load_gold_summary(spark, data_dir, gold.BY_HOUR)


def trips_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the gold table of trips, revenue and mean tip per payment method."""
    return _load_gold_summary(spark, data_dir, gold.BY_PAYMENT)


def vendor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the gold table of trips and mean fare, distance and duration per vendor."""
    return _load_gold_summary(spark, data_dir, gold.BY_VENDOR)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the gold table of trips, revenue, mean fare and mean distance per pickup date."""
    return _load_gold_summary(spark, data_dir, gold.BY_DAY)


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours of the day, busiest first, with their share of all trips and time period label."""
    return views.PEAK_HOURS.from_trips(read_clean_trips(spark, data_dir))


def revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment methods ordered by revenue, with their shares of total revenue and trips."""
    return views.REVENUE_BY_PAYMENT.from_trips(read_clean_trips(spark, data_dir))


def vendor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics per meter vendor, including fare per mile and market share."""
    return views.VENDOR_COMPARISON.from_trips(read_clean_trips(spark, data_dir))


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips and revenue within the report window, with the change from the previous reported day."""
    return views.WEEKLY_TRENDS.from_trips(read_clean_trips(spark, data_dir))


def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all eight views over stored gold tables, and return the four staging views, stacked."""
    return gold.stack_summaries(
        views.read_views(
            _build_published_warehouse(spark, data_dir), views.STAGING_VIEWS
        ),
        "view_name",
    )


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared column tests on the published views and return the result of each."""
    return run_tests(
        spark, views.read_views(_build_published_warehouse(spark, data_dir))
    ).as_table(spark)


def warehouse_tests_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tests in ``trip_tests.json`` on a loaded warehouse's tables and views, and return the result of each."""
    warehouse = seeding.seed_bronze_and_silver(read_raw_trips(spark, data_dir))
    gold.refresh(warehouse)
    with resources.as_file(resources.files(__package__) / "trip_tests.json") as path:
        return run_test_file(warehouse, f"file:{path.resolve()}").as_report(spark)


def change_report_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report after each of three runs: load all but the latest month, widen the window, load the latest.

    Only the second run sets a report window. The third uses the window persisted in the warehouse.
    """
    root = Warehouse.scratch(spark).root
    archive = read_archive(spark, data_dir)
    reports = []
    schedule = [
        (archive.files()[:-1], None),
        ([], WIDER_REPORT_WINDOW),
        (archive.files()[-1:], None),
    ]
    for run_no, (files, window) in enumerate(schedule, start=1):
        warehouse = Warehouse(spark, root, report_window=window, publish_trips=False)
        runs.run_files(warehouse, archive, files, publish=False)
        views.publish(warehouse)
        daily_df = spark.table(warehouse.qualified(views.WEEKLY_TRENDS.name))
        report_df = daily_df.selectExpr(
            f"{run_no}L AS run_no", "pickup_date", "total_trips", "total_revenue"
        )
        reports.append(materialize(report_df).rows)
    return union_by_name(reports)


def monthly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier months, run the latest month twice, and return row and trip counts per table and view."""
    warehouse = Warehouse.scratch(spark)
    archive = read_archive(spark, data_dir)
    if not archive.files():
        return reconciliation.relation_sizes(
            _build_published_warehouse(spark, data_dir)
        )
    *earlier_files, latest_file = archive.files()
    bronze.ingest_files(warehouse, archive, earlier_files)
    silver.transform_files(warehouse, earlier_files)
    runs.run_month(warehouse, archive, month_of_file(latest_file))
    runs.run_month(warehouse, archive, month_of_file(latest_file))
    return reconciliation.relation_sizes(warehouse)


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only the scheduled months into an empty warehouse, and return monthly row counts with running totals."""
    warehouse = Warehouse.scratch(spark)
    runs.backfill(warehouse, read_archive(spark, data_dir), *BACKFILL_RANGE)
    return reconciliation.monthly_progress(warehouse, month_range(*BACKFILL_RANGE))


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure after the latest file's silver rows are staged but not committed, then restart.

    Returns, per file, the silver row count visible before the restart and the final counts in every layer.
    """
    interrupted_warehouse = Warehouse.scratch(spark)
    archive = read_archive(spark, data_dir)
    files = archive.files()
    bronze.ingest_files(interrupted_warehouse, archive)
    silver.transform_files(interrupted_warehouse, files[:-1])
    interrupted_warehouse.silver.stage(
        silver.silver_rows(interrupted_warehouse.bronze.read(partitions=files[-1:]))
    )

    warehouse = Warehouse(spark, interrupted_warehouse.root)
    silver_before_restart_df = warehouse.silver.read()
    runs.run_landed(warehouse, archive, publish=False)

    return join_file_metrics(
        aggregate_per_file(warehouse.bronze.read(), "bronze_rows"),
        aggregate_per_file(silver_before_restart_df, "silver_rows_at_stop"),
        aggregate_per_file(warehouse.silver.read(), "silver_rows"),
        reconciliation.count_commits_per_file(warehouse.bronze, "bronze_commits"),
        reconciliation.gold_trips(warehouse),
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files through the three layers, and reconcile row counts and amounts across the stored tables."""
    warehouse = seeding.seed_bronze_and_silver(read_raw_trips(spark, data_dir))
    gold.refresh(warehouse)
    return reconciliation.audit_loads(warehouse)


def _load_gold_summary(
    spark: SparkSession, data_dir: str, summary: gold.SummarySpec
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    gold.replace_table(
        warehouse, summary, summary.from_trips(read_clean_trips(spark, data_dir))
    )
    return warehouse.gold(summary.name).read().drop("_created_at").orderBy(summary.key)


def _build_published_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    gold.refresh_from_trips(warehouse, read_clean_trips(spark, data_dir))
    views.publish(warehouse)
    return warehouse
