"""Entry points that run the catalog reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstrata.catalog import ancestry, files, health, history, landings
from tripstrata.sources.inputs import read_tables

SNAPSHOT_LOG_INPUTS = ("table_snapshots", "catalog_tables")
METADATA_INPUTS = ("catalog_tables", "table_snapshots", "manifest_entries")


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's snapshots with commit time, operation, rows added, total rows and ``is_current`` flag."""
    return history.list_versions(*read_tables(spark, data_dir, *SNAPSHOT_LOG_INPUTS))


def table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each table's growth from its first to its latest snapshot, and flag rollbacks."""
    return history.summarise_growth(*read_tables(spark, data_dir, *SNAPSHOT_LOG_INPUTS))


def snapshot_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each snapshot's ancestry and flag the snapshots in their table's current lineage."""
    return ancestry.trace_lineage(*read_tables(spark, data_dir, *SNAPSHOT_LOG_INPUTS))


def snapshot_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots whose log entry is corrupt or inconsistent with their data files or parent."""
    return health.audit_snapshot_log(
        *read_tables(spark, data_dir, "table_snapshots", "manifest_entries")
    )


def stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver and gold tables that are stale relative to their upstream layer."""
    return health.find_stale_tables(*read_tables(spark, data_dir, *SNAPSHOT_LOG_INPUTS))


def pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each warehouse's landed monthly files that still need loading, and the layer to resume at."""
    return landings.find_pending_loads(
        *read_tables(spark, data_dir, "landing_files", *METADATA_INPUTS)
    )


def landing_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each warehouse's landing files that are incomplete, misnamed, unrecognised, empty or changing in size."""
    return landings.find_landing_problems(
        *read_tables(spark, data_dir, "landing_files")
    )


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each warehouse's sequence of monthly files."""
    return landings.find_missing_months(*read_tables(spark, data_dir, "landing_files"))


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each monthly file's latency from landing to bronze and from bronze to silver."""
    return landings.measure_load_latency(
        *read_tables(spark, data_dir, "landing_files", *METADATA_INPUTS)
    )


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure storage usage per warehouse and layer, and the share used only by non-current snapshots."""
    return files.measure_storage(*read_tables(spark, data_dir, *METADATA_INPUTS))


def compaction_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly table partitions with enough small live files to be worth compacting."""
    return files.find_compaction_candidates(
        *read_tables(spark, data_dir, *METADATA_INPUTS)
    )


def expirable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data files that can be deleted if each table retains only its three latest snapshots and its current one."""
    return files.find_expirable_files(*read_tables(spark, data_dir, *METADATA_INPUTS))
