"""Streaming queries over a directory of input tables.

Each query replays the raw trips in chunks, stopping and restarting its stream between them, and returns the
output table written under the session's shared checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripstrata.operators.cleaning import VALIDATED_COLUMNS
from tripstrata.plans.warehouse import Warehouse
from tripstrata.schemas import TRIP_COLUMNS
from tripstrata.sources.inputs import read_raw_trips, read_tables
from tripstrata.sources.scratch import new_scratch_path
from tripstrata.sources.versioned import VersionedTable
from tripstrata.streaming import layers, repeats, summaries
from tripstrata.streaming.replay import replay_files, replay_rows


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream monthly files from a landing directory into bronze and return the table."""
    warehouse = Warehouse.scratch(spark)
    checkpoint = new_scratch_path(spark, "progress")
    for landing in replay_files(read_raw_trips(spark, data_dir)):
        layers.load_bronze(landing, warehouse, checkpoint)
    return warehouse.bronze.read().drop("_ingested_at")


def stream_silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cleaned, decoded trips with their boroughs into a Parquet table and return it."""
    raw_df, zones_df = read_tables(spark, data_dir, "raw_trips", "taxi_zones")
    path = new_scratch_path(spark, "table")
    checkpoint = new_scratch_path(spark, "progress")
    for stream_df in replay_rows(raw_df):
        trips_df = layers.enrich_trips(stream_df, zones_df)
        layers.append_trips(trips_df, path, checkpoint)
    return spark.read.schema(trips_df.schema).parquet(path)


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips deduplicated across files, micro-batches and runs."""
    table = repeats.distinct_trips_table(spark, new_scratch_path(spark, "table"))
    return _replay_into(table, repeats.deduplicate, data_dir, TRIP_COLUMNS).select(
        *TRIP_COLUMNS
    )


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary per pickup date and payment method, maintained by streaming upserts."""
    table = VersionedTable(spark, new_scratch_path(spark, "table"))
    columns = (*VALIDATED_COLUMNS, "payment_type", "tip_amount", "total_amount")
    return _replay_into(table, summaries.summarise_payments, data_dir, columns)


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup and passenger counts per zone and one-hour sliding window."""
    table = summaries.zone_demand_table(spark, new_scratch_path(spark, "table"))
    columns = (*VALIDATED_COLUMNS, "pulocationid")
    return _replay_into(table, summaries.count_zone_demand, data_dir, columns).drop(
        "window_month"
    )


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts still active after the replay: vendor and date pairs with a rejection rate above 25%."""
    table = VersionedTable(spark, new_scratch_path(spark, "table"))
    return _replay_into(
        table, summaries.alert_on_rejects, data_dir, (*VALIDATED_COLUMNS, "vendorid")
    )


def _replay_into(
    table: VersionedTable,
    job: Callable[[DataFrame, VersionedTable, str], None],
    data_dir: str,
    columns: Sequence[str],
) -> DataFrame:
    checkpoint = new_scratch_path(table.spark, "progress")
    for stream_df in replay_rows(
        read_raw_trips(table.spark, data_dir).select(*columns)
    ):
        job(stream_df, table, checkpoint)
    return table.read()
