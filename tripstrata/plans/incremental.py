"""Incremental gold refresh: merge each month once into running subtotals per summary key, without rescanning history.

The state table stores each month's contribution alongside the running subtotal, so a month can later be
replaced or removed without reading the other months. The list of merged months is committed atomically
with the subtotals, so the two stay consistent even if a merge is interrupted.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.months import file_of_month
from tripstrata.operators.totals import (
    MEAN_METRICS,
    subtotal_merge_aggregates,
    figure,
    precise_figure,
)
from tripstrata.plans import gold
from tripstrata.plans.warehouse import Warehouse
from tripstrata.sources.commit_log import Version

STATE_TABLE = "running_subtotals"

# Identifies the source file of a per-file subtotal in the state table; null for running subtotals.
SOURCE_FILE_COLUMN = "_source_file"


def merge_month(warehouse: Warehouse, month: str) -> bool:
    """Merge one silver month (``YYYY-MM``) into the state table. Return False if already merged or not in silver."""
    return merge_files(warehouse, warehouse.silver.current(), [file_of_month(month)])


def merge_files(
    warehouse: Warehouse, silver_version: Version, files: Collection[str]
) -> bool:
    """Merge files from a silver version into the state table and update previously merged files, in one commit.

    Reads only the state table and the new or changed files. Returns False if there was nothing to merge.
    """
    state_table = warehouse.gold(STATE_TABLE)
    base_version = state_table.current()
    previous_writes = base_version.notes.get("merged", {})
    target_files = sorted({*previous_writes, *files} & silver_version.partitions.keys())
    current_writes = {
        name: [segment.write for segment in silver_version.segments_of([name])]
        for name in target_files
    }
    if current_writes == previous_writes:
        return False

    unchanged_files = {
        name
        for name in target_files
        if previous_writes.get(name) == current_writes[name]
    }
    trips_df = warehouse.silver.scan(
        silver_version,
        silver_version.segments_of(current_writes.keys() - unchanged_files),
    )
    subtotals_df = gold.compute_summary_subtotals(trips_df, SOURCE_FILE_COLUMN)
    if unchanged_files:
        subtotals_df = subtotals_df.unionByName(
            state_table.scan(base_version).filter(
                F.col(SOURCE_FILE_COLUMN).isin(*unchanged_files)
            )
        )
    per_file_keys = [*gold.STACKED_KEY, SOURCE_FILE_COLUMN]
    updated_df = subtotals_df.groupingSets(
        [per_file_keys, gold.STACKED_KEY], *per_file_keys
    ).agg(*subtotal_merge_aggregates())
    state_table.overwrite(base_version, updated_df, notes={"merged": current_writes})
    return True


def refresh(warehouse: Warehouse) -> dict[str, int]:
    """Merge all silver changes, then overwrite the gold tables using only the state table."""
    silver_version = warehouse.silver.current()
    merge_files(warehouse, silver_version, silver_version.partitions)
    return gold.write_summaries(
        warehouse, _read_running_subtotals(warehouse), silver_version.number
    )


def read_merged_metrics(warehouse: Warehouse) -> DataFrame:
    """Return all metrics per summary key in the state table, with revenue to the cent and means at full precision."""
    metric_cols = [
        precise_figure(name) if name in MEAN_METRICS else figure(name)
        for name in gold.STACKED_METRICS
    ]
    return _read_running_subtotals(warehouse).select(
        *gold.STACKED_KEY, "total_trips", *metric_cols
    )


def _read_running_subtotals(warehouse: Warehouse) -> DataFrame:
    state_table = warehouse.gold(STATE_TABLE)
    if not state_table.current().number:
        return gold.compute_summary_subtotals(warehouse.silver.read(partitions=()))
    return state_table.read().filter(F.col(SOURCE_FILE_COLUMN).isNull())
