"""Test catalog reports against warehouses written by this library."""

from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows, to_tuples
from tests.rows import (
    FEBRUARY,
    JANUARY,
    make_df,
    write_landing_files,
    make_three_month_trips,
    make_trip,
)
from tripstrata import schemas
from tripstrata.analyses import AnalysisInputs, run_analysis
from tripstrata.catalog.files import current_files
from tripstrata.catalog.inventory import Inventory
from tripstrata.plans import bronze, gold, seeding, silver
from tripstrata.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def eventful(spark, tmp_path_factory) -> Warehouse:
    """Build a warehouse with March missing from silver and gold.

    In bronze, January is overwritten, that overwrite is rolled back, and then February is overwritten.
    """
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("fleet") / "north side"))
    bronze.ingest_rows(warehouse, make_df(spark, make_three_month_trips()))
    silver.transform_files(warehouse, [JANUARY, FEBRUARY])
    gold.refresh(warehouse)
    bronze.replace_files(warehouse, make_df(spark, [make_trip()]), {JANUARY: 1})
    warehouse.bronze.rollback(3)
    bronze.replace_files(
        warehouse, make_df(spark, [make_trip("2024-02-01")] * 2), {FEBRUARY: 1}
    )
    return warehouse


def test_inventory_matches_catalog_schemas_and_lists_live_files(spark, eventful):
    other_warehouse = seeding.seed_bronze(make_df(spark, [make_trip()] * 5))
    inventory = Inventory(spark, [eventful.root, other_warehouse.root])
    metadata_dfs = inventory.tables(), inventory.snapshots(), inventory.entries()
    for df, name in zip(
        metadata_dfs,
        ("catalog_tables", "table_snapshots", "manifest_entries"),
        strict=True,
    ):
        assert df.schema.simpleString() == schemas.INPUT_SCHEMAS[name].simpleString()

    live_counts_df = (
        current_files(*metadata_dfs)
        .groupBy("warehouse_id", "layer")
        .sum("record_count")
        .drop("warehouse_id")
    )
    assert_same_rows(
        live_counts_df, [("bronze", 8), ("silver", 3), ("gold", 10), ("bronze", 5)]
    )


def test_commit_logs_match_data_files(eventful):
    assert run_analysis("snapshot_log_audit", AnalysisInputs(eventful)).isEmpty()


def test_rolled_back_snapshot_is_not_in_current_lineage(eventful):
    inputs = AnalysisInputs(eventful)
    rolled_back_df = (
        run_analysis("snapshot_lineage", inputs)
        .filter("NOT in_current_line")
        .join(inputs.snapshots(), "snapshot_id")
    )
    assert to_tuples(rolled_back_df.select("sequence_number", "summary.operation")) == [
        (4, "overwrite")
    ]


def test_reports_pending_loads_and_stale_tables_from_metadata(eventful, landing_path):
    write_landing_files(
        landing_path, [*make_three_month_trips(), make_trip("2024-04-04")]
    )
    inputs = AnalysisInputs(eventful, landing_path=str(landing_path))
    pending_df = run_analysis("pending_loads", inputs).orderBy("load_order")
    assert to_tuples(pending_df.select("next_layer")) == [("silver",), ("bronze",)]
    assert to_tuples(run_analysis("stale_tables", inputs).select("layer")) == [
        ("silver",)
    ]


def test_all_landing_files_are_pending_in_empty_warehouse(warehouse, landing_path):
    write_landing_files(landing_path, [make_trip()])
    pending_df = run_analysis(
        "pending_loads", AnalysisInputs(warehouse, landing_path=str(landing_path))
    )
    assert to_tuples(pending_df.select("file_name", "next_layer")) == [
        (JANUARY, "bronze")
    ]
