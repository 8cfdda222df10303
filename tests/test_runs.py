from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows, to_tuples
from tests.rows import JANUARY, write_landing_files, make_three_month_trips, make_trip
from tripstrata.plans import gold, reconciliation, runs, silver
from tripstrata.plans.warehouse import Warehouse


def test_backfill_matches_monthly_runs_and_is_idempotent(
    spark, warehouse, landing, landing_path
):
    write_landing_files(
        landing_path,
        [*make_three_month_trips(), make_trip("2024-05-05"), make_trip("2024-06-06")],
    )
    report = runs.backfill(warehouse, landing, "2024-01", "2024-05")
    assert report.missing_months == ["2024-04"]
    assert report.tests.passed

    monthly_warehouse = Warehouse(spark, f"{warehouse.root}-monthly", merge_gold=True)
    for month in ("2024-01", "2024-02", "2024-03", "2024-05"):
        runs.run_month(monthly_warehouse, landing, month, publish=False)
    timestamp_cols = ("_ingested_at", "_transformed_at", "_created_at", "committed_at")
    for layer in ("bronze", "silver"):
        tables = getattr(warehouse, layer), getattr(monthly_warehouse, layer)
        assert_same_rows(*(table.read().drop(*timestamp_cols) for table in tables))
        assert_same_rows(*(table.history().drop(*timestamp_cols) for table in tables))
    for summary in gold.SUMMARIES:
        assert_same_rows(
            *(
                wh.gold(summary.name).read().drop(*timestamp_cols)
                for wh in (warehouse, monthly_warehouse)
            )
        )

    rerun_report = runs.backfill(warehouse, landing, "2024-01", "2024-05")
    assert (
        sum(load.rows_added for load in rerun_report.bronze + rerun_report.silver) == 0
    )
    assert (
        rerun_report.gold,
        warehouse.bronze.current().number,
        warehouse.silver.current().number,
    ) == ({}, 4, 4)


def test_publish_false_skips_views_and_data_tests(
    spark, warehouse, landing, landing_path
):
    write_landing_files(landing_path, [make_trip()])
    assert runs.run_month(warehouse, landing, "2024-01", publish=False).tests is None
    assert not spark.catalog.databaseExists(warehouse.database)


def test_runs_update_quarantine_table_once_it_exists(warehouse, landing, landing_path):
    write_landing_files(
        landing_path,
        [make_trip(fare_amount=0.0), make_trip("2024-02-02", passenger_count=None)],
    )
    runs.run_month(warehouse, landing, "2024-01", publish=False)
    assert warehouse.quarantine.current().number == 0
    silver.quarantine_files(warehouse)
    runs.run_month(warehouse, landing, "2024-02", publish=False)
    assert_same_rows(
        warehouse.quarantine.read().select("reasons"),
        [("fare_not_positive",), ("passengers_missing",)],
    )


def test_failed_step_stops_downstream_steps_and_restart_recovers(
    spark, warehouse, landing, landing_path, monkeypatch
):
    write_landing_files(landing_path, make_three_month_trips())
    monkeypatch.setattr(warehouse.silver, "commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        runs.run_month(warehouse, landing, "2024-01")

    restarted = Warehouse(spark, warehouse.root)
    assert (
        restarted.silver.read().count(),
        restarted.silver.read_storage().count(),
    ) == (0, 2)
    assert restarted.gold("daily_summary").current().number == 0
    report = runs.run_month(restarted, landing, "2024-01", publish=False)
    assert [load.outcome for load in report.bronze + report.silver] == [
        "skipped",
        "loaded",
    ]
    audit = reconciliation.audit_loads(restarted).select(
        "source_file", "bronze_rows", "silver_rows", "reconciled"
    )
    assert to_tuples(audit) == [(JANUARY, 3, 2, True)]
