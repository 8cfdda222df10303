from __future__ import annotations

import json

from tests.comparing import to_tuples
from tests.rows import (
    make_df,
    write_landing_files,
    with_column_types,
    make_three_month_trips,
    make_trip,
)
from tripstrata import schemas
from tripstrata.analyses import ANALYSES, AnalysisInputs, run_analysis
from tripstrata.plans import reconciliation, seeding
from tripstrata.plans.warehouse import Warehouse
from tripstrata.session import run_in_parallel


def test_cli_runs_layers_individually(shell, warehouse, landing_path):
    write_landing_files(landing_path, make_three_month_trips())
    assert (
        "loaded (3 rows read, 3 added, 1 versions)"
        in shell(f"bronze --landing {landing_path} --month 2024-01")[1]
    )
    assert (
        "loaded (3 rows read, 2 added, 1 versions)"
        in shell("silver --month 2024-01")[1]
    )
    assert "daily_summary holds 2 rows" in shell("gold")[1]
    assert shell("publish") == (0, "tests: 25 passed, 0 failed\n")

    shell(f"drain --landing {landing_path} --checkpoint {landing_path}-progress")
    shell("silver --month 2024-03")
    audit_df = reconciliation.audit_loads(warehouse).orderBy("source_file")
    counts_df = audit_df.select("bronze_rows", "gold_trips", "reconciled")
    assert to_tuples(counts_df) == [(3, 2, True), (1, 0, True), (3, 0, False)]
    assert shell("reconcile")[0] == 1

    assert "with 3 rows" in shell("rollback bronze --to 1")[1]
    assert "rollback" in shell("history bronze")[1]
    assert "2024-03-10" in shell("show bronze --version 3")[1]
    output = shell(f"expire bronze --keep 1 --output {landing_path}-unneeded")[1]
    assert output.count("reclaimable") == 2 and "nothing was freed" in output
    reclaimable_df = warehouse.spark.read.parquet(f"{landing_path}-unneeded")
    assert sorted(to_tuples(reclaimable_df.selectExpr("rows", "bytes > 0"))) == [
        (1, True),
        (3, True),
    ]


def test_failing_column_test_returns_nonzero_exit_code(shell, landing_path):
    write_landing_files(landing_path, [make_trip(vendorid=7)])
    exit_code, output = shell(f"run --landing {landing_path} --month 2024-01")
    assert (exit_code, output.splitlines()[-1]) == (1, "tests: 24 passed, 1 failed")

    write_landing_files(landing_path, [make_trip(vendorid=2)])
    assert (
        "replaced"
        in shell(f"restate --landing {landing_path} --month 2024-01 --revision 1")[1]
    )
    assert shell("publish")[0] == 0


def test_results_can_be_printed_and_exported(spark, shell, landing_path, tmp_path):
    write_landing_files(landing_path, make_three_month_trips())
    assert (
        shell(
            f"backfill --landing {landing_path} --first 2024-01 --last 2024-03 --no-publish"
        )[0]
        == 0
    )
    assert "Evening Rush" in shell("view peak_hours")[1]
    shell(f"analyse duplicate_trips --output {tmp_path}/duplicates")
    assert sorted(
        row.row_count for row in spark.read.parquet(f"{tmp_path}/duplicates").collect()
    ) == [2, 3]

    assert "3 rows are left" in shell("withdraw --month 2024-03")[1]
    assert "delete" in shell("changes daily_summary --since 1")[1]
    assert shell("reconcile")[0] == 0


def test_invalid_commands_exit_with_error_message(shell, landing_path):
    expected_errors = {
        "analyse top_routes": "needs the zone lookup",
        "show bronze --version 1": "does not exist",
        f"run --landing {landing_path} --month 2024-01": "has not arrived",
    }
    for command, message in expected_errors.items():
        exit_code, output = shell(command)
        assert exit_code == 2 and message in output


def test_every_analysis_runs_on_stored_layers(spark, awkward_dir, landing_path):
    write_landing_files(
        landing_path, [make_trip("2024-05-05"), *make_three_month_trips()]
    )
    warehouse = seeding.seed_bronze_and_silver(make_df(spark, make_three_month_trips()))
    checks_path = f"{awkward_dir}/column_checks.parquet"
    inputs = AnalysisInputs(
        warehouse, f"{awkward_dir}/taxi_zones.parquet", str(landing_path), checks_path
    )
    row_counts = run_in_parallel(
        spark, lambda name: (name, len(to_tuples(run_analysis(name, inputs)))), ANALYSES
    )
    assert {
        ("trip_anomaly_scores", 6),
        ("reject_reasons", 30),
        ("top_routes", 3),
        ("missing_months", 1),
    } <= set(row_counts)


def test_recovered_trips_propagate_to_gold_and_reconcile(shell, landing_path):
    write_landing_files(
        landing_path,
        [*make_three_month_trips(), make_trip("2024-01-31 23:55", month="2024-02")],
    )
    assert shell(f"--merge-gold catch-up --landing {landing_path} --no-publish")[0] == 0
    assert "daily_summary holds 5 rows" in shell("recover-spilled")[1]
    assert shell("reconcile")[0] == 0


def test_reclean_with_new_limits_moves_rows_from_quarantine_to_silver(
    shell, warehouse, landing_path
):
    write_landing_files(landing_path, [make_trip(), make_trip(fare_amount=600.0)])
    shell(f"catch-up --landing {landing_path} --no-publish")
    shell("quarantine")
    assert "replaced (2 rows read, 2 added" in shell("--max-fare 1000 reclean")[1]
    assert warehouse.quarantine.read().isEmpty()
    assert to_tuples(warehouse.gold("daily_summary").read().select("avg_fare")) == [
        (305.0,)
    ]

    write_landing_files(landing_path, [make_trip("2024-02-02", fare_amount=600.0)])
    assert (
        shell(f"run --landing {landing_path} --month 2024-02 --no-publish")[1].count(
            "1 added"
        )
        == 2
    )


def test_stream_ingests_files_with_evolved_schema(shell, warehouse, landing_path):
    evolved_schema = with_column_types(
        schemas.TRIP_SCHEMA, passenger_count="bigint", district_fee="double"
    )
    write_landing_files(
        landing_path, [make_trip(passenger_count=2, district_fee=0.75)], evolved_schema
    )
    shell(f"drain --landing {landing_path} --checkpoint {landing_path}-progress")
    assert to_tuples(
        warehouse.bronze.read().select("passenger_count", "district_fee")
    ) == [(2.0, 0.75)]


def test_report_window_and_merge_gold_settings_persist_across_runs(
    spark, shell, warehouse, landing_path
):
    write_landing_files(
        landing_path, [make_trip("2025-01-05"), make_trip("2025-02-05")]
    )
    shell(
        f"--report-window 2025-01-01 2025-12-31 --merge-gold run --landing {landing_path} --month 2025-01"
    )
    shell(f"run --landing {landing_path} --month 2025-02")
    assert spark.table(warehouse.qualified("weekly_trends")).count() == 2
    assert Warehouse(spark, warehouse.root).merge_gold
    shell("--no-merge-gold history silver")
    assert not warehouse.merge_gold


def test_bronze_only_rollback_fails_reconciliation_until_resync(shell, landing_path):
    write_landing_files(landing_path, make_three_month_trips())
    shell(f"catch-up --landing {landing_path} --no-publish")
    shell("rollback bronze --to 2")
    exit_code, output = shell("reconcile")
    assert (
        exit_code == 1 and "bronze 0, silver 3, gold 3 (the layers disagree)" in output
    )
    assert "2024-03.parquet removed" in shell("resync")[1]
    assert shell("reconcile")[0] == 0


def test_sql_on_trips_reflects_loads_restatements_and_rollbacks(
    spark, shell, warehouse, landing_path
):
    def query_fares(layer: str) -> list[float]:
        return sorted(
            fare
            for (fare,) in to_tuples(
                spark.sql(f"SELECT fare_amount FROM {warehouse.trips_name(layer)}")
            )
        )

    write_landing_files(landing_path, [make_trip(), make_trip(fare_amount=0.0)])
    shell(f"catch-up --landing {landing_path} --no-publish")
    assert (query_fares("bronze"), query_fares("silver")) == ([0, 10], [10])
    assert spark.table(warehouse.trips_name("silver")).schema == schemas.SILVER_SCHEMA

    write_landing_files(
        landing_path,
        [make_trip(fare_amount=11.0, district_fee=0.75)],
        with_column_types(schemas.TRIP_SCHEMA, district_fee="double"),
    )
    shell(f"restate --landing {landing_path} --month 2024-01 --revision 1")
    assert (query_fares("bronze"), query_fares("silver")) == ([11], [11])
    assert (
        "0.75"
        in shell(f"sql 'SELECT district_fee FROM {warehouse.trips_name('bronze')}'")[1]
    )
    shell("rollback silver --to 1")
    assert (query_fares("bronze"), query_fares("silver")) == ([11], [10])


def test_column_tests_from_file_run_on_any_table_and_isolate_errors(
    shell, landing_path, tmp_path
):
    def run_column_tests(config: object) -> tuple[int, str]:
        (tmp_path / "tests.json").write_text(json.dumps(config))
        return shell(f"test --tests {tmp_path}/tests.json")

    write_landing_files(landing_path, make_three_month_trips())
    shell(f"catch-up --landing {landing_path} --no-publish")
    valid_config = {
        "bronze": {"vendorid": ["not_null", {"accepted_values": [1, 2]}]},
        "peak_hours": {"pickup_hour": "unique"},
    }
    assert run_column_tests(valid_config)[0] == 0
    exit_code, output = run_column_tests(
        valid_config
        | {
            "silver": {"pickup_datetime": ["unique", "uniq"]},
            "nowhere": {"x": ["unique"]},
        }
    )
    assert (exit_code, output.count("error"), output.splitlines()[-1]) == (
        1,
        2,
        "tests: 3 passed, 3 failed",
    )
    assert run_column_tests(["not", "models"])[0] == 2
