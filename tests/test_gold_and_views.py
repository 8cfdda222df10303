from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql, to_tuples
from tests.rows import (
    JANUARY,
    make_df,
    make_silver_df,
    make_three_month_trips,
    make_trip,
)
from tripstrata.crosscheck import statement
from tripstrata.plans import bronze, gold, incremental, queries, seeding, silver, views
from tripstrata.plans.view_tests import VIEW_TESTS, ColumnTest, run_tests
from tripstrata.plans.warehouse import Warehouse
from tripstrata.sources.literals import create_small_dataframe
from tripstrata.sources.versioned import VersionedTable


@pytest.fixture
def loaded(spark) -> Warehouse:
    return seeding.seed_bronze_and_silver(make_df(spark, make_three_month_trips()))


def read_gold_rows(warehouse) -> list[tuple]:
    return to_tuples(gold.stack_summaries(gold.read_tables(warehouse), "table"))


def test_refresh_overwrites_each_table_in_one_version(loaded):
    expected_counts = {
        "trips_by_hour": 4,
        "trips_by_payment": 2,
        "vendor_summary": 2,
        "daily_summary": 4,
    }
    assert not gold.is_current(loaded)
    assert [gold.refresh(loaded), gold.refresh(loaded)] == [
        expected_counts,
        expected_counts,
    ]
    assert gold.is_current(loaded)
    table = loaded.gold("trips_by_payment")
    assert table.current().number == 2
    assert table.read().columns == [
        "payment_type",
        "total_trips",
        "total_revenue",
        "avg_tip",
        "_created_at",
    ]
    assert_same_rows(
        table.read().drop("_created_at"),
        [("Cash", 1, 20.5, 2.0), ("Credit Card", 5, 60.0, 2.0)],
    )


def test_views_reflect_gold_refresh_without_republishing(spark, loaded):
    gold.refresh(loaded)
    views.publish(loaded)
    assert all(
        "_created_at" in view.columns
        for view in views.read_views(loaded, views.STAGING_VIEWS).values()
    )

    reopened_warehouse = Warehouse(spark, loaded.root)
    bronze.ingest_rows(reopened_warehouse, make_df(spark, [make_trip("2024-04-01")]))
    silver.transform_files(reopened_warehouse)
    totals = [
        [
            view.agg(F.sum("total_trips")).first()[0]
            for view in views.read_views(loaded).values()
        ]
    ]
    gold.refresh(reopened_warehouse)
    totals.append(
        [
            view.agg(F.sum("total_trips")).first()[0]
            for view in views.read_views(loaded).values()
        ]
    )
    assert totals == [[6] * 8, [7] * 8]


def test_every_view_and_column_has_catalog_comment(spark, loaded):
    gold.refresh(loaded)
    views.publish(loaded)
    for name in map(loaded.qualified, views.STAGING_VIEWS + views.REPORT_VIEWS):
        assert spark.catalog.getTable(name).description
        assert all(column.comment for column in spark.sql(f"DESCRIBE {name}").collect())


def test_staging_drops_invalid_hours_and_null_labels(spark):
    now = datetime(2024, 1, 1)
    hourly_df = create_small_dataframe(
        spark,
        [(hour, 1, 0.125, 2.675, now) for hour in (-1, 0, 23, 24, None)],
        "pickup_hour bigint, total_trips bigint, avg_fare double, avg_trip_distance double, _created_at timestamp_ntz",
    )
    assert to_tuples(views.PEAK_HOURS.staged(hourly_df)) == [
        (0, 1, 0.13, 2.68, now),
        (23, 1, 0.13, 2.68, now),
    ]
    payments_df = create_small_dataframe(
        spark,
        [
            ("Cash", 1, 5.0, 0.0, now),
            ("Dispute", 3, -5.0, None, now),
            (None, 9, 9.0, 9.0, now),
        ],
        "payment_type string, total_trips bigint, total_revenue double, avg_tip double, _created_at timestamp_ntz",
    )
    shares_df = views.REVENUE_BY_PAYMENT.from_gold(payments_df).drop(
        "total_trips", "total_revenue", "avg_tip"
    )
    assert to_tuples(shares_df) == [("Cash", None, 25.0), ("Dispute", None, 75.0)]


def test_daily_deltas_start_inside_report_window_and_span_date_gaps(spark):
    daily_df = gold.BY_DAY.from_trips(make_silver_df(spark, make_three_month_trips()))
    trends_df = views.WEEKLY_TRENDS.from_gold(
        daily_df, (date(2024, 1, 16), date(2024, 2, 29))
    )
    assert to_tuples(
        trends_df.select("pickup_date", "trips_vs_prev_day", "revenue_vs_prev_day")
    ) == [
        (date(2024, 1, 16), None, None),
        (date(2024, 2, 29), 0.0, -8.5),
    ]


@pytest.mark.parametrize(
    "name", [*(summary.name for summary in gold.SUMMARIES), *views.REPORT_VIEWS]
)
def test_summaries_and_reports_match_reference_sort_order(spark, small_dir, name):
    keys = getattr(queries, name)(spark, small_dir).toArrow()[0]
    assert (
        keys.to_pylist() == run_sql(statement("plans", name), small_dir)[0].to_pylist()
    )


def test_column_tests_count_failures_without_aborting(spark):
    rows = [(1, "a"), (1, "x"), (1, "x"), (2, "y"), (None, None), (None, "a")]
    models = {
        "m": create_small_dataframe(spark, rows, "id bigint, label string"),
        "empty": create_small_dataframe(spark, [], "id bigint"),
    }
    expected = {
        ColumnTest("m", "id", "not_null"): 2,
        ColumnTest("m", "id", "unique"): 1,
        ColumnTest("m", "label", "unique"): 2,
        ColumnTest("m", "label", "accepted_values", ("a",)): 2,
        ColumnTest("m", "label", "accepted_values", ("a", "x", "y")): 0,
        ColumnTest("empty", "id", "unique"): 0,
        ColumnTest("m", "absent", "not_null"): None,
    }
    results = run_tests(spark, models, list(expected))
    assert dict(results.failures) == expected
    assert not results.passed
    assert run_tests(
        spark, models, [test for test, failures in expected.items() if failures == 0]
    ).passed


def test_declares_25_distinct_view_tests():
    assert len(set(VIEW_TESTS)) == len(VIEW_TESTS) == 25


def test_merging_months_in_any_order_matches_full_refresh(loaded):
    merged = [
        incremental.merge_month(loaded, month)
        for month in ("2024-03", "2024-01", "2024-03", "2024-07")
    ]
    assert merged == [True, True, False, False]
    incremental.refresh(loaded)
    incremental_rows = read_gold_rows(loaded)
    gold.refresh(loaded)
    assert_same_rows(incremental_rows, read_gold_rows(loaded))
    assert (
        loaded.gold("daily_summary").read(1).schema
        == loaded.gold("daily_summary").read(2).schema
    )


def test_merge_scans_only_new_or_replaced_month(spark, loaded, monkeypatch):
    incremental.merge_month(loaded, "2024-02")
    scanned_segments = []
    original_scan = loaded.silver.scan
    monkeypatch.setattr(
        loaded.silver,
        "scan",
        lambda version, segments: scanned_segments.extend(segments)
        or original_scan(version, segments),
    )
    incremental.merge_month(loaded, "2024-01")
    assert [segment.partition for segment in scanned_segments] == [JANUARY]

    bronze.replace_files(loaded, make_df(spark, [make_trip()]), {JANUARY: 1})
    silver.transform_files(loaded)
    incremental.merge_month(loaded, "2024-01")
    assert [segment.partition for segment in scanned_segments] == [JANUARY, JANUARY]


def test_merge_failure_before_commit_leaves_state_unchanged(loaded, monkeypatch):
    incremental.merge_month(loaded, "2024-01")
    before = to_tuples(incremental.read_merged_metrics(loaded))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "commit", lambda *_, **__: 1 / 0)
        incremental.merge_month(loaded, "2024-02")
    assert_same_rows(incremental.read_merged_metrics(loaded), before)
    assert incremental.merge_month(loaded, "2024-02")


def test_incremental_refresh_reflects_replaced_month(spark, loaded):
    incremental.refresh(loaded)
    bronze.replace_files(
        loaded,
        make_df(spark, [make_trip("2024-01-02", total_amount=1.0)] * 2),
        {JANUARY: 1},
    )
    silver.transform_files(loaded)
    incremental.refresh(loaded)
    incremental_rows = read_gold_rows(loaded)
    gold.refresh(loaded)
    assert_same_rows(incremental_rows, read_gold_rows(loaded))
