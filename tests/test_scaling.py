"""Tests for behaviour that matters at cluster scale: physical plans, task retries and scratch space."""

from __future__ import annotations

import os
import re

import pytest
from pyspark import TaskContext

from tests.comparing import assert_same_rows
from tests.rows import JANUARY, make_df, make_three_month_trips
from tripstrata.operators.joins import as_lookup
from tripstrata.plans import bronze, gold, seeding, silver, views
from tripstrata.quality import queries as quality
from tripstrata.reports import queries as reports
from tripstrata.sources.inputs import read_clean_trips, read_table
from tripstrata.sources.scratch import get_scratch_root
from tripstrata.streaming import queries as streaming


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_silver_plan_has_no_shuffle_and_scans_one_month(spark, plan_of):
    warehouse = seeding.seed_bronze(make_df(spark, make_three_month_trips()))
    silver_df = silver.silver_rows(warehouse.bronze.read(partitions=[JANUARY]))
    plan = plan_of(silver_df)
    assert not re.search("Exchange|Python", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThan\(fare_amount,0.0\).*LessThanOrEqual\(trip_distance,100.0\)",
        plan,
    )
    assert all(JANUARY in path for path in silver_df.inputFiles())


def test_summary_prunes_columns_and_shuffles_only_partial_aggregates(spark, plan_of):
    plan = plan_of(
        gold.BY_HOUR.from_trips(
            seeding.seed_silver_only(
                make_df(spark, make_three_month_trips())
            ).silver.read()
        )
    )
    assert (
        "ReadSchema: struct<pickup_hour:bigint,trip_distance:double,fare_amount:double>"
        in plan
    )
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "partial_sum" in plan


def test_duplicate_detection_on_large_data_does_not_shuffle_full_rows(
    spark, small_dir, plan_of, tight_size_limits
):
    plan = plan_of(quality.duplicate_trips(spark, small_dir))
    shuffle_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*)", plan)
    assert "Broadcast" not in plan and shuffle_inputs
    assert not any(
        re.search("fare_amount|store_and_fwd_flag|source_file", columns)
        for columns in shuffle_inputs
    )


def test_report_date_filter_is_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(views.WEEKLY_TRENDS.from_trips(read_clean_trips(spark, small_dir)))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(tpep_pickup_datetime,2024-01-01", plan
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, small_dir, plan_of, request):
    def get_join_plan() -> str:
        zones = as_lookup(read_table(spark, small_dir, "taxi_zones"))
        trips = read_clean_trips(spark, small_dir)
        return plan_of(trips.join(zones, trips.pickup_location_id == zones.locationid))

    assert "BroadcastHashJoin" in get_join_plan()
    request.getfixturevalue("tight_size_limits")
    assert "Broadcast" not in get_join_plan()


def test_top_routes_uses_partial_window_group_limit(spark, small_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(reports.top_routes(spark, small_dir))
    )


def test_task_retry_after_write_does_not_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")  # Simulated failure

    raw_df = make_df(spark, make_three_month_trips())
    loads = bronze.ingest_rows(
        warehouse, raw_df.coalesce(2).mapInArrow(fail_first_attempt, raw_df.schema)
    )
    assert [load.rows_added for load in loads] == [3, 1, 3]
    assert_same_rows(
        bronze.to_raw_layout(warehouse.bronze.read_storage()).select(*raw_df.columns),
        raw_df,
    )


def test_refreshes_and_streams_remove_their_intermediate_results(spark, small_dir):
    warehouse = seeding.seed_silver_only(make_df(spark, make_three_month_trips()))
    dirs_before = set(os.listdir(get_scratch_root(spark)))
    gold.refresh(warehouse)
    assert not streaming.stream_zone_demand(spark, small_dir).isEmpty()
    remaining_dirs = set(os.listdir(get_scratch_root(spark))) - dirs_before
    assert sorted(name.partition("-")[0] for name in remaining_dirs) == [
        "progress",
        "table",
    ]


def test_jobs_preserve_session_config(spark, small_dir):
    conf_before = spark.conf.getAll
    streaming.stream_reject_alerts(spark, small_dir)
    assert spark.conf.getAll == conf_before
