"""Test that sketch and sample estimates match exact results within their stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.comparing import assert_same_rows, assert_same_rows, run_sql, to_tuples
from tests.rows import make_silver_df, make_trip
from tripstrata.crosscheck import with_shared_views
from tripstrata.estimates import queries, sampling
from tripstrata.session import overriding
from tripstrata.sources.inputs import read_clean_trips

TRIPS_WITH_ROUTE_SQL = (
    "clean_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL"
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(sql: str, data_dir: str) -> list[tuple]:
    return to_tuples(run_sql(with_shared_views(sql), data_dir))


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    sql = """
        SELECT pickup_hour, name, list(value)
        FROM (UNPIVOT (SELECT pickup_hour, fare_amount, trip_distance, minutes AS duration_minutes FROM clean_trips)
            ON COLUMNS(* EXCLUDE (pickup_hour)))
        GROUP BY ALL
    """
    exact_values = {
        (hour, metric): np.array(values)
        for hour, metric, values in run_exact_query(sql, data_dir)
    }
    rows = to_tuples(queries.approx_trip_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in exact_values.items()
    )
    for hour, metric, count, *estimates in rows:
        values = exact_values[hour, metric]
        assert (
            values.min() <= estimates[0] <= estimates[1] <= estimates[2] <= values.max()
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (values < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * count - 1


def test_approx_distinct_routes_are_within_tolerance_at_every_grain(spark, data_dir):
    sql = f"""
        SELECT coalesce(CAST(pickup_date AS VARCHAR), pickup_month, 'all'), count(*),
            count(DISTINCT (pulocationid, dolocationid))
        FROM {TRIPS_WITH_ROUTE_SQL} GROUP BY ROLLUP (pickup_month, pickup_date) HAVING count(*) > 0
    """
    exact_counts = {
        period: counts for period, *counts in run_exact_query(sql, data_dir)
    }
    rows = to_tuples(queries.approx_distinct_routes(spark, data_dir))
    assert sorted(period for _, period, _, _ in rows) == sorted(exact_counts)
    for grain, period, trip_count, route_count in rows:
        assert (grain, trip_count) == (
            {3: "all", 7: "month", 10: "day"}[len(period)],
            exact_counts[period][0],
        )
        assert route_count >= 1 and route_count == pytest.approx(
            exact_counts[period][1], rel=0.05, abs=2
        )


def test_approx_frequent_routes_match_exact_results(spark, data_dir):
    sql = f"""
        SELECT pulocationid, dolocationid, count(*), CAST(sum(count(*)) OVER () AS BIGINT) AS all_trips
        FROM {TRIPS_WITH_ROUTE_SQL} GROUP BY 1, 2 QUALIFY 500 * count(*) >= all_trips
    """
    assert_same_rows(
        queries.approx_frequent_routes(spark, data_dir), run_exact_query(sql, data_dir)
    )


def test_sampled_estimates_are_within_tolerance_for_every_hour(spark, data_dir):
    sql = "SELECT pickup_hour, count(*), avg(fare_amount), stddev_pop(fare_amount) FROM clean_trips GROUP BY 1"
    exact_stats = {hour: stats for hour, *stats in run_exact_query(sql, data_dir)}
    rows = to_tuples(queries.sampled_hourly_estimate(spark, data_dir))
    assert {hour: total for hour, total, *_ in rows} == {
        hour: total for hour, (total, _, _) in exact_stats.items()
    }
    for hour, total, sample_size, estimated_total, avg_fare in rows:
        assert abs(sample_size - total / 10) <= 2 + 1.5 * math.sqrt(total)
        assert (estimated_total, avg_fare is None) == (
            10 * sample_size,
            sample_size == 0,
        )
        assert sample_size < 100 or abs(
            avg_fare - exact_stats[hour][1]
        ) <= 6 * exact_stats[hour][2] / math.sqrt(sample_size)


def test_sample_depends_on_seed_but_not_on_partitioning(spark, sample_dir):
    def collect_sample(seed: int) -> list[tuple]:
        sample_df = sampling.draw_sample(read_clean_trips(spark, sample_dir), 0.1, seed)
        return sorted(to_tuples(sample_df.select("pickup_datetime")))

    baseline = collect_sample(seed=1)
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        assert collect_sample(seed=1) == baseline
    assert collect_sample(seed=2) != baseline


def test_sampling_is_stable_across_rewrites_and_selects_duplicates_independently(
    spark, tmp_path
):
    trips_df = make_silver_df(
        spark,
        [make_trip(seconds=seconds) for seconds in range(500)] + [make_trip()] * 2_000,
    )
    trips_df.repartition(3).write.parquet(str(tmp_path / "rewritten"))
    sample_df = sampling.draw_sample(trips_df, 0.1)
    assert_same_rows(
        sample_df,
        sampling.draw_sample(spark.read.parquet(str(tmp_path / "rewritten")), 0.1),
    )
    assert 150 <= sample_df.filter("trip_duration_minutes = 15").count() <= 250
