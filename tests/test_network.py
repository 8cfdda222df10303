"""Compare PageRank and travel times with reference implementations, with and without broadcast joins."""

from __future__ import annotations

import numpy as np

from tests.comparing import assert_same_rows, run_sql, to_tuples
from tests.rows import make_silver_df, make_trip
from tripstrata.crosscheck import with_shared_views
from tripstrata.reports import network, queries


def build_adjacency_matrix(
    sql: str, data_dir: str, fill_value: float
) -> tuple[list[int], np.ndarray]:
    edges = to_tuples(run_sql(with_shared_views(sql), data_dir))
    zones = sorted({zone for edge in edges for zone in edge[:2]})
    matrix = np.full((len(zones), len(zones)), fill_value)
    for source, target, weight in edges:
        matrix[zones.index(source), zones.index(target)] = weight
    return zones, matrix


def reference_pagerank(data_dir: str) -> list[tuple]:
    sql = """
        SELECT pulocationid, dolocationid, count(*) FROM clean_trips
        WHERE pulocationid + dolocationid IS NOT NULL GROUP BY ALL
    """
    zones, flows = build_adjacency_matrix(sql, data_dir, 0.0)
    outflow, num_zones = flows.sum(axis=1), len(zones)
    flows[outflow == 0] = 1
    transition_matrix = flows / flows.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(num_zones) - 0.85 * transition_matrix.T,
        np.full(num_zones, 0.15 / num_zones),
    )
    return list(zip(zones, outflow.astype(int).tolist(), ranks.tolist(), strict=True))


def reference_travel_times(data_dir: str) -> list[tuple]:
    sql = """
        SELECT pulocationid, dolocationid, median(minutes) FROM clean_trips
        WHERE pulocationid <> dolocationid AND minutes > 0 GROUP BY ALL HAVING count(*) >= 3
    """
    zones, direct = build_adjacency_matrix(sql, data_dir, np.inf)
    shortest = direct.copy()
    for via in range(len(zones)):
        shortest = np.minimum(shortest, shortest[:, [via]] + shortest[[via], :])
    return [
        (
            zones[a],
            zones[b],
            float(shortest[a, b]),
            float(direct[a, b]) if direct[a, b] < np.inf else None,
        )
        for a, b in np.argwhere(np.isfinite(shortest))
        if a != b
    ]


def test_pagerank_on_edge_case_trips(spark, awkward_dir, any_size_limits):
    assert_same_rows(
        queries.zone_flow_rank(spark, awkward_dir), reference_pagerank(awkward_dir)
    )


def test_travel_times_on_edge_case_trips(spark, awkward_dir, any_size_limits):
    assert_same_rows(
        queries.zone_travel_times(spark, awkward_dir),
        reference_travel_times(awkward_dir),
    )


def test_pagerank_on_sample_trips(spark, sample_dir):
    assert_same_rows(
        queries.zone_flow_rank(spark, sample_dir), reference_pagerank(sample_dir)
    )


def test_travel_times_on_sample_trips(spark, sample_dir, any_size_limits):
    assert_same_rows(
        queries.zone_travel_times(spark, sample_dir), reference_travel_times(sample_dir)
    )


def test_empty_input_returns_empty_results(spark, empty_dir, any_size_limits):
    assert queries.zone_flow_rank(spark, empty_dir).isEmpty()
    assert queries.zone_travel_times(spark, empty_dir).isEmpty()


def test_shortest_path_prefers_faster_indirect_route(spark):
    durations = {
        (1, 2): (4, 5, 90),
        (2, 3): (1, 2, 4, 9),
        (1, 3): (30, 30, 30),
        (3, 1): (1, 1),
    }
    rows = [
        make_trip(seconds=60 * minutes, pulocationid=a, dolocationid=b)
        for a, b in durations
        for minutes in durations[a, b]
    ]
    result = network.quickest_travel_times(make_silver_df(spark, rows))
    assert_same_rows(result, [(1, 2, 5.0, 5.0), (2, 3, 3.0, 3.0), (1, 3, 8.0, 30.0)])
