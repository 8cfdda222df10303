"""Compare the skew-resistant operators with brute-force implementations."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest

from tests.comparing import assert_same_rows, to_tuples
from tripstrata.catalog.ancestry import Ancestry
from tripstrata.operators.ordered import BLOCK_COLUMN, running_totals, with_block_id
from tripstrata.operators.pointers import find_cycles, resolve_roots
from tripstrata.operators.quantiles import exact_quantiles
from tripstrata.sources.literals import create_small_dataframe


def test_skewed_key_is_split_into_balanced_blocks(spark, tight_size_limits):
    df = spark.range(4000).selectExpr("if(id < 3000, 0, id) AS key", "id")
    sizes = [
        size
        for _, size in to_tuples(
            with_block_id(df, ["key", "id"]).groupBy(BLOCK_COLUMN).count()
        )
    ]
    assert len(sizes) == 4 and max(sizes) < 1500


def test_running_totals_accumulate_across_blocks(spark, any_size_limits):
    rng = random.Random(1)
    weights = {
        key: [rng.randrange(-3, 9) for _ in range(size)]
        for key, size in enumerate((1, 40, 500))
    }
    rows = [
        (key, position, weight)
        for key, group in weights.items()
        for position, weight in enumerate(group)
    ]
    df = create_small_dataframe(spark, rows, "key int, place int, weight int")
    result = running_totals(df, ["key"], ["place"], ["weight"])
    assert_same_rows(
        result.select("key", "place", "weight_running", "weight_total"),
        [
            (key, *indexed_total, sum(group))
            for key, group in weights.items()
            for indexed_total in enumerate(accumulate(group))
        ],
    )


def test_quantiles_are_exact_with_ties_and_skewed_key(spark, any_size_limits):
    rng = random.Random(2)
    groups = [
        [4.0],
        [1.0, 1000.0],
        [5.0] * 30,
        [rng.choice([-2.0, 0.0, 3.0]) for _ in range(51)],
        [rng.lognormvariate(2, 1) for _ in range(4000)],
        [10 + rng.random() / 1e6 for _ in range(300)],
    ]
    rows = [(key, value) for key, group in enumerate(groups) for value in group]
    df = create_small_dataframe(spark, rows, "key int, value double")
    probabilities = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", probabilities),
        [
            (
                key,
                len(group),
                *np.quantile(group, list(probabilities.values())).tolist(),
            )
            for key, group in enumerate(groups)
        ],
    )


def follow_parents(parents: dict, node) -> list:
    """Return the node and its ancestors, stopping at a cycle or a node missing from `parents`."""
    path = {}
    while node in parents and node not in path:
        path[node] = None
        node = parents[node]
    return list(path)


def test_resolve_roots_handles_long_chains_and_flags_cycles(spark):
    edges = [(node, node - 1, 2) for node in range(1, 301)] + [
        (-1, -2, 1),
        (-2, -1, 1),
        (-3, -1, 1),
        (-4, -4, 1),
    ]
    roots = resolve_roots(
        create_small_dataframe(
            spark, edges, "node bigint, target bigint, distance bigint"
        )
    )
    assert_same_rows(
        roots.rows.filter("NOT endless").drop("endless"),
        [(node, 0, 2 * node) for node in range(1, 301)],
    )
    assert roots["endless"] == 4


@pytest.mark.parametrize("seed", range(3))
def test_find_cycles_maps_every_node_to_its_reachable_cycle(spark, seed):
    rng = random.Random(seed)
    pointers = {node: rng.randrange(120) for node in range(120)}
    pointers |= {node: node + 1 for node in range(-70, -1)} | {-1: -1 - 8 * seed}
    result = to_tuples(
        find_cycles(
            create_small_dataframe(
                spark, pointers.items(), "node bigint, target bigint"
            )
        )
    )

    cycles = {
        node: follow_parents(pointers, pointers[follow_parents(pointers, node)[-1]])
        for node in pointers
    }
    assert {node: cycle_id for node, cycle_id, _ in result} == {
        node: min(cycle) for node, cycle in cycles.items()
    }
    assert {cycle_node for _, _, cycle_node in result} == {
        node for cycle in cycles.values() for node in cycle
    }


@pytest.mark.parametrize("shuffled", [False, True])
def test_ancestry_does_not_depend_on_the_commit_order(
    spark, tight_size_limits, shuffled
):
    rng = random.Random(3)
    parents = {node: node - rng.choice([1] * 9 + [4]) for node in range(1, 400)}
    sequence_numbers = (
        rng.sample(range(10**5), len(parents))
        if shuffled
        else [node * 50 for node in parents]
    )
    rows = [
        (node, 1, parent, seq)
        for (node, parent), seq in zip(parents.items(), sequence_numbers, strict=True)
    ]
    schema = "snapshot_id bigint, table_id bigint, parent_snapshot_id bigint, sequence_number bigint"
    ancestry = Ancestry(create_small_dataframe(spark, rows, schema))

    tips = [399, 399, 200, 1, 1000, None]
    assert_same_rows(
        ancestry.of(
            create_small_dataframe(spark, [(tip,) for tip in tips], "tip bigint")
        ),
        [(tip, node) for tip in set(tips) for node in follow_parents(parents, tip)],
    )
    assert_same_rows(
        ancestry.sizes_and_roots().drop("table_id"),
        [
            (
                node,
                len(follow_parents(parents, node)),
                follow_parents(parents, node)[-1],
            )
            for node in parents
        ],
    )
