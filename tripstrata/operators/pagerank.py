"""PageRank over weighted (``source``, ``target``, ``weight``) edges, one row per pair.

A node's rank is proportional to its unnormalized *score*: 1 plus the damped contributions of its incoming
edges. Solving for the scores and normalizing at the end redistributes the rank of dangling nodes uniformly,
without a global sum in every step.

Each step is a join and an aggregation. With loosely connected districts, plain iteration needs over a hundred
steps, so each checkpoint accelerates convergence by applying reduced rank extrapolation to the steps since the
previous one. This needs only the inner products of the step deltas, a few dozen numbers for any graph size.
"""

from __future__ import annotations

from itertools import count, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.materialize import IterationState, materialize

STEPS_PER_CHECKPOINT = 8
STEP_COLUMNS = [f"step_{step}" for step in range(STEPS_PER_CHECKPOINT + 1)]
STEP_DELTAS = [
    f"({next_step} - {prev_step})" for prev_step, next_step in pairwise(STEP_COLUMNS)
]

# Extrapolation nearly always helps, but only plain iteration is guaranteed to converge, so cap its use.
EXTRAPOLATED_CHECKPOINTS = 8


def pagerank(
    edges_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return each ``node`` with its ``outflow`` and ``rank``, iterating until the L1 change is below ``tolerance``.

    Rank propagates in proportion to edge weight. Dangling nodes (no outflow) distribute their rank over all nodes.
    """
    edges_df = materialize(edges_df).rows
    endpoints_df = edges_df.selectExpr(
        "stack(2, source, weight, target, 0 * weight) AS (node, leaving)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(F.sum("leaving").alias("outflow"))
    transitions_df = materialize(_build_transitions(edges_df, nodes_df, damping)).rows
    inner_products_sql = ", ".join(
        f"sum({left} * {right})" for left in STEP_DELTAS for right in STEP_DELTAS
    )

    state = IterationState()
    scores_df = nodes_df.select("node", F.lit(1 / (1 - damping)))
    for checkpoint_index in count():
        steps = state.store(
            _iterate(scores_df, transitions_df),
            total=F.sum(STEP_COLUMNS[-1]),
            moved=F.expr(f"sum(abs({STEP_DELTAS[-1]}))"),
            products=F.expr(f"array({inner_products_sql})"),
        )
        if not steps.count or steps["moved"] < tolerance * steps["total"]:
            return nodes_df.join(
                steps.rows.select(
                    "node", (F.col(STEP_COLUMNS[-1]) / steps["total"]).alias("rank")
                ),
                "node",
            )
        score_sql = (
            _extrapolated_sql(steps["products"])
            if checkpoint_index < EXTRAPOLATED_CHECKPOINTS
            else STEP_COLUMNS[-1]
        )
        scores_df = steps.rows.selectExpr("node", score_sql)


def _build_transitions(
    edges_df: DataFrame, nodes_df: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition probability (``share``) and add a zero-weight self-loop to every node.

    Self-loops keep nodes with no incoming edges in the iteration and carry each node's earlier scores forward.
    """
    share = damping * F.col("weight") / F.col("outflow")
    shares_df = edges_df.join(nodes_df.toDF("source", "outflow"), "source").select(
        "source", "target", share.alias("share")
    )
    return shares_df.union(nodes_df.selectExpr("node", "node", "0D"))


def _iterate(scores_df: DataFrame, transitions_df: DataFrame) -> DataFrame:
    """Run ``STEPS_PER_CHECKPOINT`` steps and return each node's score after every step.

    The transitions are shuffled once for all steps, and each step's output is already partitioned by the next
    step's join key.
    """
    steps_df = scores_df.toDF("source", STEP_COLUMNS[0])
    for prev_step, next_step in pairwise(STEP_COLUMNS):
        history_exprs = [
            F.expr(f"max(if(source = target, {name}, NULL)) AS {name}")
            for name in steps_df.columns[1:]
        ]
        steps_df = (
            transitions_df.join(steps_df.hint("shuffle_hash"), "source")
            .groupBy("target")
            .agg(*history_exprs, F.expr(f"1 + sum({prev_step} * share) AS {next_step}"))
            .withColumnRenamed("target", "source")
        )
    return steps_df.withColumnRenamed("source", "node")


def _extrapolated_sql(inner_products: list[float]) -> str:
    """Build SQL for a weighted mean of the steps, with weights that minimize the norm of the combined deltas."""
    gram = np.reshape(inner_products, (len(STEP_DELTAS), len(STEP_DELTAS)))
    # The deltas are nearly collinear; a small ridge term keeps the Gram matrix invertible.
    weights = np.linalg.solve(
        gram / gram.max() + 1e-14 * np.eye(len(STEP_DELTAS)), np.ones(len(STEP_DELTAS))
    )
    terms = zip(weights / weights.sum(), STEP_COLUMNS[1:], strict=True)
    return " + ".join(
        [
            STEP_COLUMNS[-1],
            *(
                f"{weight:.17e} * ({step} - {STEP_COLUMNS[-1]})"
                for weight, step in terms
            ),
        ]
    )
