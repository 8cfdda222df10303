"""All-pairs shortest paths over weighted (``source``, ``target``, ``weight``) edges, one row per pair.

Trips aggregate to at most one edge per zone pair regardless of volume, and every iteration is a distributed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.materialize import IterationState, materialize


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from each ``source`` to every other reachable ``target``.

    ``weight`` is the weight of the direct edge, or null if there is none. Weights must be positive.
    """
    materialized_df = materialize(edges_df.select("source", "target", "weight")).rows
    return _relax(materialized_df).join(materialized_df, ["source", "target"], "left")


def _relax(edges_df: DataFrame) -> DataFrame:
    """Relax edges until convergence, extending only the paths improved in the previous iteration by one hop."""
    state = IterationState()
    next_hop_df = edges_df.toDF("target", "further", "weight")
    paths_df = edges_df.select(
        "source",
        "target",
        F.col("weight").alias("distance"),
        F.lit(True).alias("improved"),
    )
    while True:
        candidates_df = (
            paths_df.filter("improved")
            .join(next_hop_df, "target")
            .filter(F.col("further") != F.col("source"))
            .select(
                "source",
                F.col("further").alias("target"),
                (F.col("distance") + F.col("weight")).alias("distance"),
            )
        )
        current_df = paths_df.select(
            "source", "target", "distance", F.col("distance").alias("known")
        )
        is_improved = F.coalesce(F.min("distance") < F.min("known"), F.lit(True))
        relaxed_df = (
            current_df.unionByName(candidates_df, allowMissingColumns=True)
            .groupBy("source", "target")
            .agg(F.min("distance").alias("distance"), is_improved.alias("improved"))
        )
        checkpoint = state.store(relaxed_df, improved=F.count_if("improved"))
        paths_df = checkpoint.rows
        if not checkpoint["improved"]:
            return paths_df.drop("improved")
