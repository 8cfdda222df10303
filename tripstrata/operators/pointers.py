"""Pointer jumping over chains of any length, such as links to a version's parent or a zone's main destination.

Each iteration self-joins the pointers, doubling the number of hops they cover, so a chain of a million links
takes twenty iterations and at most one row per node. Both sides of each join are plain scans, which lets
adaptive query execution split the skewed partition of a node with high in-degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.materialize import IterationState, Materialized


def resolve_roots(links_df: DataFrame) -> Materialized:
    """Follow each (``node``, ``target``, ``distance``) link to a root with no outgoing link, summing the distances.

    Nodes that lead into a cycle are flagged ``endless``, and their target and distance are undefined. The
    result's ``endless`` metric counts these nodes.
    """
    state = IterationState()
    prev_unresolved_count = None
    while True:
        next_hop_df = links_df.select("node", "target", "distance").toDF(
            "target", "further", "further_distance"
        )
        advanced_df = links_df.join(next_hop_df, "target", "left").select(
            "node",
            F.coalesce("further", "target").alias("target"),
            (F.col("distance") + F.coalesce("further_distance", F.lit(0))).alias(
                "distance"
            ),
            F.col("further").isNotNull().alias("endless"),
        )
        checkpoint = state.store(advanced_df, endless=F.count_if("endless"))
        # Each iteration resolves at least one node per unresolved acyclic chain, so no progress means only cycles remain.
        if checkpoint["endless"] in (0, prev_unresolved_count):
            return checkpoint
        links_df = checkpoint.rows
        prev_unresolved_count = checkpoint["endless"]


def find_cycles(pointers_df: DataFrame) -> DataFrame:
    """Find the cycle that each (``node``, ``target``) pointer leads into. Every target must also be a node.

    Returns ``node``, ``loop_id`` (the smallest node in the cycle) and ``landing``, a node on the cycle. Every
    node on a cycle appears as the ``landing`` of at least one node.
    """
    state = IterationState()
    current_df = pointers_df.withColumn("lowest", F.col("target"))
    target_count = None
    while True:
        next_hop_df = current_df.select("node", "target", "lowest").toDF(
            "target", "further", "loop_id"
        )
        joined_df = current_df.select("node", "target", "lowest").join(
            next_hop_df, "target"
        )
        checkpoint = state.store(
            joined_df.select(
                "node",
                F.col("further").alias("target"),
                F.least("lowest", "loop_id").alias("lowest"),
                "loop_id",
                (F.col("loop_id") < F.col("lowest")).alias("lowered"),
            ),
            lowered=F.count_if("lowered"),
        )
        current_df = checkpoint.rows
        if not checkpoint["lowered"]:
            # The set of targets shrinks until it contains exactly the nodes on cycles.
            prev_target_count = target_count
            target_count = current_df.select("target").distinct().count()
            if target_count == prev_target_count:
                return current_df.select(
                    "node", "loop_id", F.col("target").alias("landing")
                )
