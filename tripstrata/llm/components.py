"""Join-based connected components. The number of iterations is logarithmic in the length of the longest path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.corpus import required_partitions, eager_shuffle_cleanup
from tripstrata.llm.salting import join_salted
from tripstrata.operators.materialize import IterationState

LINKS_PER_TASK = 2_000_000


def connected_components(edges: DataFrame, num_edges: int) -> DataFrame:
    """Return an edge from every non-root node to its root, the smallest node in its component.

    ``edges`` has the columns ``node`` and ``lower``, and ``num_edges`` is its approximate row count.

    A node's parent is its smallest neighbour. Each iteration attaches a node to its grandparent and moves its other
    edges to the parents of their endpoints (Liu and Tarjan, 2019), so the edge count never grows. The join is salted
    to handle skew from high-degree nodes.
    """
    loop = IterationState()
    num_partitions = required_partitions(edges.sparkSession, num_edges, LINKS_PER_TASK)
    while True:
        parents = edges.groupBy("node").agg(F.min("lower")).hint("merge")
        joined = join_salted(
            edges, parents.toDF("lower", "above"), "lower", "node", "left"
        ).coalesce(num_partitions)
        joined = joined.join(parents.toDF("node", "parent"), "node")
        src = F.when(F.col("lower") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("above", "lower")
        new_edges = joined.filter(src != dst).select(
            F.greatest(src, dst).alias("node"),
            F.least(src, dst).alias("lower"),
            ((src != F.col("node")) | (dst != F.col("lower"))).alias("moved"),
        )
        deduped = (
            new_edges.coalesce(num_partitions)
            .groupBy("node", "lower")
            .agg(F.max("moved").alias("moved"))
        )
        with eager_shuffle_cleanup(edges.sparkSession):
            state = loop.store(
                deduped.coalesce(num_partitions), moved=F.count_if("moved")
            )
        edges = state.rows.drop("moved")
        if not state["moved"]:
            return edges
