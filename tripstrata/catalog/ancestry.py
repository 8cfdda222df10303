"""Resolve snapshot ancestry.

Listing every (snapshot, ancestor) pair would be quadratic in the length of a log. However, most commits have
the previous commit as their parent, so one window pass groups them into *runs*: contiguous chains in which
each snapshot has a ``position`` and every snapshot at a lower position is an ancestor. Only the links between
runs, which rollbacks create, need to be traversed, and that is done by pointer doubling.

Commit order only affects how compactly snapshots group into runs. The results are correct for any parent
references, including missing parents, parents in another table, and cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.catalog.history import COMMIT_ORDER
from tripstrata.operators.materialize import IterationState, materialize
from tripstrata.operators.ordered import BLOCK_COLUMN, find_hot_keys, with_block_id
from tripstrata.operators.pointers import find_cycles, resolve_roots


class Ancestry:
    """A snapshot log grouped into runs for ancestor lookups.

    ``members`` holds each snapshot's ``run`` (the ID of the run's first snapshot) and 1-based ``position``.
    ``links`` maps each run whose first snapshot has a known parent to that parent's run and position.
    """

    def __init__(self, snapshots: DataFrame):
        self.members = materialize(_assign_runs(snapshots)).rows
        parents = self._places().toDF(
            "parent_snapshot_id", "parent_run", "parent_position"
        )
        run_starts = self.members.filter(F.col("position") == 1).select(
            "run", "parent_snapshot_id"
        )
        self.links = materialize(
            run_starts.join(parents, "parent_snapshot_id").drop("parent_snapshot_id")
        )

    def of(self, tips: DataFrame) -> DataFrame:
        """Return the (``tip``, ``snapshot_id``) ancestry pairs for each known ID in the single-column ``tips``."""
        known_tips = self._places().join(
            tips.toDF("snapshot_id"), "snapshot_id", "left_semi"
        )
        reachable_runs = self._reached_runs(known_tips.toDF("tip", "run", "reach"))
        ancestors = (
            self._places()
            .join(reachable_runs, "run")
            .filter(F.col("position") <= F.col("reach"))
        )
        return ancestors.select("tip", "snapshot_id")

    def sizes_and_roots(self) -> DataFrame:
        """Return each snapshot's ``ancestry_size`` and ``root_snapshot_id``. A cyclic ancestry has a null root."""
        edges = self.links.rows.selectExpr(
            "run AS node", "parent_run AS target", "parent_position AS distance"
        )
        roots = resolve_roots(edges)
        joined = self.members.join(
            roots.rows.withColumnRenamed("node", "run"), "run", "left"
        ).fillna(False, ["endless"])
        acyclic = joined.filter(~F.col("endless")).select(
            "snapshot_id",
            "table_id",
            (F.col("position") + F.coalesce("distance", F.lit(0))).alias(
                "ancestry_size"
            ),
            F.coalesce("target", "run").alias("root_snapshot_id"),
        )
        if not roots["endless"]:
            return acyclic
        return acyclic.unionByName(
            _cyclic_ancestry_sizes(joined.filter("endless")), allowMissingColumns=True
        )

    def _places(self) -> DataFrame:
        return self.members.select("snapshot_id", "run", "position")

    def _reached_runs(self, reachable: DataFrame) -> DataFrame:
        """Expand (``tip``, ``run``, ``reach``) to every run reachable from a tip, up to position ``reach``.

        Uses pointer doubling: each iteration follows links that span twice as many runs.
        """
        pointers, ancestor_count = self.links, None
        reachable_state = IterationState()
        pointer_state = IterationState()
        while pointers.count:
            next_runs = reachable.join(pointers.rows, "run").select(
                "tip", "parent_run", "parent_position"
            )
            expanded = (
                reachable.union(next_runs)
                .groupBy("tip", "run")
                .agg(F.max("reach").alias("reach"))
            )
            state = reachable_state.store(expanded, covered=F.sum("reach"))
            reachable, ancestor_count, previous_count = (
                state.rows,
                state["covered"],
                ancestor_count,
            )
            if ancestor_count == previous_count:
                break
            hops = pointers.rows.select("run", F.col("parent_run").alias("via"))
            pointers = pointer_state.store(
                hops.join(pointers.rows.withColumnRenamed("run", "via"), "via").drop(
                    "via"
                )
            )
        return reachable


def _assign_runs(snapshots: DataFrame) -> DataFrame:
    """Assign each snapshot a ``run`` and ``position``. Very long logs are split into blocks that each start a run."""
    log = snapshots.select(
        "table_id", *COMMIT_ORDER, "parent_snapshot_id", F.lit(0).alias(BLOCK_COLUMN)
    )
    if not find_hot_keys(log, ["table_id"]).isEmpty():
        log = with_block_id(log, ["table_id", *COMMIT_ORDER])
    window = Window.partitionBy("table_id", BLOCK_COLUMN).orderBy(*COMMIT_ORDER)
    continues_run = F.coalesce(
        F.col("parent_snapshot_id") == F.lag("snapshot_id").over(window), F.lit(False)
    )
    run_start = F.last(
        F.when(~F.col("continues"), F.struct("snapshot_id", "index")), ignorenulls=True
    )
    return (
        log.withColumns(
            {"index": F.row_number().over(window), "continues": continues_run}
        )
        .withColumn(
            "opener", run_start.over(window.rowsBetween(Window.unboundedPreceding, 0))
        )
        .select(
            "snapshot_id",
            "table_id",
            "parent_snapshot_id",
            F.col("opener.snapshot_id").alias("run"),
            (F.col("index") - F.col("opener.index") + 1).cast("long").alias("position"),
        )
    )


def _cyclic_ancestry_sizes(snapshots: DataFrame) -> DataFrame:
    """Compute ancestry sizes for snapshots that lead into a cycle: distance to the cycle plus the cycle length."""
    parents = materialize(
        snapshots.selectExpr(
            "snapshot_id AS node", "parent_snapshot_id AS target", "table_id"
        )
    ).rows
    cycles = find_cycles(parents.select("node", "target"))
    cycle_nodes = cycles.select(F.col("landing").alias("node"), "loop_id").distinct()
    paths = resolve_roots(
        parents.join(cycle_nodes, "node", "left_anti").withColumn(
            "distance", F.lit(1).cast("long")
        )
    )
    return (
        parents.join(cycles, "node")
        .join(cycle_nodes.groupBy("loop_id").count(), "loop_id")
        .join(paths.rows.select("node", "distance"), "node", "left")
        .select(
            F.col("node").alias("snapshot_id"),
            "table_id",
            (F.col("count") + F.coalesce("distance", F.lit(0))).alias("ancestry_size"),
        )
    )


def trace_lineage(snapshots: DataFrame, tables: DataFrame) -> DataFrame:
    """Return each snapshot's ancestry size and root, and whether it is in its table's current lineage."""
    ancestry = Ancestry(snapshots)
    current_tips = tables.select("table_id", F.col("current_snapshot_id").alias("tip"))
    current_lineage = current_tips.join(ancestry.of(current_tips.select("tip")), "tip")
    lineage_flags = current_lineage.select(
        "snapshot_id", "table_id", F.lit(True).alias("in_current_line")
    )
    lineage = ancestry.sizes_and_roots().join(
        lineage_flags, ["snapshot_id", "table_id"], "left"
    )
    return lineage.fillna(False, ["in_current_line"])
