"""Table freshness and snapshot log integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.catalog.ancestry import Ancestry
from tripstrata.catalog.history import summary_count_or_null
from tripstrata.functions.amounts import sum_where
from tripstrata.functions.labels import all_matching_labels, first_matching_label
from tripstrata.functions.times import from_epoch_millis, minutes_between

# Maps each layer to the layer it is derived from.
UPSTREAM_LAYER = {"silver": "bronze", "gold": "silver"}

# Commit operation that rewrites files without changing any rows.
COMPACTION_OPERATION = "replace"


def find_stale_tables(snapshots: DataFrame, tables: DataFrame) -> DataFrame:
    """Find silver and gold tables whose last data change is older than their upstream layer's.

    Only commits in the current lineage are considered, excluding compactions. ``changed_at`` is null for a table
    that was never written.
    """
    current_tips = tables.withColumnRenamed("current_snapshot_id", "tip")
    data_changes = snapshots.filter(
        ~F.col("summary.operation").eqNullSafe(COMPACTION_OPERATION)
    )
    last_changes = (
        Ancestry(snapshots)
        .of(current_tips.select("tip"))
        .join(data_changes, "snapshot_id")
        .groupBy("tip")
        .agg(from_epoch_millis(F.max("timestamp_ms")).alias("changed_at"))
    )
    freshness = current_tips.join(last_changes, "tip", "left")
    downstream = first_matching_label(
        {
            layer: F.col("layer") == upstream
            for layer, upstream in UPSTREAM_LAYER.items()
        }
    )
    ts = F.col("changed_at")
    upstream_ts = F.col("upstream_changed_at")
    sources = freshness.groupBy("warehouse_id", downstream.alias("layer")).agg(
        F.max(ts).alias("upstream_changed_at")
    )
    return (
        freshness.join(
            sources.filter(upstream_ts.isNotNull()), ["warehouse_id", "layer"]
        )
        .filter(ts.isNull() | (ts < upstream_ts))
        .select("table_id", "warehouse_id", "layer", "table_name", ts, upstream_ts)
        .withColumn(
            "hours_behind", minutes_between("changed_at", "upstream_changed_at") / 60
        )
    )


def audit_snapshot_log(snapshots: DataFrame, entries: DataFrame) -> DataFrame:
    """Return all ``findings`` for snapshots whose log entry is corrupt or inconsistent with their files or parent.

    History reports use logged values without validation. This audit shows where those values are unreliable.
    """
    status = F.col("entry_status")
    records = F.col("record_count")
    manifest_counts = entries.groupBy("snapshot_id").agg(
        sum_where(status == "added", records).alias("added"),
        sum_where(status == "deleted", records).alias("deleted"),
    )
    total = summary_count_or_null("total_records")
    added = F.col("added")
    deleted = F.col("deleted")
    parents = snapshots.select("snapshot_id", "table_id", "timestamp_ms", total).toDF(
        "parent_snapshot_id", "parent_table_id", "parent_ms", "parent_total"
    )
    has_parent = F.col("parent_snapshot_id").isNotNull()
    findings = {
        "lost_parent": has_parent & F.col("parent_table_id").isNull(),
        "foreign_parent": F.col("parent_table_id") != F.col("table_id"),
        "older_than_parent": F.col("timestamp_ms") < F.col("parent_ms"),
        "unreadable_total": total.isNull(),
        "wrong_added": summary_count_or_null("added_records") != added,
        "wrong_deleted": summary_count_or_null("deleted_records") != deleted,
        "wrong_total": total
        != F.when(has_parent, F.col("parent_total")).otherwise(0) + added - deleted,
    }
    # Every table's first snapshot has a null parent, so exclude those rows from the join to avoid null-key skew.
    children = snapshots.filter(has_parent).join(parents, "parent_snapshot_id", "left")
    return (
        children.unionByName(snapshots.filter(~has_parent), allowMissingColumns=True)
        .join(manifest_counts, "snapshot_id", "left")
        .fillna(0, ["added", "deleted"])
        .select(
            "table_id", "snapshot_id", all_matching_labels(findings).alias("findings")
        )
        .filter(F.col("findings") != "")
    )
