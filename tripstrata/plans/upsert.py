"""Inserts, updates and deletes by key on a summary table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.sources.commit_log import Version
from tripstrata.sources.versioned import VersionedTable


def upsert(
    table: VersionedTable,
    base_version: Version,
    updates_df: DataFrame,
    key_cols: Sequence[str],
    keep: Column | None = None,
    metadata: Mapping[str, object] | None = None,
) -> Version:
    """Upsert ``updates_df`` by ``key_cols``, then delete any rows that do not satisfy the ``keep`` predicate.

    All changes are applied in one commit, and ``updates_df`` is evaluated once. The entire table is rewritten,
    which suits summary tables with only a few rows per day.
    """
    merged_df = updates_df
    if base_version.segments:
        combined_df = updates_df.withColumn("_newer", F.lit(1)).unionByName(
            table.scan(base_version).withColumn("_newer", F.lit(0))
        )
        latest_value_aggs = [
            F.max_by(name, "_newer").alias(name)
            for name in updates_df.columns
            if name not in key_cols
        ]
        merged_df = (
            combined_df.groupBy(*key_cols)
            .agg(*latest_value_aggs)
            .select(*updates_df.columns)
        )
    return table.overwrite(
        base_version,
        merged_df if keep is None else merged_df.filter(keep),
        notes=metadata,
    )
