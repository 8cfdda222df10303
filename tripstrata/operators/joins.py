"""Helpers for joins against lookups of unknown size, null-safe joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tripstrata.operators.materialize import Materialized, materialize
from tripstrata.settings import BROADCAST_BYTES

ROW_OVERHEAD_BYTES = 32


def materialize_lookup(df: DataFrame) -> Materialized:
    """Materialize the small side of a join and choose a join hint based on its measured size.

    Lookups up to ``spark.tripstrata.broadcastBytes`` are broadcast to avoid shuffling the trips. Larger ones use
    a sort-merge join; since the lookup is then a plain scan, adaptive query execution can split skewed partitions.
    """
    row_bytes = F.lit(ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    lookup = materialize(df, size=F.sum(row_bytes))
    strategy = (
        "broadcast"
        if (lookup["size"] or 0) <= BROADCAST_BYTES.of(df.sparkSession)
        else "merge"
    )
    return replace(lookup, rows=lookup.rows.hint(strategy))


def as_lookup(df: DataFrame) -> DataFrame:
    """Return the DataFrame from :func:`materialize_lookup`, with its join hint applied."""
    return materialize_lookup(df).rows


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping the left side's join key columns."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
