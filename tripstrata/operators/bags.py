"""Compare tables as multisets: rows have no primary key and duplicates are significant."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.quoting import name_sql


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two tables, with ``old_copies`` and ``new_copies``.

    Both sides go through a single aggregation, which computes partial counts before the shuffle and treats null
    and NaN as equal to themselves.
    """
    is_new = F.col("_is_new")
    return (
        new_df.withColumn("_is_new", F.lit(True))
        .unionByName(old_df.withColumn("_is_new", F.lit(False)))
        .groupBy(*map(name_sql, new_df.columns))
        .agg(
            F.count_if(~is_new).alias("old_copies"),
            F.count_if(is_new).alias("new_copies"),
        )
        .filter(F.col("old_copies") != F.col("new_copies"))
    )


def repeated_values(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the values of ``columns`` that occur more than once.

    Applied to a hash of wide rows, this finds all candidate duplicates while shuffling only eight bytes per row.
    """
    return rows.groupBy(*columns).count().filter(F.col("count") > 1).select(*columns)


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of ``columns``. Spark's ``xxhash64`` skips nulls, so null flags are hashed as well."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in map(name_sql, columns))})"
    )


def fingerprint(rows: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of all row hashes, including duplicates."""
    return tuple(
        rows.select(
            F.count("*"), F.sum(row_hash(rows.columns).cast("decimal(28, 0)"))
        ).first()
    )
