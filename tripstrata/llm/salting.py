"""Salted aggregations and joins for skewed keys.

Rows are salted by hashing another column into as many buckets as there are shuffle partitions. Per-key data is
replicated only to the salts that occur with that key, so a rare key costs one copy and a hot key spans all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_COLUMN = "_salt"


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, having: str, **aggregates: Column
) -> DataFrame:
    """Return the rows of groups that satisfy ``having``, with the group's aggregates added to each row.

    Uses a salted join because a window function would put an entire group in one task.
    """
    salted = _add_salt(df, salt_by)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = (
        salted.groupBy(key)
        .agg(*agg_exprs, F.collect_set(SALT_COLUMN).alias(SALT_COLUMN))
        .filter(having)
    )
    return _join_replicated(salted, groups, key, "inner")


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Run a salted inner or left join to a lookup table of any size with few rows per key. ``df`` is read twice."""
    salted = _add_salt(df, salt_by)
    salts_per_key = salted.groupBy(key).agg(
        F.collect_set(SALT_COLUMN).alias(SALT_COLUMN)
    )
    return _join_replicated(
        salted, lookup.join(salts_per_key.hint("merge"), key), key, how
    )


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(SALT_COLUMN, F.pmod(F.hash(salt_by), F.lit(n_salts)))


def _join_replicated(
    salted: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    return salted.join(
        lookup.withColumn(SALT_COLUMN, F.explode(SALT_COLUMN)).hint("merge"),
        [key, SALT_COLUMN],
        how,
    ).drop(SALT_COLUMN)
