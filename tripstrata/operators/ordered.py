"""Skew-resistant running totals and row numbers that avoid sorting a large group in one task.

A window partitioned by key sends all of a key's rows to one task. Instead, rows are range-partitioned into
blocks of similar size. Blocks are summed in parallel, a small window over those sums gives each block its
offset, and rows are sorted only within their block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.operators.materialize import materialize
from tripstrata.settings import SKEW_THRESHOLD_ROWS

BLOCK_COLUMN = "_block"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose row count exceeds the skew threshold for sorting in a single task."""
    return (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > SKEW_THRESHOLD_ROWS.of(df.sparkSession))
        .drop("count")
    )


def with_block_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a block ID that is non-decreasing along ``order_by``. Blocks are of similar size regardless of key skew.

    Range boundaries are sampled, so materialize anything that depends on them before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        BLOCK_COLUMN, F.spark_partition_id()
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add a per-key inclusive cumulative sum, ``<column>_running``, and ``<column>_total`` for each of ``sum_columns``.

    Keys must not be null.
    """
    partitioned_df = materialize(with_block_id(df, [*keys, *order_by])).rows
    running_window = (
        Window.partitionBy(*keys, BLOCK_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(
            _block_offsets(partitioned_df, keys, sum_columns), [*keys, BLOCK_COLUMN]
        )
        .withColumns(
            {
                f"{name}_running": F.col(f"{name}_before")
                + F.sum(name).over(running_window)
                for name in sum_columns
            }
        )
        .drop(BLOCK_COLUMN, *(f"{name}_before" for name in sum_columns))
    )


def with_row_number(
    df: DataFrame, output_column: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number per key, using blocks if any key is hot and a single window otherwise."""
    if find_hot_keys(df, keys).isEmpty():
        return df.withColumn(
            output_column,
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("long"),
        )
    numbered_df = running_totals(
        df.withColumn("_rows", F.lit(1)), keys, order_by, ["_rows"]
    )
    return numbered_df.select(*df.columns, F.col("_rows_running").alias(output_column))


def _block_offsets(
    partitioned_df: DataFrame, keys: Sequence[str], sum_columns: Sequence[str]
) -> DataFrame:
    """For each key and block, sum each column over the preceding blocks (``_before``) and all blocks (``_total``)."""
    window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals_df = partitioned_df.groupBy(*keys, BLOCK_COLUMN).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    return totals_df.select(
        *keys,
        BLOCK_COLUMN,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"{name}_before"
            )
            for name in sum_columns
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in sum_columns),
    )
