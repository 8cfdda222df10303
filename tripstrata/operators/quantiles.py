"""Exact medians and quantiles per key, with handling for heavily skewed keys.

Rows are counted per key first, and small groups are sorted directly. Hot keys are pre-aggregated into value
counts before the shuffle, and running totals of those counts are computed in parallel blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.operators.joins import materialize_lookup
from tripstrata.operators.ordered import find_hot_keys, running_totals


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    positions: Mapping[str, Column],
) -> DataFrame:
    """Return each key's ``value_count`` and the values at the named positions in ascending sort order.

    Positions are 1-based expressions over ``value_count``. Keys and values must not be null.
    """
    values_df = df.select(*keys, value_column)
    hot_keys = materialize_lookup(find_hot_keys(values_df, keys))
    if hot_keys.count:
        regular_df, skewed_df = (
            values_df.join(hot_keys.rows, list(keys), how)
            for how in ("left_anti", "left_semi")
        )
        ranked_df = _rank_in_single_window(regular_df, keys, value_column).unionByName(
            _rank_in_blocks(skewed_df, keys, value_column)
        )
    else:
        ranked_df = _rank_in_single_window(values_df, keys, value_column)

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(
                position.between(F.col("first_position"), F.col("last_position")),
                F.col(value_column),
            )
        )

    return ranked_df.groupBy(*keys, "value_count").agg(
        *(value_at(pos).alias(name) for name, pos in positions.items())
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each key's ``value_count`` and the named quantiles, linearly interpolated between adjacent values."""
    positions, quantiles = {}, []
    for name, probability in probabilities.items():
        index = (F.col("value_count") - 1) * probability
        positions |= {
            f"{name}_below": F.floor(index) + 1,
            f"{name}_above": F.ceil(index) + 1,
        }
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        quantiles.append(
            (lower + (index - F.floor(index)) * (upper - lower)).alias(name)
        )
    return order_statistics(df, keys, value_column, positions).select(
        *keys, "value_count", *quantiles
    )


def _rank_in_single_window(
    values_df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add each value's ``first_position`` and ``last_position`` in sort order, and its key's ``value_count``."""
    window = Window.partitionBy(*keys).orderBy(value_column)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_columns = {
        "last_position": F.row_number().over(window),
        "value_count": F.count("*").over(full_window),
    }
    return values_df.withColumns(rank_columns).withColumn(
        "first_position", F.col("last_position")
    )


def _rank_in_blocks(
    values_df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Rank like :func:`_rank_in_single_window`, but return one row per key and distinct value."""
    histogram_df = values_df.groupBy(*keys, value_column).agg(
        F.count("*").alias("copies")
    )
    return running_totals(histogram_df, keys, [value_column], ["copies"]).select(
        *keys,
        value_column,
        (F.col("copies_running") - F.col("copies") + 1).alias("first_position"),
        F.col("copies_running").alias("last_position"),
        F.col("copies_total").alias("value_count"),
    )
