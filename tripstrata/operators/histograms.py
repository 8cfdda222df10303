"""Value counts for multiple columns in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.quoting import array_literal


def value_counts(df: DataFrame, key: Column, columns: Sequence[str]) -> DataFrame:
    """Count occurrences (``copies``) per key, ``column_name`` and ``value``. Null counts as a distinct value.

    The columns must share a type. Every row is aggregated once per column before the shuffle, so a date or
    numeric key is much cheaper than a string key.
    """
    keyed_df = df.select(key, F.array(*columns).alias("values"))
    unpivoted_df = keyed_df.select(
        keyed_df.columns[0], F.posexplode("values").alias("column_no", "value")
    )
    counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        F.count("*").alias("copies")
    )
    column_names = array_literal(list(columns), "array<string>")
    return counts_df.withColumn("column_name", column_names[F.col("column_no")]).drop(
        "column_no"
    )
