"""Additive trip subtotals (partial aggregates) and the metrics derived from them.

Subtotals store counts and sums, never means, so merging them across months, micro-batches or finer-grained
groups gives exactly the same result as a single aggregation over all trips. Sums are stored in hundredths,
which makes them independent of summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.amounts import hundredths_sql

# Reported metric name -> source column in silver.
SUM_METRICS = {"total_revenue": "total_amount"}
MEAN_METRICS = {
    "avg_fare": "fare_amount",
    "avg_distance": "trip_distance",
    "avg_trip_distance": "trip_distance",
    "avg_tip": "tip_amount",
    "avg_duration_minutes": "trip_duration_minutes",
}

AVERAGED_COLUMNS = tuple(dict.fromkeys(MEAN_METRICS.values()))
SUMMED_COLUMNS = (*SUM_METRICS.values(), *AVERAGED_COLUMNS)

# Subtotal column name -> SQL aggregate over silver trips.
SUBTOTAL_COLUMNS = {
    "total_trips": "count(*)",
    **{f"{name}_sum": f"sum({hundredths_sql(name)})" for name in SUMMED_COLUMNS},
    **{f"{name}_count": f"count({name})" for name in AVERAGED_COLUMNS},
}


def compute_subtotals(trips_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate silver trips into one subtotal per key. Columns for unused sums are pruned from the scan."""
    return trips_df.groupBy(*keys).agg(
        *(
            F.expr(f"{aggregate} AS {name}")
            for name, aggregate in SUBTOTAL_COLUMNS.items()
        )
    )


def subtotal_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge subtotals."""
    return [F.expr(f"sum({name}) AS {name}") for name in SUBTOTAL_COLUMNS]


def merge_subtotals(subtotals_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum subtotals by key."""
    return subtotals_df.groupBy(*keys).agg(*subtotal_merge_aggregates())


def figure(name: str) -> Column:
    """Return a subtotal's sum or mean rounded to two decimals, half away from zero; null if there are no values."""
    return F.expr(f"round({_in_hundredths_sql(name)}) / 100 AS {name}")


def precise_figure(name: str) -> Column:
    """Return a subtotal's sum or mean at full precision; null if there are no values."""
    return F.expr(f"{_in_hundredths_sql(name)} / 100 AS {name}")


def _in_hundredths_sql(name: str) -> str:
    return (
        f"{SUM_METRICS[name]}_sum"
        if name in SUM_METRICS
        else f"try_divide({MEAN_METRICS[name]}_sum, {MEAN_METRICS[name]}_count)"
    )
