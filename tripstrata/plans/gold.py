"""Gold layer: aggregate all silver trips by hour, payment method, vendor and day."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.times import pickup_date, utc_now, timestamp_ntz_literal
from tripstrata.operators.joins import union_by_name
from tripstrata.operators.materialize import materialize
from tripstrata.operators.totals import (
    SUBTOTAL_COLUMNS,
    merge_subtotals,
    figure,
    compute_subtotals,
)
from tripstrata.plans.warehouse import Warehouse
from tripstrata.session import run_in_parallel

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SummarySpec:
    """Definition of a gold table: one row per ``key`` with ``total_trips``, the listed metrics and ``_created_at``."""

    name: str
    key: str
    key_type: str
    figures: tuple[str, ...]

    def from_trips(self, trips_df: DataFrame) -> DataFrame:
        """Build the summary from silver trips."""
        return self._finished(
            compute_subtotals(
                trips_df.withColumn("pickup_date", pickup_date()), self.key
            ),
            utc_now(),
        )

    def from_subtotals(
        self, subtotals_df: DataFrame, created_at: datetime
    ) -> DataFrame:
        """Build the summary from subtotals with one row per ``gold_table`` and ``group_key``."""
        filtered_df = subtotals_df.filter(F.col("gold_table") == self.name)
        return self._finished(
            filtered_df.withColumn(self.key, F.col("group_key").cast(self.key_type)),
            created_at,
        )

    def _finished(self, subtotals_df: DataFrame, created_at: datetime) -> DataFrame:
        created_at_col = timestamp_ntz_literal(created_at).alias("_created_at")
        return subtotals_df.select(
            self.key, "total_trips", *map(figure, self.figures), created_at_col
        )


BY_HOUR = SummarySpec(
    "trips_by_hour", "pickup_hour", "bigint", ("avg_fare", "avg_trip_distance")
)
BY_PAYMENT = SummarySpec(
    "trips_by_payment", "payment_type", "string", ("total_revenue", "avg_tip")
)
BY_VENDOR = SummarySpec(
    "vendor_summary",
    "vendor_name",
    "string",
    ("avg_fare", "avg_distance", "avg_duration_minutes"),
)
BY_DAY = SummarySpec(
    "daily_summary",
    "pickup_date",
    "date",
    ("total_revenue", "avg_fare", "avg_trip_distance"),
)
SUMMARIES = (BY_HOUR, BY_PAYMENT, BY_VENDOR, BY_DAY)

# Columns of the long-format union of all summaries. Both mean distance metrics map to avg_distance.
STACKED_KEY = ["gold_table", "group_key"]
STACKED_METRICS = (
    "total_revenue",
    "avg_fare",
    "avg_distance",
    "avg_tip",
    "avg_duration_minutes",
)


def compute_summary_subtotals(trips_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute partial aggregates of silver trips that roll up to all four summaries by ``gold_table`` and ``group_key``.

    The trips are scanned and aggregated once, grouped by all four summary keys plus any ``extra_keys``.
    Only the resulting subtotals, a few hundred rows per day, are replicated for each summary.
    """
    subtotals_df = compute_subtotals(
        trips_df.withColumn("pickup_date", pickup_date()),
        *(summary.key for summary in SUMMARIES),
        *extra_keys,
    )
    stack_args = ", ".join(
        f"'{summary.name}', string({summary.key})" for summary in SUMMARIES
    )
    return subtotals_df.selectExpr(
        f"stack({len(SUMMARIES)}, {stack_args}) AS (gold_table, group_key)",
        *extra_keys,
        *SUBTOTAL_COLUMNS,
    )


def refresh(warehouse: Warehouse) -> dict[str, int]:
    """Fully refresh all gold tables from silver and return the row count per table."""
    silver_version = warehouse.silver.current()
    return refresh_from_trips(
        warehouse, warehouse.silver.scan(silver_version), silver_version.number
    )


def refresh_from_trips(
    warehouse: Warehouse, trips_df: DataFrame, silver_version: int | None = None
) -> dict[str, int]:
    """Overwrite all gold tables with summaries of the given trips."""
    with materialize(
        merge_subtotals(compute_summary_subtotals(trips_df), *STACKED_KEY)
    ) as materialized:
        return write_summaries(warehouse, materialized.rows, silver_version)


def write_summaries(
    warehouse: Warehouse, subtotals_df: DataFrame, silver_version: int | None
) -> dict[str, int]:
    """Overwrite all gold tables in parallel from materialized subtotals, one per ``gold_table`` and ``group_key``."""
    created_at = utc_now()

    def write_summary(summary: SummarySpec) -> tuple[str, int]:
        summary_df = summary.from_subtotals(subtotals_df, created_at)
        return summary.name, replace_table(
            warehouse, summary, summary_df, silver_version
        )

    return dict(run_in_parallel(warehouse.spark, write_summary, SUMMARIES))


def replace_table(
    warehouse: Warehouse,
    summary: SummarySpec,
    df: DataFrame,
    silver_version: int | None = None,
) -> int:
    """Create or overwrite a gold table in one commit, repoint its published views and return its row count."""
    table = warehouse.gold(summary.name)
    metadata = {"silver_version": silver_version}
    version = table.overwrite(
        table.current(), df.sortWithinPartitions(summary.key), notes=metadata
    )
    warehouse.repoint_gold(summary.name)
    log.info(
        "%s: version %d holds %d rows", table.path, version.number, version.total_rows
    )
    return version.total_rows


def read_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the current version of each gold table, keyed by table name."""
    return {summary.name: warehouse.gold(summary.name).read() for summary in SUMMARIES}


def is_current(warehouse: Warehouse) -> bool:
    """Return whether every gold table was computed from the current silver version."""
    silver_version = warehouse.silver.current().number
    return all(
        warehouse.gold(summary.name).current().notes.get("silver_version")
        == silver_version
        for summary in SUMMARIES
    )


def stack_summaries(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union summaries in long format, with the table name in ``name_col``, string keys and null for missing metrics."""

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        df = df.withColumnRenamed("avg_trip_distance", "avg_distance")
        metric_exprs = (
            metric if metric in df.columns else f"double(NULL) AS {metric}"
            for metric in STACKED_METRICS
        )
        key_expr = f"string({df.columns[0]}) AS group_key"
        return df.selectExpr(
            f"'{name}' AS {name_col}", key_expr, "total_trips", *metric_exprs
        )

    return union_by_name(align_schema(name, df) for name, df in tables.items())
