"""Staging and report views over the gold tables.

Each gold table has one staging view, which filters to the reportable rows, and one report view built on it.
They are declared once and rendered as SQL, so the same definition serves as both a catalog view and a
DataFrame transformation. Their window functions are unpartitioned, but gold tables are small: 24 hours,
a few labels, or one row per day of the report window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tripstrata.functions.amounts import two_decimals_sql
from tripstrata.functions.labels import time_period_sql
from tripstrata.functions.quoting import string_literal_sql
from tripstrata.plans import gold
from tripstrata.plans.glossary import commented_columns_sql
from tripstrata.plans.warehouse import DEFAULT_REPORT_WINDOW, Warehouse
from tripstrata.session import run_in_parallel


def _percent_of_total_sql(column: str) -> str:
    return two_decimals_sql(
        f"try_divide(100 * double({column}), sum({column}) OVER ())"
    )


def _daily_change_sql(column: str) -> str:
    return two_decimals_sql(
        f"double({column} - lag({column}) OVER (ORDER BY pickup_date))"
    )


@dataclass(frozen=True)
class ReportSpec:
    """A report on one gold table: its row filter (``reportable``), derived columns (``adds``) and sort order.

    ``reportable`` may reference the report window bounds as ``{first}`` and ``{last}``.
    """

    name: str
    purpose: str
    summary: gold.SummarySpec
    reportable: str
    adds: Mapping[str, str]
    order: str

    @property
    def staging_name(self) -> str:
        return f"stg_{self.summary.name}"

    def staging_sql(self, source: str, report_window: tuple[date, date]) -> str:
        """Build the staging view query over a gold table."""
        metrics = ", ".join(
            f"{two_decimals_sql(name)} AS {name}" for name in self.summary.figures
        )
        condition = self.reportable.format(
            first=f"DATE '{report_window[0]}'", last=f"DATE '{report_window[1]}'"
        )
        return f"SELECT {self.summary.key}, total_trips, {metrics}, _created_at FROM {source} WHERE {condition}"

    def report_sql(self, source: str) -> str:
        """Build the report view query over its staging view."""
        derived_columns = ", ".join(
            f"{expression} AS {name}" for name, expression in self.adds.items()
        )
        return f"SELECT * EXCEPT (_created_at), {derived_columns} FROM {source} ORDER BY {self.order}"

    def staged(
        self,
        gold_df: DataFrame,
        report_window: tuple[date, date] = DEFAULT_REPORT_WINDOW,
    ) -> DataFrame:
        """Apply the staging query to a gold DataFrame."""
        return gold_df.sparkSession.sql(
            self.staging_sql("{gold}", report_window), gold=gold_df
        )

    def from_gold(
        self,
        gold_df: DataFrame,
        report_window: tuple[date, date] = DEFAULT_REPORT_WINDOW,
    ) -> DataFrame:
        """Build the report from a gold DataFrame."""
        return gold_df.sparkSession.sql(
            self.report_sql(f"({self.staging_sql('{gold}', report_window)})"),
            gold=gold_df,
        )

    def from_trips(
        self, trips: DataFrame, report_window: tuple[date, date] = DEFAULT_REPORT_WINDOW
    ) -> DataFrame:
        """Build the report from silver trips in a single query plan, without persisting anything."""
        return self.from_gold(self.summary.from_trips(trips), report_window)


PEAK_HOURS = ReportSpec(
    "peak_hours",
    "When cabs are wanted: the hours of the day, busiest first",
    gold.BY_HOUR,
    reportable="pickup_hour BETWEEN 0 AND 23",
    adds={
        "pct_of_daily_trips": _percent_of_total_sql("total_trips"),
        "time_period": time_period_sql("pickup_hour"),
    },
    order="total_trips DESC, pickup_hour",
)
REVENUE_BY_PAYMENT = ReportSpec(
    "revenue_by_payment",
    "How the money comes in: payment methods with their tips and shares",
    gold.BY_PAYMENT,
    reportable="payment_type IS NOT NULL",
    adds={
        "pct_of_total_revenue": _percent_of_total_sql("total_revenue"),
        "pct_of_total_trips": _percent_of_total_sql("total_trips"),
    },
    order="total_revenue DESC NULLS LAST, payment_type",
)
VENDOR_COMPARISON = ReportSpec(
    "vendor_comparison",
    "Who records the trips: meter vendors with their prices and market shares",
    gold.BY_VENDOR,
    reportable="vendor_name IS NOT NULL",
    adds={
        "fare_per_mile": two_decimals_sql("try_divide(avg_fare, avg_distance)"),
        "market_share_pct": _percent_of_total_sql("total_trips"),
    },
    order="total_trips DESC, vendor_name",
)
# Daily grain despite the name. Changes are relative to the previous row, even across missing days.
WEEKLY_TRENDS = ReportSpec(
    "weekly_trends",
    "How business moves: every day of the report window against the one before",
    gold.BY_DAY,
    reportable="pickup_date BETWEEN {first} AND {last}",
    adds={
        "trips_vs_prev_day": _daily_change_sql("total_trips"),
        "revenue_vs_prev_day": _daily_change_sql("total_revenue"),
    },
    order="pickup_date",
)
REPORTS = (PEAK_HOURS, REVENUE_BY_PAYMENT, VENDOR_COMPARISON, WEEKLY_TRENDS)

STAGING_VIEWS = tuple(report.staging_name for report in REPORTS)
REPORT_VIEWS = tuple(report.name for report in REPORTS)


def publish(warehouse: Warehouse) -> None:
    """Create or replace the eight views in the warehouse database. They reflect later gold refreshes automatically.

    Also refreshes the bronze and silver catalog entries, in case the catalog missed their latest commits.
    """
    warehouse.bronze.on_change()
    warehouse.silver.on_change()
    warehouse.create_database()
    run_in_parallel(
        warehouse.spark, lambda report: _publish_report(warehouse, report), REPORTS
    )


def read_views(
    warehouse: Warehouse, names: tuple[str, ...] = STAGING_VIEWS + REPORT_VIEWS
) -> dict[str, DataFrame]:
    """Return the published views as DataFrames, keyed by name."""
    return {name: warehouse.spark.table(warehouse.qualified(name)) for name in names}


def _publish_report(warehouse: Warehouse, report: ReportSpec) -> None:
    summary = report.summary
    columns = (summary.key, "total_trips", *summary.figures)
    warehouse.register_gold(summary.name)
    staging_query = report.staging_sql(
        warehouse.qualified(summary.name), warehouse.report_window
    )
    staging_comment = f"The reportable rows of {summary.name}"
    _create_view(
        warehouse,
        report.staging_name,
        staging_comment,
        (*columns, "_created_at"),
        staging_query,
    )
    report_query = report.report_sql(warehouse.qualified(report.staging_name))
    _create_view(
        warehouse, report.name, report.purpose, (*columns, *report.adds), report_query
    )


def _create_view(
    warehouse: Warehouse, name: str, comment: str, columns: Sequence[str], query: str
) -> None:
    metadata_ddl = (
        f"({commented_columns_sql(columns)}) COMMENT {string_literal_sql(comment)}"
    )
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {warehouse.qualified(name)} {metadata_ddl} AS {query}"
    )
