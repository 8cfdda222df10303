"""Scheduler entry points that run the full pipeline, from ingesting landed files to testing the published views.

Each step derives its pending work from persisted state, so runs are idempotent and can be restarted at any point.
An exception in one step prevents the downstream steps from running.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from tripstrata.functions.months import file_of_month, month_of_file, month_range
from tripstrata.plans import bronze, gold, incremental, silver, views
from tripstrata.plans.loading import MISSING, LoadResult
from tripstrata.plans.view_tests import ColumnTestResults, run_tests
from tripstrata.plans.warehouse import Warehouse
from tripstrata.sources.landing import MonthlyFileSource


@dataclass(frozen=True)
class RunReport:
    """Results of a run per layer. ``gold`` is empty if already up to date, and ``tests`` is ``None`` if skipped."""

    bronze: list[LoadResult]
    silver: list[LoadResult]
    gold: dict[str, int]
    tests: ColumnTestResults | None

    @property
    def missing_months(self) -> list[str]:
        """The requested months (``YYYY-MM``) whose file has not arrived."""
        return [
            month_of_file(result.source_file)
            for result in self.bronze
            if result.outcome == MISSING
        ]

    @property
    def problems(self) -> list[Exception]:
        """The errors for rejected files. The run continued with the remaining files."""
        return [result.problem for result in self.bronze if result.problem]


def run_month(
    warehouse: Warehouse, source: MonthlyFileSource, month: str, publish: bool = True
) -> RunReport:
    """Process one month (``YYYY-MM``) through all layers. Its source file must have landed.

    ``publish=False`` skips publishing and testing the views.
    """
    return _run_downstream_layers(
        warehouse, [bronze.ingest_month(warehouse, source, month)], publish
    )


def backfill(
    warehouse: Warehouse,
    source: MonthlyFileSource,
    start_month: str,
    end_month: str,
    publish: bool = True,
) -> RunReport:
    """Backfill ``start_month`` through ``end_month`` inclusive, reporting any months whose file is missing.

    The result is the same as calling :func:`run_month` for each month, but each layer is written in a single
    job for all months, and gold is computed once.
    """
    return run_files(
        warehouse,
        source,
        map(file_of_month, month_range(start_month, end_month)),
        publish,
    )


def run_files(
    warehouse: Warehouse,
    source: MonthlyFileSource,
    files: Iterable[str],
    publish: bool = True,
) -> RunReport:
    """Run the pipeline for the given files, as :func:`backfill` does for a month range."""
    return _run_downstream_layers(
        warehouse, bronze.ingest_files(warehouse, source, files), publish
    )


def run_landed(
    warehouse: Warehouse, source: MonthlyFileSource, publish: bool = True
) -> RunReport:
    """Run the pipeline for all landed files, as :func:`backfill` does for a month range."""
    return _run_downstream_layers(
        warehouse, bronze.ingest_files(warehouse, source), publish
    )


def refresh_gold(warehouse: Warehouse) -> dict[str, int]:
    """Refresh gold incrementally if ``warehouse.merge_gold`` is set, otherwise fully. Return the row count per table."""
    return (
        incremental.refresh(warehouse)
        if warehouse.merge_gold
        else gold.refresh(warehouse)
    )


def refresh_gold_if_stale(warehouse: Warehouse) -> dict[str, int]:
    """Call :func:`refresh_gold` unless silver is unchanged since the last refresh."""
    return {} if gold.is_current(warehouse) else refresh_gold(warehouse)


def _run_downstream_layers(
    warehouse: Warehouse, bronze_results: list[LoadResult], publish: bool
) -> RunReport:
    bronze_partitions = warehouse.bronze.current().partitions
    silver_results = silver.clean_files(
        warehouse,
        [
            result.source_file
            for result in bronze_results
            if result.source_file in bronze_partitions
        ],
    )
    gold_row_counts = refresh_gold_if_stale(warehouse)
    test_results = None
    if publish:
        views.publish(warehouse)
        test_results = run_tests(warehouse.spark, views.read_views(warehouse))
    return RunReport(bronze_results, silver_results, gold_row_counts, test_results)
