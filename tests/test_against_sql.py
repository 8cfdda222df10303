"""Check every query that has a SQL equivalent against DuckDB on sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from tests.comparing import assert_matches_sql
from tripstrata.catalog import queries as catalog
from tripstrata.crosscheck import statement
from tripstrata.plans import queries as plans
from tripstrata.quality import queries as quality
from tripstrata.reports import queries as reports
from tripstrata.streaming import queries as streaming
from tripstrata.upkeep import queries as upkeep

QUERIES = {
    "plans": {
        **vars(plans),
        "bronze_rows": lambda *args: plans.bronze_ingest(*args).drop("_ingested_at"),
        "silver_rows": lambda *args: plans.silver_transform(*args).drop(
            "_ingested_at", "_transformed_at"
        ),
    },
    "upkeep": vars(upkeep),
    "catalog": vars(catalog),
    "quality": vars(quality),
    "reports": vars(reports),
    "streaming": vars(streaming),
}
STATEMENTS = sorted(
    (package, path.name.removesuffix(".sql"))
    for package in QUERIES
    for path in (files("tripstrata") / package / "sql").iterdir()
)

# Queries that choose an execution strategy based on data size.
SIZE_DEPENDENT = [
    ("catalog", "snapshot_history"),
    ("catalog", "snapshot_lineage"),
    ("quality", "monthly_value_drift"),
    ("quality", "duplicate_trips"),
    ("quality", "reversal_netting"),
    ("quality", "route_fare_outliers"),
    ("reports", "congestion_index"),
    ("reports", "route_duration_percentiles"),
    ("reports", "trips_in_progress"),
    ("streaming", "stream_dedup_trips"),
    ("streaming", "stream_silver_transform"),
]


def compare(spark, package: str, name: str, data_dir: str) -> None:
    assert_matches_sql(
        QUERIES[package][name](spark, data_dir), statement(package, name), data_dir
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run all selected comparisons concurrently and yield their futures; a serial run would leave most cores idle."""
    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if item.function is test_query_matches_sql:
            package, name, inputs = map(
                item.callspec.getparam, ("package", "name", "inputs")
            )
            data_dir = request.getfixturevalue(inputs)
            futures[package, name, inputs] = pool.submit(
                compare, spark.newSession(), package, name, data_dir
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(("package", "name"), STATEMENTS)
def test_query_matches_sql(comparisons, package, name, inputs):
    comparisons[package, name, inputs].result()


@pytest.mark.parametrize(("package", "name"), SIZE_DEPENDENT)
def test_large_data_strategy_matches_sql(
    spark, awkward_dir, tight_size_limits, package, name
):
    compare(spark, package, name, awkward_dir)
