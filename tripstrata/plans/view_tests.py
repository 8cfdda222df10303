"""Column-level data quality tests for the published views."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.labels import (
    OFF_PEAK,
    PAYMENT_METHODS,
    TIME_PERIODS,
    VENDORS,
    first_matching_label,
)
from tripstrata.operators.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    evaluate_checks,
)
from tripstrata.sources.literals import create_small_dataframe

log = logging.getLogger(__name__)


class ColumnTest(NamedTuple):
    """A column test definition. ``values`` lists the allowed values for an ``accepted_values`` test."""

    model: str
    column: str
    kind: str
    values: Sequence[str] = ()


# Tests for each staging and report view.
VIEW_TESTS = (
    ColumnTest("stg_daily_summary", "pickup_date", NOT_NULL),
    ColumnTest("stg_daily_summary", "pickup_date", UNIQUE),
    ColumnTest("stg_daily_summary", "total_trips", NOT_NULL),
    ColumnTest("stg_daily_summary", "total_revenue", NOT_NULL),
    ColumnTest("stg_daily_summary", "avg_fare", NOT_NULL),
    ColumnTest("stg_trips_by_hour", "pickup_hour", NOT_NULL),
    ColumnTest("stg_trips_by_hour", "pickup_hour", UNIQUE),
    ColumnTest("stg_trips_by_hour", "total_trips", NOT_NULL),
    ColumnTest(
        "stg_trips_by_payment",
        "payment_type",
        ACCEPTED_VALUES,
        tuple(PAYMENT_METHODS.values()),
    ),
    ColumnTest("stg_trips_by_payment", "total_trips", NOT_NULL),
    # Unknown is deliberately excluded so that an unmapped vendor code fails the test.
    ColumnTest(
        "stg_vendor_summary", "vendor_name", ACCEPTED_VALUES, tuple(VENDORS.values())
    ),
    ColumnTest("stg_vendor_summary", "total_trips", NOT_NULL),
    ColumnTest("peak_hours", "pickup_hour", NOT_NULL),
    ColumnTest("peak_hours", "pickup_hour", UNIQUE),
    ColumnTest("peak_hours", "total_trips", NOT_NULL),
    ColumnTest("peak_hours", "time_period", ACCEPTED_VALUES, (*TIME_PERIODS, OFF_PEAK)),
    ColumnTest("revenue_by_payment", "payment_type", NOT_NULL),
    ColumnTest("revenue_by_payment", "payment_type", UNIQUE),
    ColumnTest("revenue_by_payment", "total_trips", NOT_NULL),
    ColumnTest("vendor_comparison", "vendor_name", NOT_NULL),
    ColumnTest("vendor_comparison", "vendor_name", UNIQUE),
    ColumnTest("vendor_comparison", "total_trips", NOT_NULL),
    ColumnTest("weekly_trends", "pickup_date", NOT_NULL),
    ColumnTest("weekly_trends", "pickup_date", UNIQUE),
    ColumnTest("weekly_trends", "total_trips", NOT_NULL),
)


@dataclass(frozen=True)
class ColumnTestResults:
    """Failure count per test: null rows, or distinct duplicate or unaccepted values. ``None`` if it could not run."""

    failures: list[tuple[ColumnTest, int | None]]

    @property
    def failed(self) -> list[ColumnTest]:
        return [test for test, count in self.failures if count != 0]

    @property
    def passed(self) -> bool:
        return not self.failed

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per test with its failure count and whether it passed."""
        rows = [
            (test.model, test.column, test.kind, count, count == 0)
            for test, count in self.failures
        ]
        schema = "model_name string, column_name string, test_name string, failures bigint, passed boolean"
        return create_small_dataframe(
            spark, sorted(rows, key=lambda row: row[:3]), schema
        )

    def as_report(self, spark: SparkSession) -> DataFrame:
        """Return one row per test with a ``verdict``: ``pass``, ``fail``, or ``error`` if it could not run."""
        verdict = first_matching_label(
            {"pass": F.col("failures") == 0, "fail": F.col("failures") > 0}, "error"
        )
        return self.as_table(spark).withColumn("verdict", verdict).drop("passed")


def run_tests(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    tests: Sequence[ColumnTest] = VIEW_TESTS,
) -> ColumnTestResults:
    """Run all tests against the models in one query. Failures are logged and do not stop the other tests."""
    checks_df = create_small_dataframe(
        spark,
        [(check_id, *test) for check_id, test in enumerate(tests)],
        "check_id bigint, model_name string, column_name string, check_kind string, accepted_values array<string>",
    )
    failure_counts = {
        row.check_id: (
            row.failing_rows if row.check_kind == NOT_NULL else row.failing_values
        )
        for row in evaluate_checks(models, checks_df).collect()
    }
    results = ColumnTestResults(
        [(test, failure_counts[check_id]) for check_id, test in enumerate(tests)]
    )
    for test in results.failed:
        log.warning("%s failed on %s.%s", test.kind, test.model, test.column)
    log.info(
        "%d of %d column tests passed", len(tests) - len(results.failed), len(tests)
    )
    return results
