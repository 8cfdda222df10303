"""User-defined column tests, declared in a JSON file, for any warehouse table or view.

The file lists models, their columns, and each column's tests::

    {"silver": {"store_and_fwd_flag": ["not_null", {"accepted_values": ["Y", "N"]}]}}
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripstrata.plans import gold, views
from tripstrata.plans.view_tests import ColumnTest, ColumnTestResults, run_tests
from tripstrata.plans.warehouse import Warehouse
from tripstrata.sources.storage import Folder


class InvalidTestFileError(ValueError):
    """The test file is not a valid JSON mapping of models to columns to tests."""


def run_test_file(warehouse: Warehouse, path: str) -> ColumnTestResults:
    """Run the tests in a file. Tests with an unknown model, column or kind are reported without blocking the rest."""
    parent_dir, file_name = posixpath.split(str(path))
    folder = Folder(warehouse.spark, parent_dir or ".")
    if not folder.exists(file_name):
        raise FileNotFoundError(f"there is no test file {path}")
    return run_declared_tests(warehouse, parse_tests(folder.read_text(file_name)))


def run_declared_tests(
    warehouse: Warehouse, tests: Sequence[ColumnTest]
) -> ColumnTestResults:
    """Run tests against a warehouse, scanning each referenced model once."""
    return run_tests(warehouse.spark, _read_models(warehouse), tests)


def parse_tests(json_text: str) -> list[ColumnTest]:
    """Parse column tests from JSON, preserving declaration order."""
    try:
        return [
            ColumnTest(model, column, *_parse_kind_and_values(test))
            for model, columns in json.loads(json_text).items()
            for column, tests in columns.items()
            for test in (tests if isinstance(tests, list) else [tests])
        ]
    except (AttributeError, json.JSONDecodeError) as error:
        raise InvalidTestFileError(
            f"the test file is not a JSON object of models and their columns: {error}"
        ) from error


def _parse_kind_and_values(test: object) -> tuple[str, tuple[str, ...]]:
    if isinstance(test, dict) and len(test) == 1:
        ((kind, values),) = test.items()
        if isinstance(values, list):
            return kind, tuple(str(value) for value in values if value is not None)
    return test if isinstance(test, str) else json.dumps(test), ()


def _read_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    models = {
        name: getattr(warehouse, name).read()
        for name in ("bronze", "silver", "quarantine")
    }
    if all(warehouse.gold(summary.name).current().number for summary in gold.SUMMARIES):
        views.publish(warehouse)
        models |= gold.read_tables(warehouse) | views.read_views(warehouse)
    return models
