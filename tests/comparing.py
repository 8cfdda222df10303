"""Helpers for comparing a DataFrame against DuckDB results computed from the same input tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{table}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _order(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return (math.isnan(one) and math.isnan(other)) or math.isclose(
            one, other, rel_tol=1e-10, abs_tol=1e-10
        )
    return one == other


def assert_same_rows(
    actual: Iterable[Sequence] | DataFrame, expected: Iterable[Sequence] | DataFrame
) -> None:
    """Assert that the rows are equal as multisets: order is ignored, duplicates count, and NaN equals NaN."""
    actual, expected = (
        sorted(to_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_order)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, column types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(to_tuples(actual), to_tuples(expected))
