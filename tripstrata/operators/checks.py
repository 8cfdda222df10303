"""Declarative column checks: ``not_null``, ``unique`` and ``accepted_values``.

Each model is scanned once regardless of the number of checks, reading only the checked columns. Value counts
are partially aggregated before the shuffle, then joined to a DataFrame of check definitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType, TimestampNTZType

from tripstrata.functions.amounts import is_finite
from tripstrata.functions.quoting import name_sql
from tripstrata.operators.joins import union_by_name
from tripstrata.sources.literals import create_small_dataframe

NOT_NULL, UNIQUE, ACCEPTED_VALUES = KINDS = ("not_null", "unique", "accepted_values")

# All columns share one aggregation, so each value goes into a typed slot column that preserves its precision.
SLOT_TYPES = {
    "whole": "bigint",
    "real": "double",
    "moment": "timestamp_ntz",
    "text": "string",
}


class _CheckedColumn(NamedTuple):
    column_no: int
    model_name: str
    column_name: str
    slot: str


def evaluate_checks(models: Mapping[str, DataFrame], checks_df: DataFrame) -> DataFrame:
    """Return the checks with their counts of ``failing_rows`` and distinct ``failing_values``.

    ``checks_df`` has a unique ``check_id``, ``model_name``, ``column_name``, ``check_kind`` and the string array
    ``accepted_values``. Nulls fail only ``not_null``. A numeric column matches accepted values that are plain
    decimals of equal value. Both counts are null for a check that cannot run: an unknown model, column or
    kind, or ``accepted_values`` on a timestamp column.
    """
    fields = [(model, field) for model, df in models.items() for field in df.schema]
    columns = [
        _CheckedColumn(i, model, field.name, _slot_for_type(field.dataType))
        for i, (model, field) in enumerate(fields)
    ]
    columns_df = create_small_dataframe(
        checks_df.sparkSession,
        columns,
        "column_no int, model_name string, column_name string, slot string",
    )
    kind = F.col("check_kind")
    runnable_df = checks_df.join(columns_df, ["model_name", "column_name"]).filter(
        kind.isin(*KINDS) & ~((kind == ACCEPTED_VALUES) & (F.col("slot") == "moment"))
    )

    # Collects at most one row per model column, regardless of the number of checks.
    checked_columns = (
        runnable_df.groupBy("column_no").agg(F.bool_or(kind != NOT_NULL)).collect()
    )
    failures_df = runnable_df.selectExpr("check_id", "0L AS copies")
    if checked_columns:
        counts_df = _value_counts(
            models,
            {columns[i]: needs_values for i, needs_values in sorted(checked_columns)},
        )
        joined_df = counts_df.join(
            runnable_df.withColumns(_parse_accepted_values()), "column_no"
        )
        failures_df = failures_df.union(
            joined_df.filter(_failure_condition()).select("check_id", "copies")
        )
    totals_df = failures_df.groupBy("check_id").agg(
        F.sum("copies").alias("failing_rows"),
        F.count_if(F.col("copies") > 0).alias("failing_values"),
    )
    return checks_df.join(totals_df, "check_id", "left")


def _slot_for_type(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "whole" if isinstance(data_type, IntegralType) else "real"
    return "moment" if isinstance(data_type, TimestampNTZType) else "text"


def _value_counts(
    models: Mapping[str, DataFrame], needs_values: Mapping[_CheckedColumn, bool]
) -> DataFrame:
    """Count each column's nulls and, where ``needs_values`` is true, each non-null value, as ``copies``."""
    by_model = groupby(needs_values, key=lambda column: column.model_name)
    unpivoted_df = union_by_name(
        _unpivot_values(models[model], {col: needs_values[col] for col in cols})
        for model, cols in by_model
    )
    counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        F.count("*").alias("copies")
    )
    return counts_df.withColumn(
        "is_null", F.expr(" AND ".join(f"{slot} IS NULL" for slot in SLOT_TYPES))
    )


def _unpivot_values(
    df: DataFrame, needs_values: Mapping[_CheckedColumn, bool]
) -> DataFrame:
    """Unpivot to one row per value to count, with its ``column_no`` and the value in its typed slot."""
    quoted_names = {column: name_sql(column.column_name) for column in needs_values}
    index_exprs = (
        f"if({needs_values[col]} OR {name} IS NULL, {col.column_no}, NULL)"
        for col, name in quoted_names.items()
    )

    def value_sql(slot: str) -> str:
        cases = " ".join(
            f"WHEN {col.column_no} THEN {name}"
            for col, name in quoted_names.items()
            if col.slot == slot
        )
        return f"CASE _column_no {cases} END" if cases else "NULL"

    value_exprs = (
        f"CAST({value_sql(slot)} AS {data_type}) AS {slot}"
        for slot, data_type in SLOT_TYPES.items()
    )
    exploded_df = df.withColumn(
        "_column_no", F.expr(f"explode(array({', '.join(index_exprs)}))")
    )
    return exploded_df.filter("_column_no IS NOT NULL").selectExpr(
        "_column_no AS column_no", *value_exprs
    )


def _parse_accepted_values() -> dict[str, Column]:
    """Parse ``accepted_values`` into bigint and double arrays. Unparseable entries become null."""

    def parse_bigint(entry: Column) -> Column:
        return F.regexp_extract(entry, r"\A(-?[0-9]+)(\.0+)?\z", 1).try_cast("bigint")

    def parse_double(entry: Column) -> Column:
        number = entry.try_cast("double")
        return F.when(
            entry.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z") & is_finite(number), number
        )

    accepted = F.col("accepted_values")
    return {
        "accepted_wholes": F.transform(accepted, parse_bigint),
        "accepted_reals": F.transform(accepted, parse_double),
    }


def _failure_condition() -> Column:
    return F.expr(f"""
        CASE
            WHEN check_kind = '{NOT_NULL}' THEN is_null
            WHEN is_null THEN false
            WHEN check_kind = '{UNIQUE}' THEN copies > 1
            WHEN slot = 'whole' THEN array_contains(accepted_wholes, whole) IS NOT TRUE
            WHEN slot = 'real' THEN array_contains(accepted_reals, real) IS NOT TRUE
            ELSE array_contains(accepted_values, text) IS NOT TRUE
        END
        """)
