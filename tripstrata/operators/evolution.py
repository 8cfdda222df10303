"""Schema evolution: conform incoming data to the target table's schema."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from tripstrata.functions.quoting import name_sql
from tripstrata.schemas import TRIP_COLUMNS

# Widening casts (target type -> source types) that preserve every value and need no validation scan.
LOSSLESS_CASTS = {
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


class SchemaMismatch(ValueError):
    """Incoming data contains values that the table's column types cannot represent."""


class MissingColumns(SchemaMismatch):
    """At least one part of an incoming batch is missing required trip ``columns``."""

    def __init__(self, files: Collection[str], columns: Collection[str]):
        self.columns = sorted(columns)
        super().__init__(
            f"{', '.join(files) or 'the delivery'} lacks {', '.join(self.columns)}"
        )


def conform_parts(
    files: Collection[str], part_dfs: Sequence[DataFrame], target_schema: StructType
) -> DataFrame:
    """Apply :func:`conform` to file parts whose schemas may differ, and union the results.

    Raises :class:`MissingColumns` unless every part has every trip column. A new column in any part is kept.
    """
    column_sets = [
        {name.lower() for name in part_df.columns} for part_df in part_dfs
    ] or [set()]
    if missing := set(TRIP_COLUMNS) - set.intersection(*column_sets):
        raise MissingColumns(files, missing)
    df = conform(part_dfs[0], target_schema)
    for part_df in part_dfs[1:]:
        df = df.unionByName(
            conform(part_df, df.drop("source_file").schema), allowMissingColumns=True
        )
    return df


def conform(raw_df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select ``source_file``, the target columns cast to their target types, then any new columns.

    Columns are matched by name, case-insensitively, because the publisher's casing varies between months.
    Missing target columns are filled with null. Raises :class:`SchemaMismatch` if a cast would change a value.
    """
    names = [name.lower() for name in raw_df.columns]
    if len(set(names)) < len(names):
        raise SchemaMismatch(f"column names differ only in case: {raw_df.columns}")
    df = raw_df.toDF(*names)
    source_types = {field.name: field.dataType for field in df.schema}
    _check_lossless_casts(df, source_types, target_schema)

    target_columns = [
        (_quoted_column(field.name) if field.name in source_types else F.lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in target_schema
    ]
    new_columns = [
        _quoted_column(name)
        for name in names
        if name != "source_file" and name not in target_schema.names
    ]
    return df.select("source_file", *target_columns, *new_columns)


def _quoted_column(name: str) -> Column:
    return F.col(name_sql(name))


def _check_lossless_casts(
    df: DataFrame, source_types: dict[str, DataType], target_schema: StructType
) -> None:
    """Raise :class:`SchemaMismatch` if a cast would change a value. Scans only columns with potentially lossy casts."""
    error_exprs = []
    for field in target_schema:
        source_type = source_types.get(field.name, field.dataType)
        target_type = field.dataType
        if (
            source_type == target_type
            or source_type.simpleString()
            in LOSSLESS_CASTS.get(target_type.simpleString(), ())
        ):
            continue
        value = _quoted_column(field.name)
        if isinstance(source_type, NumericType) and isinstance(
            target_type, NumericType
        ):
            is_lossy = (
                ~value.try_cast(target_type).try_cast(source_type).eqNullSafe(value)
            )
        else:
            is_lossy = value.isNotNull()
        error_exprs.append(
            F.when(
                is_lossy,
                f"{field.name} ({source_type.simpleString()}) does not fit {target_type.simpleString()}",
            )
        )
    if error_exprs:
        first_error = (
            df.select("source_file", F.coalesce(*error_exprs).alias("problem"))
            .dropna(subset="problem")
            .first()
        )
        if first_error:
            raise SchemaMismatch(f"{first_error.source_file}: {first_error.problem}")
