"""Helpers for building small trip datasets in tests. All values are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from tripstrata import schemas
from tripstrata.functions.months import file_of_month
from tripstrata.operators.cleaning import clean_trips

NAN, INF = float("nan"), float("inf")
JANUARY, FEBRUARY, MARCH = map(file_of_month, ("2024-01", "2024-02", "2024-03"))
TYPES = {"int": IntegerType()} | {
    field.dataType.simpleString(): field.dataType for field in schemas.TRIP_SCHEMA
}


def make_trip(
    start_time: str | datetime | None = "2024-01-15 08:00",
    seconds: float | None = 900,
    month=None,
    **overrides,
) -> dict:
    """Build a valid raw trip record that starts at ``start_time`` and lasts ``seconds``.

    ``source_file`` is derived from ``month``, which defaults to the pickup month.
    """
    pickup = (
        datetime.fromisoformat(start_time)
        if isinstance(start_time, str)
        else start_time
    )
    return {
        "source_file": file_of_month(month or f"{pickup:%Y-%m}"),
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": (
            None if None in (pickup, seconds) else pickup + timedelta(seconds=seconds)
        ),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        **dict.fromkeys(schemas.CHARGE_COLUMNS, 0.0),
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        **overrides,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.RAW_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_silver_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return clean_trips(make_df(spark, rows))


def write_landing_files(
    landing_dir: Path, rows: list[dict], schema: StructType = schemas.TRIP_SCHEMA
) -> None:
    """Write the rows as one Parquet file per ``source_file``."""
    for file_name in {row["source_file"] for row in rows}:
        pq.write_table(
            make_arrow_table(
                (row for row in rows if row["source_file"] == file_name), schema
            ),
            landing_dir / file_name,
        )


def make_three_month_trips() -> list[dict]:
    """Return two valid trips and one invalid in January, one valid in February, and three duplicates in March."""
    return [
        make_trip(),
        make_trip("2024-01-16 18:00", payment_type=2, vendorid=2, total_amount=20.5),
        make_trip(fare_amount=-10.0, total_amount=-12.0),
        make_trip("2024-02-29 23:59"),
        *[make_trip("2024-03-10 02:30")] * 3,
    ]


def with_column_types(schema: StructType, **types: str) -> StructType:
    """Return the schema with the given column types overridden, appending any new columns."""
    column_types = {
        field.name: field.dataType.simpleString() for field in schema
    } | types
    return StructType(
        [
            StructField(name, TYPES[type_name])
            for name, type_name in column_types.items()
        ]
    )
