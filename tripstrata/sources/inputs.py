"""Readers for a directory of input tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstrata import schemas
from tripstrata.operators.cleaning import clean_trips
from tripstrata.sources.landing import TripArchive


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    reader = (
        spark.read.schema(schemas.INPUT_SCHEMAS[name])
        if name in schemas.INPUT_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips from all monthly files, each row tagged with its ``source_file``."""
    return read_table(spark, data_dir, "raw_trips")


def read_archive(spark: SparkSession, data_dir: str) -> TripArchive:
    """Read the raw trips as a monthly file source for the ingestion jobs."""
    return TripArchive(read_raw_trips(spark, data_dir))


def read_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw trips, returning the valid rows in the silver layout."""
    return clean_trips(read_raw_trips(spark, data_dir))
