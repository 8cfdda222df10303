"""Streaming file sources for raw trip data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tripstrata.functions.months import FILE_GLOB
from tripstrata.schemas import RAW_SCHEMA, TRIP_SCHEMA
from tripstrata.sources.landing import LandingFolder, with_source_file


def read_landing_stream(landing: LandingFolder) -> DataFrame:
    """Stream files and part files from a landing directory, ignoring incomplete ``.part`` downloads."""
    return with_source_file(
        _build_stream_reader(landing.spark, TRIP_SCHEMA).parquet(
            landing.folder / FILE_GLOB
        )
    )


def read_feed_stream(
    spark: SparkSession, path: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``path``. Rows include ``source_file`` and may arrive in any order."""
    reader = _build_stream_reader(spark, RAW_SCHEMA).option("recursiveFileLookup", True)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)


def _build_stream_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    # By default Spark ignores files over a week older than the latest file, which would skip a late-arriving month.
    return spark.readStream.schema(schema).options(
        pathGlobFilter="*.parquet", maxFileAge="36500d"
    )
