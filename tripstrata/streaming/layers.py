"""Streaming bronze ingestion and trip cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripstrata.operators.cleaning import DEFAULT_LIMITS, TripLimits, clean_trips
from tripstrata.operators.joins import as_lookup
from tripstrata.plans import bronze
from tripstrata.plans.loading import LOADED, LoadResult
from tripstrata.plans.warehouse import Warehouse
from tripstrata.reports.places import with_zone_attribute
from tripstrata.schemas import ROUTE_KEY
from tripstrata.sources.landing import LandingFolder
from tripstrata.streaming.sinks import run_available_now
from tripstrata.streaming.sources import read_landing_stream

ENRICHED_COLUMNS = (
    "vendor_name",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_duration_minutes",
    "passenger_count",
    "trip_distance",
    *ROUTE_KEY,
    "pickup_borough",
    "dropoff_borough",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "payment_type",
    "_source_file",
)


def load_bronze(
    landing: LandingFolder, warehouse: Warehouse, checkpoint: str
) -> list[LoadResult]:
    """Ingest new monthly files, one version each, and return a load result for every file in the landing directory.

    The stream only detects which months have new rows. Each is then loaded as in a scheduled run: in full, once
    complete, and using each part file's own schema. Bronze skips ingested file names, so retries are idempotent.
    """
    loaded_by_file = {}

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        source_files = [row.source_file for row in batch_df.distinct().collect()]
        results = bronze.ingest_files(warehouse, landing, source_files)
        loaded_by_file.update(
            (result.source_file, result)
            for result in results
            if result.outcome == LOADED
        )

    run_available_now(
        read_landing_stream(landing)
        .select("source_file")
        .writeStream.foreachBatch(ingest_batch),
        checkpoint,
    )
    # The stream does not detect completion markers or rejected files redelivered under the same name.
    return [
        loaded_by_file.get(result.source_file, result)
        for result in bronze.ingest_files(warehouse, landing)
    ]


def enrich_trips(
    raw_df: DataFrame, zones_df: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Clean and decode trips, and add their pickup and dropoff boroughs."""
    boroughs = as_lookup(zones_df.select("locationid", "borough"))
    return with_zone_attribute(
        clean_trips(raw_df, limits), boroughs, "borough", "borough"
    ).select(*ENRICHED_COLUMNS)


def append_trips(trips_df: DataFrame, path: str, checkpoint: str) -> None:
    """Append a stream to a Parquet table. Spark's file sink logs committed batches and skips them on retry."""
    run_available_now(
        trips_df.writeStream.format("parquet").option("path", path), checkpoint
    )
