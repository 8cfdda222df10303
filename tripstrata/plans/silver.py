"""Silver layer: validated trips, plus a quarantine table for rows that fail validation.

Both tables are written in one stage without a shuffle, reading only the bronze months they have not yet loaded.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.months import file_of_month
from tripstrata.functions.times import utc_now, timestamp_ntz_literal
from tripstrata.operators.cleaning import (
    DEFAULT_LIMITS,
    TripLimits,
    is_clean,
    rejected_rows,
    select_silver_columns,
)
from tripstrata.plans.bronze import to_raw_layout
from tripstrata.plans.loading import LoadResult, propagate_files, find_out_of_sync_files
from tripstrata.plans.spills import retire_recovered
from tripstrata.plans.warehouse import Warehouse
from tripstrata.schemas import RAW_SCHEMA


def as_silver(
    ingested_df: DataFrame, transformed_at: datetime | None = None
) -> DataFrame:
    """Convert rows to the silver schema. ``_transformed_at`` never precedes ``_ingested_at``, even with clock skew."""
    transformed_at_col = F.greatest(
        "_ingested_at", timestamp_ntz_literal(transformed_at or utc_now())
    )
    return select_silver_columns(ingested_df, "_ingested_at").withColumn(
        "_transformed_at", transformed_at_col
    )


def silver_rows(
    bronze_rows: DataFrame,
    limits: TripLimits = DEFAULT_LIMITS,
    transformed_at: datetime | None = None,
) -> DataFrame:
    """Filter bronze rows to valid trips and convert them to the silver schema."""
    return as_silver(
        to_raw_layout(bronze_rows).filter(is_clean(limits)), transformed_at
    )


def quarantine_rows(
    bronze_rows: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the bronze rows that :func:`silver_rows` drops, each with all its rejection reasons."""
    return rejected_rows(to_raw_layout(bronze_rows).select(*RAW_SCHEMA.names), limits)


def transform_month(warehouse: Warehouse, month: str) -> LoadResult:
    """Append one month (``YYYY-MM``) to silver. Log a warning and write nothing if it is missing from bronze."""
    (result,) = transform_files(warehouse, [file_of_month(month)])
    return result


def transform_files(
    warehouse: Warehouse, files: Collection[str] | None = None, redo: bool = False
) -> list[LoadResult]:
    """Load the given bronze files (default: all) into silver, and return input and output row counts per file."""
    pending_files = find_out_of_sync_files(
        warehouse.bronze.current(), warehouse.silver.current()
    )
    retire_recovered(
        warehouse, pending_files if files is None else pending_files.intersection(files)
    )
    transform = partial(silver_rows, limits=warehouse.limits)
    metadata = {"limits": asdict(warehouse.limits)}
    return propagate_files(
        warehouse.bronze, warehouse.silver, transform, files, redo, metadata
    )


def quarantine_files(
    warehouse: Warehouse, files: Iterable[str] | None = None, redo: bool = False
) -> list[LoadResult]:
    """Idempotently write rejected rows from the given bronze files (default: all) to the quarantine table."""
    transform = partial(quarantine_rows, limits=warehouse.limits)
    return propagate_files(
        warehouse.bronze, warehouse.quarantine, transform, files, redo
    )


def clean_files(
    warehouse: Warehouse, files: Collection[str], redo: bool = False
) -> list[LoadResult]:
    """Load files into silver, update the quarantine table if it exists, and return the silver load results."""
    results = transform_files(warehouse, files, redo)
    if warehouse.quarantine.current().number:
        quarantine_files(warehouse, files, redo)
    return results
