"""Seed scratch warehouses from archived raw rows, populating only the layers a job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripstrata.plans import bronze, silver
from tripstrata.plans.loading import write_and_commit_files
from tripstrata.plans.warehouse import Warehouse


def seed_bronze(raw_df: DataFrame) -> Warehouse:
    """Create a scratch warehouse and load the raw rows into bronze, one version per file in month order."""
    warehouse = Warehouse.scratch(raw_df.sparkSession)
    bronze.ingest_rows(warehouse, raw_df)
    return warehouse


def seed_bronze_and_silver(raw_df: DataFrame) -> Warehouse:
    """Create a scratch warehouse and load the raw rows through bronze into silver."""
    warehouse = seed_bronze(raw_df)
    silver.transform_files(warehouse)
    return warehouse


def seed_silver_only(raw_df: DataFrame) -> Warehouse:
    """Create a scratch warehouse and build silver directly from the raw rows, for jobs that do not read bronze."""
    warehouse = Warehouse.scratch(raw_df.sparkSession)
    write_and_commit_files(
        warehouse.silver, silver.silver_rows(bronze.with_provenance(raw_df))
    )
    return warehouse
