"""Warehouse tables and the settings shared across jobs."""

from __future__ import annotations

import re
from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tripstrata import schemas
from tripstrata.functions.quoting import name_sql, string_literal_sql
from tripstrata.operators.cleaning import TripLimits
from tripstrata.plans.trip_tables import TRIPS_VIEW, publish_table
from tripstrata.sources.scratch import new_scratch_path
from tripstrata.sources.storage import Folder
from tripstrata.sources.versioned import VersionedTable

# Inclusive pickup date range for the daily reports.
DEFAULT_REPORT_WINDOW = (date(2024, 1, 1), date(2024, 10, 31))

TRIP_LAYERS = ("bronze", "silver")


class Warehouse:
    """Bronze, silver and gold tables under one root directory, which holds all state.

    ``database`` is the session catalog database where gold tables and views are published; by default it is
    named after the root directory. With ``publish_trips``, every commit to bronze or silver is also published as
    ``<database>_<layer>.trips``. With ``merge_gold``, jobs update gold incrementally from the changed months
    instead of recomputing it from all of silver.

    ``report_window`` and ``merge_gold`` are persisted when provided, and the stored values apply when omitted.
    ``limits`` defaults to the limits last used to clean silver.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        limits: TripLimits | None = None,
        report_window: tuple[date, date] | None = None,
        merge_gold: bool | None = None,
        publish_trips: bool = True,
    ):
        self.spark = spark
        self.root = Folder(spark, root).path
        self.database = database or re.sub(
            "[^a-z0-9]+", "_", self.root.rpartition("/")[2].lower()
        )
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(f"{self.database!r} is not a valid database name")
        self._settings = VersionedTable(spark, f"{self.root}/settings", StructType())
        self._remember(
            report_window=report_window and list(map(str, report_window)),
            merge_gold=merge_gold,
        )
        self.bronze = VersionedTable(
            spark, f"{self.root}/bronze/trips", schemas.BRONZE_SCHEMA, "_source_file"
        )
        self.silver = VersionedTable(
            spark, f"{self.root}/silver/trips", schemas.SILVER_SCHEMA, "_source_file"
        )
        self.quarantine = VersionedTable(
            spark,
            f"{self.root}/quarantine/trips",
            schemas.QUARANTINE_SCHEMA,
            "source_file",
        )
        self._gold: dict[str, VersionedTable] = {}
        self.limits = limits or TripLimits(
            **self.silver.current().notes.get("limits", {})
        )
        for layer in TRIP_LAYERS if publish_trips else ():
            getattr(self, layer).on_change = partial(self.publish_layer, layer)

    @classmethod
    def scratch(cls, spark: SparkSession, publish_trips: bool = False) -> Warehouse:
        """Create an empty warehouse in the session's shared checkpoint directory."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), publish_trips=publish_trips
        )

    @property
    def report_window(self) -> tuple[date, date]:
        """The inclusive pickup date range for the daily reports."""
        stored_window = self._settings.current().notes.get("report_window")
        return (
            tuple(map(date.fromisoformat, stored_window))
            if stored_window
            else DEFAULT_REPORT_WINDOW
        )

    @property
    def merge_gold(self) -> bool:
        return self._settings.current().notes.get("merge_gold", False)

    def gold(self, name: str) -> VersionedTable:
        """Return the unpartitioned gold summary table with the given name."""
        if name not in self._gold:
            self._gold[name] = VersionedTable(self.spark, f"{self.root}/gold/{name}")
        return self._gold[name]

    def qualified(self, name: str) -> str:
        """Return the qualified name of a published table or view."""
        return f"{name_sql(self.database)}.{name_sql(name)}"

    def trips_name(self, layer: str) -> str:
        """Return the qualified name of the bronze or silver trips view."""
        return f"{name_sql(f'{self.database}_{layer}')}.{TRIPS_VIEW}"

    def publish_layer(self, layer: str) -> None:
        """Publish the layer's current version under :meth:`trips_name`."""
        publish_table(getattr(self, layer), f"{self.database}_{layer}")

    def create_database(self) -> None:
        """Create the database for published tables and views if it does not exist."""
        location = string_literal_sql(f"{self.root}/catalog")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name_sql(self.database)} LOCATION {location}"
        )

    def is_published(self, name: str) -> bool:
        """Return whether the named table or view exists in this warehouse's database."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def register_gold(self, name: str) -> None:
        """Register a gold table's current version in the catalog as an external Parquet table."""
        if self.is_published(name):
            self.repoint_gold(name)
        else:
            schema_ddl = self.gold(name).read().schema.toDDL()
            location = self._gold_location(name)
            self.spark.sql(
                f"CREATE TABLE {self.qualified(name)} ({schema_ddl}) USING parquet LOCATION {location}"
            )

    def repoint_gold(self, name: str) -> None:
        """Point a gold table's catalog entry, if any, at the current version. Dependent views pick up the change."""
        if self.is_published(name):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} SET LOCATION {self._gold_location(name)}"
            )

    def _remember(self, **settings: object) -> None:
        if overrides := {
            name: value for name, value in settings.items() if value is not None
        }:
            snapshot = self._settings.current()
            if any(
                snapshot.notes.get(name) != value for name, value in overrides.items()
            ):
                self._settings.commit(snapshot, "overwrite", notes=overrides)

    def _gold_location(self, name: str) -> str:
        table = self.gold(name)
        (folder,) = [
            table.folder_of(segment) for segment in table.current().segments
        ] or ["empty"]
        return string_literal_sql(table.data / folder)
