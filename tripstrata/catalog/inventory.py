"""Build catalog metadata tables for warehouses managed by this library, so the catalog reports can run on them.

Spark reads the commit logs and Parquet footers of any number of warehouses at once. No trip data is scanned.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.times import epoch_millis
from tripstrata.schemas import INPUT_SCHEMAS
from tripstrata.sources.commit_log import HISTORY_SCHEMA
from tripstrata.sources.literals import create_small_dataframe
from tripstrata.sources.storage import Folder
from tripstrata.sources.versioned import WRITE_ID

# Matches a file under <warehouse>/<layer>/<name>: a commit record, or a data file for one write and partition.
TABLE_FILE_PATTERN = rf"\A((.*)/([^/]+)/([^/]+))/(?:log|data/{WRITE_ID}=([^/]+)(?:/[^/=]+=([^/]+))?)/[^/]+\z"
PATH_PARTS = ("table", "warehouse", "layer", "name", "write", "partition")


class Inventory:
    """Lists the tables, snapshots and data files under the given warehouse roots. IDs are derived from path hashes."""

    def __init__(self, spark: SparkSession, roots: Sequence[str]):
        self.spark = spark
        self.roots = roots

    def tables(self) -> DataFrame:
        """Return every table that has at least one commit as ``catalog_tables``."""
        return self._commits.groupBy(
            "table_id", "warehouse_id", "layer", "table_name"
        ).agg(
            F.max_by(_snapshot_id("version_no"), "version_no").alias(
                "current_snapshot_id"
            )
        )

    def snapshots(self) -> DataFrame:
        """Return every commit as ``table_snapshots``. The parent of a rollback is the version it restored."""
        counts = {
            "added_records": "rows_added",
            "deleted_records": "rows_deleted",
            "total_records": "total_rows",
        }
        summary_fields = [
            F.col(column).cast("string").alias(name) for name, column in counts.items()
        ]
        return self._commits.select(
            _snapshot_id("version_no").alias("snapshot_id"),
            "table_id",
            F.when(F.col("parent_no") > 0, _snapshot_id("parent_no")).alias(
                "parent_snapshot_id"
            ),
            F.col("version_no").alias("sequence_number"),
            epoch_millis("committed_at").alias("timestamp_ms"),
            F.struct("operation", *summary_fields).alias("summary"),
        )

    def entries(self) -> DataFrame:
        """Return the stored data files added or deleted by each commit as ``manifest_entries``."""
        parents = self._commits.selectExpr(
            "table_id", "version_no AS parent_no", "segments AS inherited"
        )
        segments = F.col("segments")
        inherited = F.coalesce("inherited", F.array())
        changes = F.create_map(
            F.lit("added"),
            F.array_except(segments, inherited),
            F.lit("deleted"),
            F.array_except(inherited, segments),
        )
        return (
            self._commits.join(parents, ["table_id", "parent_no"], "left")
            .select(
                "table_id",
                "version_no",
                F.explode(changes).alias("entry_status", "segments"),
            )
            .select("table_id", "version_no", "entry_status", F.inline("segments"))
            .withColumns(
                {
                    "snapshot_id": _snapshot_id("version_no"),
                    "source_file": F.col("partition"),
                }
            )
            .fillna("", ["partition"])
            .join(self._data_files(), ["table_id", "write", "partition"])
            .select(*INPUT_SCHEMAS["manifest_entries"].names)
        )

    def _of_every_table(self, folder: str) -> list[str]:
        return [
            path
            for root in self.roots
            for path in Folder(self.spark, root).paths(f"*/*/{folder}")
        ]

    @cached_property
    def _commits(self) -> DataFrame:
        schema = f"{HISTORY_SCHEMA}, segments array<struct<write: string, partition: string>>"
        return self.spark.read.json(self._of_every_table("log"), schema).withColumns(
            {
                "table_id": F.xxhash64(_path_part("table")),
                "warehouse_id": F.xxhash64(_path_part("warehouse")),
                "layer": _path_part("layer"),
                "table_name": _path_part("name"),
            }
        )

    def _data_files(self) -> DataFrame:
        # No data columns are selected, so row counts come from the Parquet footers regardless of the table's schema.
        reader = self.spark.read.schema("unread int").option(
            "recursiveFileLookup", True
        )
        return (
            reader.parquet(*self._of_every_table("data"))
            .groupBy(
                F.struct("_metadata.file_path", "_metadata.file_size").alias(
                    "_metadata"
                )
            )
            .count()
            .select(
                F.xxhash64(_path_part("table")).alias("table_id"),
                _path_part("write").alias("write"),
                _path_part("partition").alias("partition"),
                "_metadata.file_path",
                F.col("count").alias("record_count"),
                F.col("_metadata.file_size").alias("file_size_bytes"),
            )
        )


def list_landing(spark: SparkSession, path: str, warehouse_id: int) -> DataFrame:
    """List the contents of a warehouse's landing folder as ``landing_files``."""
    folder = Folder(spark, path)
    listing = [
        (warehouse_id, name, folder.size(name), folder.modified_at(name))
        for name in folder.names("*")
    ]
    return create_small_dataframe(spark, listing, INPUT_SCHEMAS["landing_files"])


def _path_part(part: str) -> Column:
    return F.regexp_extract(
        "_metadata.file_path", TABLE_FILE_PATTERN, PATH_PARTS.index(part) + 1
    )


def _snapshot_id(version_column: str) -> Column:
    return F.xxhash64("table_id", version_column)
