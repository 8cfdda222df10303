"""Parquet tables with atomic commits and time travel.

Spark stages rows in a new directory that is not yet visible to readers. A small JSON commit record then lists
the directories that make up the next version::

    <table>/data/_write=<id>/[<partition column>=<value>/]part-*.parquet
    <table>/log/<version>.json

Data directories are immutable. A job that fails before writing its commit record leaves the table unchanged,
and a version stays readable for as long as its directories are retained.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripstrata.session import disable_write_sort
from tripstrata.sources.commit_log import (
    SEGMENTS_SCHEMA,
    CommitLog,
    Segment,
    VersionNotFoundError,
    Version,
)
from tripstrata.sources.literals import create_small_dataframe
from tripstrata.sources.storage import Folder

WRITE_ID = "_write"

# This row group size bounds the memory used by a task's open files and keeps files splittable across tasks.
ROW_GROUP_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class ExpiryResult:
    """The result of expiring versions. ``reclaimable`` lists obsolete directories from earlier runs, left in place."""

    oldest_readable: int
    deleted: list[str]
    reclaimable: list[str]


class VersionedTable:
    """A versioned table at ``path``, optionally partitioned by one string column.

    ``schema`` is the table's schema before its first commit. Commits use optimistic concurrency control: each
    specifies a base version and fails if it is no longer the latest, so a job never commits from a stale snapshot.
    ``on_change`` is called once a new version is visible to readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.data = Folder(spark, f"{path}/data")
        self.log = CommitLog(spark, f"{path}/log", schema)
        self.on_change: Callable[[], None] = lambda: None
        self._own_folders: set[str] = set()

    def current(self) -> Version:
        """Return the latest committed version."""
        return self.log[self.log.newest()]

    def version(self, version_no: int) -> Version:
        """Return a committed version; raise ``VersionNotFoundError`` if it has expired or does not exist."""
        readable = self.log.readable()
        if version_no not in readable:
            reason = (
                "has expired" if 1 <= version_no < readable.start else "does not exist"
            )
            raise VersionNotFoundError(f"version {version_no} of {self.path} {reason}")
        return self.log[version_no]

    def read(
        self, version_no: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current or an earlier version, optionally pruning the scan to ``partitions``."""
        version = self.current() if version_no is None else self.version(version_no)
        return self.scan(version, version.segments_of(partitions))

    def scan(
        self,
        version: Version,
        segments: Iterable[Segment] | None = None,
        write_id: bool = False,
    ) -> DataFrame:
        """Scan a version's segments, or the given ones. Columns missing from older files are read as null."""
        selected = version.segments if segments is None else segments
        return self._scan_folders(
            version,
            [self.folder_of(segment) for segment in selected if segment.rows],
            write_id,
        )

    def read_storage(self) -> DataFrame:
        """Read all rows in storage, across every version and including uncommitted writes."""
        return self._scan_folders(
            self.current(), self.data.names(f"{WRITE_ID}=*"), write_id=False
        )

    def history(self) -> DataFrame:
        """Return one row per version with its timestamp, operation and row counts, without reading data files.

        Row counts are relative to ``parent_no``: the previous version, or the one that a rollback restored.
        """
        return self.log.as_table()

    def folder_of(self, segment: Segment) -> str:
        """Return a segment's directory, relative to ``data``."""
        folder = f"{WRITE_ID}={segment.write}"
        return (
            f"{folder}/{self.partition_by}={segment.partition}"
            if self.partition_by
            else folder
        )

    def stage(self, df: DataFrame, partitions: Iterable[str] = ()) -> list[Segment]:
        """Write rows in one job without committing them, and return their segments in partition order.

        Each of ``partitions`` gets a segment even if it has no rows.
        """
        write_id = uuid.uuid4().hex
        observation = Observation()
        folder = f"{WRITE_ID}={write_id}"
        with (
            disable_write_sort(df.sparkSession) if self.partition_by else nullcontext()
        ):
            observed_df = df.observe(observation, F.expr("count(*) AS rows"))
            writer = observed_df.write.option("parquet.block.size", ROW_GROUP_BYTES)
            writer.parquet(self.data / folder, partitionBy=self.partition_by)
        counts = dict.fromkeys(partitions, 0) | self._count_partitions(
            folder, df.schema, observation.get["rows"]
        )
        segments = [
            Segment(write_id, partition, counts[partition], load=write_id)
            for partition in sorted(counts)
        ]
        self._own_folders.update(map(self.folder_of, segments))
        return segments

    def commit(
        self,
        base: Version,
        operation: str,
        add: Collection[Segment] = (),
        drop: Collection[Segment] = (),
        schema: StructType | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> Version:
        """Commit the version after ``base``. ``notes`` holds small metadata committed atomically with the data."""
        dropped = set(drop)
        segments = (
            *(segment for segment in base.segments if segment not in dropped),
            *add,
        )
        version = Version(
            base.number + 1,
            schema or base.schema,
            segments,
            {**base.notes, **(notes or {})},
        )
        return self._append(version, base, operation)

    @contextmanager
    def many_commits(self) -> Iterator[None]:
        """Call ``on_change`` once, at the end of the block, instead of after each commit within it."""
        on_change, self.on_change = self.on_change, lambda: None
        try:
            yield
        finally:
            self.on_change = on_change
            on_change()

    def overwrite(
        self,
        base: Version,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> Version:
        """Overwrite the whole table, or the given partitions, in a single commit."""
        return self.commit(
            base,
            "overwrite",
            self.stage(df),
            base.segments_of(partitions),
            df.schema,
            notes,
        )

    def rollback(self, version_no: int) -> Version:
        """Restore an earlier version (0 for an empty table) as a new commit. Later versions stay readable."""
        target = self.version(version_no) if version_no else self.log[0]
        latest = self.current()
        restored = replace(
            target, number=latest.number + 1, schema=target.schema or latest.schema
        )
        return self._append(restored, target, "rollback")

    def expire(self, keep: int) -> ExpiryResult:
        """Expire all but the latest ``keep`` versions and delete data referenced only by expired versions.

        Deletion is irreversible, so it is limited to directories written by this instance. Obsolete directories
        from earlier runs are reported for the storage owner to remove.
        """
        if keep < 1:
            raise ValueError("at least the current version must be kept")
        self.log.expire_before(self.log.newest() - keep + 1)
        retained = self.log.readable()
        obsolete = self._folders(range(1, retained.start)) - self._folders(retained)
        deleted = sorted(folder for folder in self._own_folders if folder in obsolete)
        for folder in deleted:
            self.data.delete(folder)
            self._own_folders.remove(folder)
        reclaimable = sorted(filter(self.data.exists, obsolete))
        return ExpiryResult(
            retained.start,
            [self.data / f for f in deleted],
            [self.data / f for f in reclaimable],
        )

    def reclaimable(self) -> DataFrame:
        """Return each remaining ``folder`` referenced only by expired versions, with its ``rows`` and ``bytes``."""
        if not self.data.exists(""):
            return create_small_dataframe(
                self.spark, [], "folder string, rows bigint, bytes bigint"
            )
        path_parts = [F.concat(F.lit(f"{WRITE_ID}="), "write")]
        if self.partition_by:
            path_parts.append(F.concat(F.lit(f"{self.partition_by}="), "partition"))
        segments_df = self.log.as_table(SEGMENTS_SCHEMA).select(
            "is_readable", F.inline("segments")
        )
        refs_df = segments_df.select(
            "is_readable", F.concat_ws("/", *path_parts).alias("folder"), "rows"
        )
        stale_df = (
            refs_df.filter("NOT is_readable")
            .join(refs_df.filter("is_readable"), "folder", "left_anti")
            .distinct()
        )
        files_df = self.spark.read.load(
            self.data.path, "binaryFile", recursiveFileLookup=True
        )
        parent_folder = F.array_join(
            F.slice(F.split("path", "/"), -len(path_parts) - 1, len(path_parts)), "/"
        )
        sizes_df = files_df.groupBy(parent_folder.alias("folder")).agg(
            F.sum("length").alias("bytes")
        )
        full_path = F.concat(F.lit(self.data / ""), "folder").alias("folder")
        return (
            stale_df.join(sizes_df, "folder")
            .select(full_path, "rows", "bytes")
            .orderBy("folder")
        )

    def uncommitted(self) -> list[str]:
        """Return the write directories that no version references, from both failed and in-progress jobs."""
        committed = {
            folder.partition("/")[0]
            for folder in self._folders(range(1, self.log.newest() + 1))
        }
        return [
            self.data / name
            for name in self.data.names(f"{WRITE_ID}=*")
            if name not in committed
        ]

    def _append(self, version: Version, parent: Version, operation: str) -> Version:
        self.log.append(version, parent, operation)
        self.on_change()
        return version

    def _scan_folders(
        self, version: Version, folders: list[str], write_id: bool
    ) -> DataFrame:
        if version.schema is None:
            raise VersionNotFoundError(f"{self.path} has never been written")
        schema = StructType([*version.schema, StructField(WRITE_ID, StringType())])
        if folders:
            reader = self.spark.read.schema(schema).option("basePath", self.data.path)
            df = reader.parquet(*(self.data / folder for folder in folders))
        else:
            df = create_small_dataframe(self.spark, [], schema)
        return df.to((schema if write_id else version.schema).toNullable())

    def _folders(self, version_nos: Iterable[int]) -> set[str]:
        return {
            self.folder_of(segment)
            for version_no in version_nos
            for segment in self.log[version_no].segments
        }

    def _count_partitions(
        self, folder: str, schema: StructType, total_rows: int
    ) -> dict[str | None, int]:
        if not self.partition_by:
            return {None: total_rows}
        values = [
            name.partition("=")[2]
            for name in self.data.names(f"{folder}/{self.partition_by}=*")
        ]
        if not all(re.fullmatch(r"[A-Za-z0-9][\w.-]*", value) for value in values):
            raise ValueError(
                f"{self.partition_by} must be plain text that can name a folder, got {values}"
            )
        if len(values) <= 1:
            return dict.fromkeys(values, total_rows)
        # Counting by the partition column reads only Parquet footers and collects one row per partition.
        staged_df = self.spark.read.schema(schema).parquet(self.data / folder)
        return dict(staged_df.groupBy(self.partition_by).count().collect())
