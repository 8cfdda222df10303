"""Commit log for versioned tables: one small JSON record per commit, listing the table's data directories."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstrata.functions.times import utc_now
from tripstrata.sources.literals import create_small_dataframe
from tripstrata.sources.storage import Folder

HISTORY_SCHEMA = (
    "version_no bigint, parent_no bigint, committed_at timestamp_ntz, operation string, "
    "rows_added bigint, rows_deleted bigint, total_rows bigint"
)
SEGMENTS_SCHEMA = "version_no bigint, segments array<struct<write: string, partition: string, rows: bigint>>"
EXPIRY_MARKER_PREFIX = "_expired-before-"


class VersionNotFoundError(LookupError):
    """The version never existed or has expired."""


class ConcurrentCommitError(RuntimeError):
    """Another job modified the table after this job read it. It is safe to retry."""


@dataclass(frozen=True)
class Segment:
    """The rows added to one partition by a single write. An empty segment records a load with no rows.

    ``load`` identifies the write that first ingested the rows, and ``revision`` is their source revision. Both
    propagate to derived segments so that downstream layers can detect stale data.
    ``parts`` is the month's number of source part files, and ``recovered`` flags trips from an adjacent month.
    """

    write: str
    partition: str | None
    rows: int
    load: str
    revision: int = 0
    compacted: bool = False
    parts: int | None = None
    recovered: bool = False

    def stemming_from(self, source: Segment) -> Segment:
        """Return a copy with the lineage (``load`` and ``revision``) of ``source``."""
        return replace(self, load=source.load, revision=source.revision)


@dataclass(frozen=True)
class Version:
    """A snapshot of a table after a commit. Version 0 is the initial empty table."""

    number: int
    schema: StructType | None
    segments: tuple[Segment, ...] = ()
    notes: Mapping[str, object] = field(default_factory=dict)

    @property
    def total_rows(self) -> int:
        return sum(segment.rows for segment in self.segments)

    @property
    def partitions(self) -> dict[str | None, Segment]:
        """The latest segment for each loaded partition."""
        return {segment.partition: segment for segment in self.segments}

    @property
    def revisions(self) -> dict[str, int]:
        """The source revision for each loaded partition."""
        return {segment.partition: segment.revision for segment in self.segments}

    def segments_of(self, partitions: Collection[str] | None) -> list[Segment]:
        """Return the segments in the given partitions, or all segments if ``partitions`` is None."""
        return [
            segment
            for segment in self.segments
            if partitions is None or segment.partition in partitions
        ]

    def rows_of(self, partition: str) -> int:
        return sum(segment.rows for segment in self.segments_of([partition]))


class CommitLog:
    """A directory of immutable commit records, numbered consecutively from 1."""

    def __init__(
        self, spark: SparkSession, path: str, initial_schema: StructType | None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._known = {0: Version(0, initial_schema)}
        self._newest: int | None = None

    def __getitem__(self, number: int) -> Version:
        if number not in self._known:
            record = json.loads(self.folder.read_text(_commit_file_name(number)))
            segments = tuple(Segment(**segment) for segment in record["segments"])
            self._known[number] = Version(
                number, StructType.fromJson(record["schema"]), segments, record["notes"]
            )
        return self._known[number]

    def newest(self) -> int:
        """Return the latest version number, or 0 if there are no commits. Only the first call lists the directory."""
        latest = (
            self.folder.count("[0-9]*.json") if self._newest is None else self._newest
        )
        while self.folder.exists(_commit_file_name(latest + 1)):
            latest += 1
        self._newest = latest
        return latest

    def readable(self) -> range:
        """Return the range of unexpired version numbers."""
        cutoffs = (
            int(name.removeprefix(EXPIRY_MARKER_PREFIX))
            for name in self.folder.names(f"{EXPIRY_MARKER_PREFIX}*")
        )
        return range(max(cutoffs, default=1), self.newest() + 1)

    def append(self, version: Version, parent: Version, operation: str) -> Version:
        """Commit a version, or raise :class:`ConcurrentCommitError` if its number already exists."""
        segments = set(version.segments)
        parent_segments = set(parent.segments)
        record = {
            "version_no": version.number,
            "parent_no": parent.number,
            "committed_at": utc_now().isoformat(),
            "operation": operation,
            "rows_added": sum(segment.rows for segment in segments - parent_segments),
            "rows_deleted": sum(segment.rows for segment in parent_segments - segments),
            "total_rows": version.total_rows,
            "schema": version.schema.jsonValue(),
            "segments": [asdict(segment) for segment in version.segments],
            "notes": version.notes,
        }
        try:
            self.folder.create_text(
                _commit_file_name(version.number), json.dumps(record)
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"another job wrote version {version.number} to {self.folder.path}"
            ) from exc
        return version

    def expire_before(self, number: int) -> None:
        """Mark versions before ``number`` as unreadable. Their commit records are retained to preserve history."""
        if number > self.readable().start:
            self.folder.create_text(f"{EXPIRY_MARKER_PREFIX}{number}", "")

    def as_table(self, schema: str = HISTORY_SCHEMA) -> DataFrame:
        """Return one row per commit with the fields in ``schema``, plus ``is_current`` and ``is_readable`` flags."""
        readable = self.readable()
        number = F.col("version_no")
        if readable:
            records = self.spark.read.schema(schema).json(self.folder.path)
        else:
            records = create_small_dataframe(self.spark, [], schema)
        return records.withColumns(
            {
                "is_current": number == readable.stop - 1,
                "is_readable": number >= readable.start,
            }
        )


def _commit_file_name(number: int) -> str:
    return f"{number:010d}.json"
