"""Sources for the publisher's monthly trip files: a landing folder or a combined archive table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.months import (
    FILE_GLOB,
    PARTIAL_FILE_SUFFIX,
    scanned_file_name,
)
from tripstrata.session import run_in_parallel
from tripstrata.sources.storage import Folder

# Marks a directory of part files as complete. Spark and Hadoop write it when a job commits.
COMPLETION_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class FileBatch:
    """A batch of complete monthly files, with each file's part count (if known) and one scan per schema."""

    parts: Mapping[str, int | None]
    scans: Sequence[DataFrame]


class MonthlyFileSource(Protocol):
    """Interface used by the ingestion jobs to list and read monthly files."""

    def files(self) -> list[str]:
        """Return the names of the complete files, in month order."""

    def unfinished(self) -> list[str]:
        """Return the names of the files whose parts are still arriving."""

    def count_parts(self, name: str) -> int:
        """Return a file's current part count."""

    def deliveries(self, files: Sequence[str]) -> Iterator[FileBatch]:
        """Yield the given files in as few batches as possible."""


def with_source_file(df: DataFrame) -> DataFrame:
    """Prepend a ``source_file`` column to a scan of monthly files."""
    return df.select(scanned_file_name().alias("source_file"), "*")


class LandingFolder:
    """A landing folder of monthly files.

    A month too large for one file arrives as a directory of Parquet part files with the same name. It is
    considered complete only once it contains the ``COMPLETION_MARKER``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def files(self) -> list[str]:
        """Return the complete monthly files in month order, ignoring partial downloads and unrelated files."""
        return [name for name in self.folder.names(FILE_GLOB) if self._is_whole(name)]

    def unfinished(self) -> list[str]:
        """Return the part file directories that have no completion marker."""
        return [
            name for name in self.folder.names(FILE_GLOB) if not self._is_whole(name)
        ]

    def count_parts(self, name: str) -> int:
        return len(self._parts(name))

    def deliveries(self, files: Sequence[str]) -> Iterator[FileBatch]:
        """Batch consecutive files with matching schemas into shared scans, reading each part with its footer schema."""
        parts = [(name, part) for name in files for part in self._parts(name)]
        footers = run_in_parallel(
            self.spark, self.folder.parquet_columns, [part for _, part in parts]
        )
        paths_by_schema = {name: defaultdict(list) for name in files}
        for (name, part), columns in zip(parts, footers, strict=True):
            paths_by_schema[name][columns].append(self.folder / part)
        for schemas, group in groupby(
            files, key=lambda name: sorted(paths_by_schema[name])
        ):
            part_counts = {
                name: sum(map(len, paths_by_schema[name].values())) for name in group
            }
            path_groups = [
                [
                    path
                    for name in part_counts
                    for path in paths_by_schema[name][columns]
                ]
                for columns in schemas
            ]
            yield FileBatch(
                part_counts,
                [
                    with_source_file(self.spark.read.parquet(*paths))
                    for paths in path_groups
                ],
            )

    def _is_whole(self, name: str) -> bool:
        return not self.folder.is_folder(name) or self.folder.exists(
            f"{name}/{COMPLETION_MARKER}"
        )

    def _parts(self, name: str) -> list[str]:
        return [
            part
            for part in self.folder.visible_files(name)
            if not part.endswith(PARTIAL_FILE_SUFFIX)
        ]


class TripArchive:
    """Monthly files combined into one table of raw trips, each row tagged with its ``source_file``."""

    def __init__(self, raw_trips: DataFrame):
        self.delivered = raw_trips

    def files(self) -> list[str]:
        """Return the source file names in month order. There is at most one per calendar month."""
        return sorted(self._names)

    def unfinished(self) -> list[str]:
        return []

    def count_parts(self, name: str) -> int:
        return 1

    def deliveries(self, files: Sequence[str]) -> Iterator[FileBatch]:
        """Yield the given files as a single scan. Predicate pushdown skips the other files' row groups."""
        if files:
            yield FileBatch(
                dict.fromkeys(files),
                [self.delivered.filter(F.col("source_file").isin(*files))],
            )

    @cached_property
    def _names(self) -> set[str]:
        return {
            row.source_file
            for row in self.delivered.select("source_file").distinct().collect()
        }


def split_by_revision(
    raw_trips: DataFrame,
) -> Iterator[tuple[int, dict[str, int], DataFrame]]:
    """Yield ``(revision, row count per file, rows)`` for each ``revision``, in ascending order."""
    # Collects only one row per revision and source file.
    file_counts = sorted(raw_trips.groupBy("revision", "source_file").count().collect())
    for revision, group in groupby(file_counts, key=lambda row: row.revision):
        revision_trips = raw_trips.filter(F.col("revision") == revision).drop(
            "revision"
        )
        yield revision, {name: count for _, name, count in group}, revision_trips
