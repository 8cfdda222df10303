"""Idempotent loads into tables partitioned by monthly source file, with each file committed atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripstrata.sources.commit_log import Segment, Version
from tripstrata.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

LOADED = "loaded"
REPLACED = "replaced"
SKIPPED = "skipped"
MISSING = "missing"
WAITING, REFUSED = "waiting", "refused"


@dataclass(frozen=True)
class LoadResult:
    """Result of loading one file into a table. ``versions`` is the table's version count after the load.

    The outcome is ``WAITING`` until all parts of the file have arrived. If it is ``REFUSED``, ``problem`` holds the error.
    """

    source_file: str
    outcome: str
    versions: int
    rows_read: int = 0
    rows_added: int = 0
    problem: Exception | None = None


def commit_files(
    table: VersionedTable,
    base_version: Version,
    staged_segments: Iterable[Segment],
    schema: StructType,
    metadata: Mapping[str, object] | None = None,
    at_once: bool = False,
) -> list[LoadResult]:
    """Commit one version per staged file in month order, or one for all if ``at_once``. Existing files are replaced."""
    results = []
    with table.many_commits():
        for batch in (
            [list(staged_segments)]
            if at_once
            else ([segment] for segment in staged_segments)
        ):
            existing_partitions, replaced_segments = (
                base_version.partitions,
                base_version.segments_of([segment.partition for segment in batch]),
            )
            base_version = table.commit(
                base_version,
                "overwrite" if replaced_segments else "append",
                batch,
                replaced_segments,
                schema,
                metadata,
            )
            for name, row_count in (
                (segment.partition, segment.rows) for segment in batch
            ):
                results.append(
                    LoadResult(
                        name,
                        REPLACED if name in existing_partitions else LOADED,
                        base_version.number,
                        row_count,
                        row_count,
                    )
                )
                log.info(
                    "%s: version %d adds %d rows of %s",
                    table.path,
                    base_version.number,
                    row_count,
                    name,
                )
    return results


def write_and_commit_files(table: VersionedTable, df: DataFrame) -> list[LoadResult]:
    """Stage the rows of any number of complete source files in one job, then commit each file separately."""
    return commit_files(table, table.current(), table.stage(df), df.schema)


def find_out_of_sync_files(version: Version, other_version: Version) -> set[str]:
    """Return the files in ``version`` that are missing from ``other_version`` or come from a different load."""
    other_load_ids = {
        name: segment.load for name, segment in other_version.partitions.items()
    }
    return {
        name
        for name, segment in version.partitions.items()
        if other_load_ids.get(name) != segment.load
    }


def propagate_files(
    source: VersionedTable,
    target: VersionedTable,
    transform: Callable[[DataFrame], DataFrame],
    files: Iterable[str] | None = None,
    redo: bool = False,
    metadata: Mapping[str, object] | None = None,
) -> list[LoadResult]:
    """Transform files from the source table and load them into the target table.

    Reads only the files that are missing or stale in the target. With ``redo``, all requested files are reprocessed
    and replaced in one commit, so readers never see a mix of output from the old and new transforms.
    """
    source_version = source.current()
    target_version = target.current()
    source_partitions = source_version.partitions
    target_partitions = target_version.partitions
    out_of_sync_files = find_out_of_sync_files(source_version, target_version)
    requested_files = sorted(source_partitions if files is None else set(files))
    pending_files = [
        name
        for name in requested_files
        if name in (source_partitions if redo else out_of_sync_files)
    ]

    results = {}
    if pending_files:
        transformed_df = transform(
            source.scan(source_version, source_version.segments_of(pending_files))
        )
        staged_segments = [
            segment.stemming_from(source_partitions[segment.partition])
            for segment in target.stage(transformed_df, pending_files)
        ]
        for result in commit_files(
            target,
            target_version,
            staged_segments,
            transformed_df.schema,
            metadata,
            at_once=redo,
        ):
            results[result.source_file] = replace(
                result, rows_read=source_version.rows_of(result.source_file)
            )
    else:
        target.on_change()
    version_count = target_version.number + len(results)
    for name in requested_files:
        if name not in results and name not in target_partitions:
            log.warning(
                "%s is not in %s, so nothing is written for it to %s",
                name,
                source.path,
                target.path,
            )
            results[name] = LoadResult(name, MISSING, version_count)
    return [
        results.get(name, LoadResult(name, SKIPPED, version_count))
        for name in requested_files
    ]
