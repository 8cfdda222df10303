"""Small-file compaction for versioned tables."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tripstrata.operators.bags import fingerprint
from tripstrata.plans.reconciliation import aggregate_per_file, join_file_metrics
from tripstrata.session import run_in_parallel, disable_write_sort
from tripstrata.sources.commit_log import Segment, Version
from tripstrata.sources.literals import create_small_dataframe
from tripstrata.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


class RowMismatchError(RuntimeError):
    """Raised when the rewritten files do not contain the same rows as the originals. Nothing is committed."""


@dataclass(frozen=True)
class RewritePlan:
    """Segments of one partition to rewrite into ``files`` data files."""

    segments: list[Segment]
    files: int


def count_files(table: VersionedTable, segments: Iterable[Segment]) -> int:
    """Count the data files in the given segments."""
    return sum(
        table.data.count(f"{table.folder_of(segment)}/*.parquet")
        for segment in segments
    )


def plan_rewrite(
    table: VersionedTable, segments: list[Segment], target_bytes: int
) -> RewritePlan | None:
    """Select a partition's segments whose files average under half the target size, if merging reduces file count.

    Recovered trips stay in separate segments so they can be dropped without rewriting their month.
    """
    sizes = {
        seg: table.data.size(table.folder_of(seg))
        for seg in segments
        if seg.rows and not seg.recovered
    }
    file_counts = {seg: count_files(table, [seg]) for seg in sizes}
    candidates = [
        seg for seg in sizes if sizes[seg] < file_counts[seg] * target_bytes / 2
    ]
    if len(candidates) == 1 and candidates[0].compacted:
        return None
    target_files = max(
        1, math.ceil(sum(sizes[seg] for seg in candidates) / target_bytes)
    )
    return (
        RewritePlan(candidates, target_files)
        if target_files < sum(file_counts[seg] for seg in candidates)
        else None
    )


def compact(
    table: VersionedTable,
    target_bytes: int = TARGET_FILE_BYTES,
    partitions: Collection[str] | None = None,
    sort_by: Sequence[str] = (),
) -> list[RewritePlan]:
    """Compact eligible partitions, verify the rows, commit one version, and return the executed rewrite plans.

    Each task reads about ``target_bytes`` of adjacent small files and writes one file, so there is no
    shuffle and a large month is processed by one task per output file.
    """
    base = table.current()
    selected = base.partitions if partitions is None else partitions
    candidate_plans = (
        plan_rewrite(table, base.segments_of([partition]), target_bytes)
        for partition in selected
    )
    plans = [plan for plan in candidate_plans if plan]
    if not plans:
        return []

    def rewrite_segments(plan: RewritePlan) -> Segment:
        df = table.scan(base, plan.segments).coalesce(plan.files)
        first_segment = plan.segments[0]
        (staged_segment,) = table.stage(
            df.sortWithinPartitions(*sort_by) if sort_by else df
        )
        return replace(
            staged_segment.stemming_from(first_segment),
            compacted=True,
            parts=first_segment.parts,
        )

    originals = [segment for plan in plans for segment in plan.segments]
    # Set the config once for all writes, so the first to finish does not restore it while others are running.
    with disable_write_sort(table.spark):
        rewritten = run_in_parallel(table.spark, rewrite_segments, plans)
    before, after = run_in_parallel(
        table.spark,
        fingerprint,
        [table.scan(base, originals), table.scan(base, rewritten)],
    )
    if before != after:
        raise RowMismatchError(f"compacting {table.path} would change its rows")
    version = table.commit(base, "replace", rewritten, originals)
    log.info(
        "%s: version %d compacts %d partitions", table.path, version.number, len(plans)
    )
    return plans


def compare_layouts(
    table: VersionedTable, before: Version, after: Version
) -> DataFrame:
    """Compare row and file counts per month between two bronze or silver versions, with revenue from ``after``."""
    counts = [
        (
            name,
            count_files(table, before.segments_of([name])),
            count_files(table, after.segments_of([name])),
        )
        for name in before.partitions
        if before.rows_of(name)
    ]
    metrics_df = join_file_metrics(
        create_small_dataframe(
            table.spark,
            counts,
            "source_file string, files_before bigint, files_after bigint",
        ),
        aggregate_per_file(table.scan(before), "rows_before"),
        aggregate_per_file(table.scan(after), "rows_after", "total_revenue"),
    )
    return metrics_df.select(
        "source_file",
        "rows_before",
        "rows_after",
        "total_revenue",
        "files_before",
        "files_after",
    )
