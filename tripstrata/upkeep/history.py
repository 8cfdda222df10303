"""History and time travel queries for versioned tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.amounts import from_hundredths, sum_hundredths, two_decimals
from tripstrata.operators.bags import diff_rows
from tripstrata.sources.commit_log import Version
from tripstrata.sources.literals import create_small_dataframe
from tripstrata.sources.versioned import WRITE_ID, VersionedTable

LOAD_TIMESTAMP_COLUMNS = ("_ingested_at", "_transformed_at", "_created_at")


def summarise_growth(table: VersionedTable) -> DataFrame:
    """Summarise row count growth using only the commit log. Return no rows if there are fewer than two versions."""
    summary_df = table.history().agg(
        F.count("*").alias("versions"),
        F.min_by("total_rows", "version_no").alias("first_total"),
        F.max_by("total_rows", "version_no").alias("current_total"),
        F.max("total_rows").alias("largest_total"),
        F.count_if(F.col("operation") == "rollback").alias("rollbacks"),
    )
    return summary_df.filter(F.col("versions") > 1)


def summarise_files_as_of(
    bronze: VersionedTable, version_nos: Iterable[int]
) -> DataFrame:
    """Return the row count, billed amount and latest pickup per source file as of each given bronze version.

    Segments are shared across versions, so each is scanned once and its aggregates are joined to every version
    that references it. This avoids scanning the table once per version.
    """
    versions = [bronze.version(version_no) for version_no in version_nos]
    version_segments = [
        (version.number, segment)
        for version in versions
        for segment in version.segments
    ]
    version_segments_df = create_small_dataframe(
        bronze.spark,
        [
            (version_no, segment.write, segment.partition)
            for version_no, segment in version_segments
        ],
        f"version_no bigint, {WRITE_ID} string, source_file string",
    )
    segment_metrics_df = (
        bronze.scan(
            bronze.current(),
            {segment for _, segment in version_segments},
            write_id=True,
        )
        .groupBy(WRITE_ID, F.col("_source_file").alias("source_file"))
        .agg(
            F.count("*").alias("rows"),
            sum_hundredths("total_amount").alias("cents"),
            F.max("tpep_pickup_datetime").alias("latest"),
        )
    )
    return (
        segment_metrics_df.join(version_segments_df, [WRITE_ID, "source_file"])
        .groupBy("version_no", "source_file")
        .agg(
            F.sum("rows").alias("row_count"),
            from_hundredths(F.sum("cents")).alias("billed_amount"),
            F.max("latest").alias("latest_pickup"),
        )
    )


def read_change_feed(
    table: VersionedTable, earlier: Version, later: Version
) -> DataFrame:
    """Return the net ``insert`` and ``delete`` changes between two versions, with each row's count in ``copies``.

    Only segments that differ between the versions are read. Load timestamps are excluded, so a row that was
    only rewritten by a reissued file or by compaction is not reported as a change.
    """
    before = set(earlier.segments)
    after = set(later.segments)
    old_df, new_df = (
        table.scan(later, segments).drop(*LOAD_TIMESTAMP_COLUMNS)
        for segments in (before - after, after - before)
    )
    delta = F.col("new_copies") - F.col("old_copies")
    return (
        diff_rows(old_df, new_df)
        .withColumns(
            {
                "change_kind": F.when(delta > 0, "insert").otherwise("delete"),
                "copies": F.abs(delta),
            }
        )
        .drop("old_copies", "new_copies")
    )


def compare_revenue(
    table: VersionedTable, key: str, earlier: int, later: int
) -> DataFrame:
    """Compare trip counts and revenue for each key in a summary table's later version against an earlier version."""

    def read_metrics(version_no: int, suffix: str) -> DataFrame:
        metrics_df = table.read(version_no).select(key, "total_trips", "total_revenue")
        return metrics_df.toDF(key, f"trips_{suffix}", f"revenue_{suffix}")

    revenue_change = F.coalesce("revenue_after", F.lit(0)) - F.coalesce(
        "revenue_before", F.lit(0)
    )
    return (
        read_metrics(later, "after")
        .join(read_metrics(earlier, "before"), key, "left")
        .fillna(0, ["trips_before"])
        .select(
            key,
            "trips_before",
            "trips_after",
            (F.col("trips_after") - F.col("trips_before")).alias("trips_change"),
            "revenue_before",
            "revenue_after",
            two_decimals(revenue_change).alias("revenue_change"),
        )
    )
