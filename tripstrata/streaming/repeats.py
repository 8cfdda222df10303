"""Streaming deduplication of trip rows with unbounded lateness.

Without a watermark, a state store would have to hold a copy of the entire output, so the output table serves as
the state instead. It stores each row's hash and pickup day, in files sorted by day. Duplicates share a pickup day,
so a batch looks up stored hashes only for its own days, and cost scales with batch size rather than table size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstrata.functions.months import MONTH_LENGTH
from tripstrata.operators.bags import repeated_values, row_hash
from tripstrata.operators.joins import union_by_name, materialize_lookup
from tripstrata.schemas import TRIP_SCHEMA, TRIP_COLUMNS
from tripstrata.sources.commit_log import Version
from tripstrata.sources.versioned import VersionedTable
from tripstrata.streaming.sinks import run_available_now
from tripstrata.upkeep.compaction import compact

# Sentinel day and month for rows whose pickup timestamp is null or has no four-digit year.
UNDATED = "undated"

SORT_COLUMNS = ("pickup_month", "pickup_day")
MAX_SEGMENTS_PER_MONTH = 8


def distinct_trips_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the target table for :func:`deduplicate`: trip columns plus dedup keys, partitioned by pickup month."""
    dedup_fields = StructType.fromDDL(
        "row_hash bigint, pickup_day string, pickup_month string"
    )
    return VersionedTable(
        spark, path, StructType([*TRIP_SCHEMA, *dedup_fields]), "pickup_month"
    )


def deduplicate(delivered: DataFrame, table: VersionedTable, checkpoint: str) -> None:
    """Append the first occurrence of each distinct trip row in a stream to the table."""
    trips_df = delivered.select(*TRIP_COLUMNS)
    run_available_now(
        trips_df.writeStream.foreachBatch(lambda df, _: append_new_rows(table, df)),
        checkpoint,
    )


def append_new_rows(table: VersionedTable, batch_df: DataFrame) -> None:
    """Idempotently append the batch's distinct rows that are not already in the table.

    A row with a unique hash is guaranteed to be new and is written without a shuffle. Only the few duplicate
    candidates are shuffled and compared on all columns, so a hash collision cannot drop a row. If there are no
    candidates, only the key columns of stored rows are read.
    """
    base = table.current()
    new_df = _add_dedup_keys(batch_df)
    key_columns = ["row_hash", "pickup_day"]
    hashes_df = new_df.select(key_columns)
    if base.segments:
        hashes_df = hashes_df.union(
            stored_on(table, base, _collect_pickup_days(new_df)).select(key_columns)
        )
    with materialize_lookup(
        repeated_values(hashes_df, *key_columns)
    ) as duplicate_hashes:
        if duplicate_hashes.count:
            stored_df = stored_on(
                table,
                base,
                _collect_pickup_days(duplicate_hashes.rows) if base.segments else (),
            )
            new_df = _add_dedup_keys(
                _drop_duplicate_rows(batch_df, stored_df, duplicate_hashes.rows)
            )
        segments = table.stage(new_df.sortWithinPartitions(*SORT_COLUMNS))
    if segments:
        _compact_fragmented_partitions(table, table.commit(base, "append", segments))


def stored_on(table: VersionedTable, base: Version, days: Collection[str]) -> DataFrame:
    """Read stored rows for the given pickup days. Other months are pruned, and Parquet statistics skip other days."""
    months = {day[:MONTH_LENGTH] for day in days}
    return table.scan(base, base.segments_of(months)).filter(
        F.col("pickup_day").isin(*days)
    )


def _add_dedup_keys(batch_df: DataFrame) -> DataFrame:
    date = F.col("tpep_pickup_datetime").cast("date")
    day = (
        F.when(F.year(date).between(1, 9999), date.cast("string"))
        .otherwise(UNDATED)
        .alias("pickup_day")
    )
    keyed_df = batch_df.select(
        *TRIP_COLUMNS, row_hash(TRIP_COLUMNS).alias("row_hash"), day
    )
    return keyed_df.withColumn(
        "pickup_month", F.substring("pickup_day", 1, MONTH_LENGTH)
    )


def _drop_duplicate_rows(
    batch_df: DataFrame, stored_df: DataFrame, duplicate_hashes_df: DataFrame
) -> DataFrame:
    matched_df = stored_df.join(duplicate_hashes_df, "row_hash", "left_semi")
    tagged_dfs = [
        df.select(*TRIP_COLUMNS, F.lit(df is matched_df).alias("is_stored"))
        for df in (matched_df, batch_df)
    ]
    # Hash after the union. Hashing before it would double plan optimization time with every column.
    union_df = union_by_name(tagged_dfs).withColumn("row_hash", row_hash(TRIP_COLUMNS))
    unique_df, candidate_df = (
        union_df.join(duplicate_hashes_df, "row_hash", how)
        for how in ("left_anti", "left_semi")
    )
    deduped_df = candidate_df.groupBy(*TRIP_COLUMNS).agg(
        F.bool_or("is_stored").alias("is_stored")
    )
    return deduped_df.unionByName(unique_df.drop("row_hash")).filter("NOT is_stored")


def _collect_pickup_days(rows: DataFrame) -> list[str]:
    return [row.pickup_day for row in rows.select("pickup_day").distinct().collect()]


def _compact_fragmented_partitions(table: VersionedTable, version: Version) -> None:
    """Compact fragmented months so the segment list recorded in each commit does not grow with the batch count."""
    uncompacted_counts = Counter(
        segment.partition for segment in version.segments if not segment.compacted
    )
    fragmented_months = [
        month
        for month, count in uncompacted_counts.items()
        if count >= MAX_SEGMENTS_PER_MONTH
    ]
    compact(table, partitions=fragmented_months, sort_by=SORT_COLUMNS)
