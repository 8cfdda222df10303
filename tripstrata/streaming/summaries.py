"""Streaming aggregations that maintain summary tables. Each takes a stream of raw trips.

Late-arriving rows are always counted, so there is no watermark. Summaries with few keys per day use Spark's
state store. There are too many per-zone windows to keep in state indefinitely, so they accumulate in their table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstrata.functions.amounts import percent
from tripstrata.functions.times import month_label, pickup_date
from tripstrata.operators.cleaning import (
    DEFAULT_LIMITS,
    TripLimits,
    clean_trips,
    in_file_month,
    is_rejected,
    select_silver_columns,
)
from tripstrata.operators.materialize import materialize
from tripstrata.operators.totals import figure, precise_figure, compute_subtotals
from tripstrata.plans.upsert import upsert
from tripstrata.session import overriding
from tripstrata.settings import STATE_PARTITIONS
from tripstrata.sources.commit_log import Version
from tripstrata.sources.versioned import VersionedTable
from tripstrata.streaming.sinks import (
    run_available_now,
    make_idempotent_sink,
    start_available_now,
)

WINDOW_KEYS = ("pickup_location_id", "window_start", "window_end")
ZONE_DEMAND_SCHEMA = (
    "pickup_location_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, "
    "total_trips bigint, total_passengers double, window_month string"
)


def summarise_payments(
    delivered: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    limits: TripLimits = DEFAULT_LIMITS,
) -> None:
    """Upsert trip counts, revenue and averages per pickup date and payment method."""
    keys = ["pickup_date", "payment_type"]
    averages = map(precise_figure, ("avg_fare", "avg_trip_distance", "avg_tip"))
    totals_df = compute_subtotals(
        clean_trips(delivered, limits), pickup_date(), "payment_type"
    )
    _upsert_updates(
        totals_df.select(*keys, "total_trips", figure("total_revenue"), *averages),
        table,
        checkpoint,
        keys,
    )


def alert_on_rejects(
    delivered: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    min_rows: int = 10,
    max_share: float = 0.25,
    limits: TripLimits = DEFAULT_LIMITS,
) -> None:
    """Maintain an alert per vendor and day with at least ``min_rows`` rows and a rejection rate above ``max_share``.

    An alert is cleared when later rows bring the rate back within the threshold. Rows dated outside their source
    file's month are not attributed to any day and are excluded.
    """
    total = F.col("total_rows")
    rejected = F.col("rejected_rows")
    counts_df = (
        select_silver_columns(
            delivered.filter(in_file_month()).withColumn(
                "rejected", is_rejected(limits)
            ),
            "rejected",
        )
        .groupBy(pickup_date(), "vendor_name")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if("rejected").alias("rejected_rows"),
        )
        .withColumn("rejected_pct", percent(rejected, total))
    )
    alert_condition = (total >= min_rows) & (rejected > total * max_share)
    _upsert_updates(
        counts_df, table, checkpoint, ["pickup_date", "vendor_name"], alert_condition
    )


def _upsert_updates(
    agg_df: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    keys: Sequence[str],
    keep: Column | None = None,
) -> None:
    """Upsert a streaming aggregate. Each batch holds full totals for its changed keys, so retries are idempotent."""

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        upsert(table, table.current(), updates_df, keys, keep)

    spark, base = agg_df.sparkSession, table.current()
    if not base.schema:
        table.commit(base, "create", schema=agg_df.schema)
    # A query copies the session config when it starts, so the override can be reverted immediately for other jobs.
    with overriding(
        spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS.of(spark))}
    ):
        query = start_available_now(
            agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
            checkpoint,
        )
    query.awaitTermination()


def zone_demand_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the target table for :func:`count_zone_demand`, partitioned by window start month."""
    return VersionedTable(
        spark, path, StructType.fromDDL(ZONE_DEMAND_SCHEMA), "window_month"
    )


def count_zone_demand(
    delivered: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    limits: TripLimits = DEFAULT_LIMITS,
) -> None:
    """Maintain pickup and passenger counts per zone over one-hour windows that slide every 30 minutes.

    Each batch's counts are added to the stored totals, and only the affected month partitions are rewritten.
    """

    def merge_batch(
        base: Version, batch_df: DataFrame, commit_metadata: Mapping
    ) -> None:
        with materialize(
            _count_by_window(batch_df), months=F.collect_set("window_month")
        ) as counts:
            merged_df = (
                table.scan(base, base.segments_of(counts["months"]))
                .unionByName(counts.rows)
                .groupBy(*WINDOW_KEYS, "window_month")
                .agg(
                    F.sum("total_trips").alias("total_trips"),
                    F.sum("total_passengers").alias("total_passengers"),
                )
                .hint("rebalance", "window_month")
            )
            table.overwrite(
                base,
                merged_df.select(*base.schema.names),
                counts["months"],
                commit_metadata,
            )

    trips_df = clean_trips(delivered, limits).filter(
        F.col("pickup_location_id").isNotNull()
    )
    pickups_df = trips_df.select(
        "pickup_location_id", "pickup_datetime", "passenger_count"
    )
    run_available_now(
        pickups_df.writeStream.foreachBatch(make_idempotent_sink(table, merge_batch)),
        checkpoint,
    )


def _count_by_window(pickups_df: DataFrame) -> DataFrame:
    grouped = pickups_df.groupBy(
        "pickup_location_id", F.window("pickup_datetime", "60 minutes", "30 minutes")
    )
    return grouped.agg(
        F.count("*").alias("total_trips"),
        F.sum("passenger_count").alias("total_passengers"),
    ).select(
        "pickup_location_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "total_trips",
        "total_passengers",
        month_label(F.col("window.start").cast("date")).alias("window_month"),
    )
