"""Restatement of loaded months that are reissued, withdrawn or cleaned again with different limits.

Reissued rows have a ``revision`` column. Each revision is a full snapshot of its file, so the highest
revision replaces all earlier ones, and revisions are never mixed. Replacing a file also removes any spillover
trips recovered from it; rerunning the merge restores those still present in the new revision.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.amounts import from_hundredths, hundredths_sql, money_sum
from tripstrata.functions.labels import all_matching_labels, first_matching_label
from tripstrata.functions.months import file_of_month, month_of_file
from tripstrata.functions.times import month_label, pickup_date
from tripstrata.operators.bags import diff_rows
from tripstrata.operators.cleaning import TripLimits, clean_trips
from tripstrata.operators.materialize import materialize
from tripstrata.plans import bronze, runs, silver
from tripstrata.plans.loading import LOADED, REPLACED, SKIPPED, LoadResult
from tripstrata.plans.upsert import upsert
from tripstrata.plans.warehouse import Warehouse
from tripstrata.schemas import RAW_SCHEMA, RIDE_KEY, RIDE_DETAIL_COLUMNS
from tripstrata.sources.landing import MonthlyFileSource
from tripstrata.sources.versioned import VersionedTable

DAILY_TOTALS_TABLE = "daily_totals"


@dataclass(frozen=True)
class FileRevisions:
    """A batch of files at one revision each: revision numbers by file name, all their raw rows, and their parts."""

    revisions: dict[str, int]
    rows: DataFrame
    parts: Mapping[str, int] | None = None


def read_landed_revision(
    warehouse: Warehouse, source: MonthlyFileSource, month: str, revision: int
) -> FileRevisions:
    """Read the source's current file for a month, with the same validation as an initial load."""
    file_name = file_of_month(month)
    if file_name not in source.files():
        raise FileNotFoundError(f"{file_name} has not arrived in full")
    (delivery,) = source.deliveries([file_name])
    return FileRevisions(
        {file_name: revision},
        bronze.conform_to_bronze(warehouse.bronze.current(), delivery),
        delivery.parts,
    )


def get_latest_revisions(reissued_trips: DataFrame) -> FileRevisions:
    """Return the highest revision of each reissued file."""
    # Collects one row per monthly file. Literal values allow predicate pushdown, which skips superseded revisions.
    revisions = dict(
        reissued_trips.groupBy("source_file").agg(F.max("revision")).collect()
    )
    is_latest = F.lit(False)
    for revision in set(revisions.values()):
        files = [
            file_name for file_name, latest in revisions.items() if latest == revision
        ]
        is_latest |= (F.col("revision") == revision) & F.col("source_file").isin(files)
    return FileRevisions(revisions, reissued_trips.filter(is_latest).drop("revision"))


def restate(warehouse: Warehouse, reissues: FileRevisions) -> list[LoadResult]:
    """Replace reissued months in bronze and silver, each in one commit per layer, and refresh gold.

    A revision that is not higher than the stored one is ignored. Returns the bronze load results.
    """
    load_results = bronze.replace_files(
        warehouse, reissues.rows, reissues.revisions, reissues.parts
    )
    silver.clean_files(warehouse, reissues.revisions)
    runs.refresh_gold_if_stale(warehouse)
    return load_results


def withdraw_files(warehouse: Warehouse, files: Collection[str]) -> None:
    """Remove files from every layer so they no longer count as loaded, and refresh gold.

    No data is rewritten, and the files remain readable in earlier versions.
    """
    for table in (warehouse.bronze, warehouse.silver, warehouse.quarantine):
        _drop_files(table, files)
    runs.refresh_gold_if_stale(warehouse)


def resync(warehouse: Warehouse) -> dict[str, str]:
    """Resync downstream layers after a bronze-only change, reprocessing only the months that differ.

    The commit logs track each month's lineage, so a replacement is detected even if its row count is unchanged.
    Returns the silver action for each file: ``kept``, ``added``, ``rebuilt`` or ``removed``.
    """
    bronze_files = warehouse.bronze.current().partitions.keys()
    removed_files = warehouse.silver.current().partitions.keys() - bronze_files
    for table in (warehouse.silver, warehouse.quarantine):
        _drop_files(table, table.current().partitions.keys() - bronze_files)
    load_results = silver.clean_files(warehouse, bronze_files)
    runs.refresh_gold_if_stale(warehouse)
    actions = {SKIPPED: "kept", LOADED: "added", REPLACED: "rebuilt"}
    return {
        result.source_file: actions[result.outcome] for result in load_results
    } | dict.fromkeys(sorted(removed_files), "removed")


def _drop_files(table: VersionedTable, files: Collection[str]) -> None:
    base = table.current()
    if segments := base.segments_of(files):
        table.commit(base, "delete", drop=segments)


def reclean(warehouse: Warehouse, limits: TripLimits | None = None) -> list[LoadResult]:
    """Rebuild the silver and quarantine tables from bronze and refresh gold. New ``limits`` also apply to later loads.

    All months are replaced in one commit, so readers never see mixed limits. Returns the silver load results.
    """
    warehouse.limits = limits or warehouse.limits
    load_results = silver.clean_files(
        warehouse, warehouse.silver.current().partitions, redo=True
    )
    runs.refresh_gold_if_stale(warehouse)
    return load_results


def get_changed_rows(raw_trips: DataFrame, reissues: FileRevisions) -> DataFrame:
    """Return the distinct trip rows whose occurrence count differs between a file's original and latest revisions.

    Trips have no ID, so a corrected trip appears twice: once with its old values and once with its new values.
    """
    original_trips = raw_trips.filter(F.col("source_file").isin(*reissues.revisions))
    return diff_rows(
        original_trips.select(*RAW_SCHEMA.names),
        reissues.rows.select(*RAW_SCHEMA.names),
    )


def summarise_corrections(changes: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`get_changed_rows` into ride counts and net billed amount changes.

    A ride with only inserted rows is ``added`` and one with only deleted rows is ``withdrawn``. A ride with both
    is ``corrected``, and ``changed_columns`` lists the columns that differ between those rows.
    """

    def has_differing_values(column_name: str) -> Column:
        return (F.min(column_name) != F.max(column_name)) | F.count(
            column_name
        ).between(1, F.count("*") - 1)

    count_delta = F.col("new_copies") - F.col("old_copies")
    change_kind = first_matching_label(
        {"added": F.min(count_delta) > 0, "withdrawn": F.max(count_delta) < 0},
        "corrected",
    )
    changed_columns = all_matching_labels(
        {name: has_differing_values(name) for name in RIDE_DETAIL_COLUMNS}
    )
    ride_changes = changes.groupBy("source_file", *RIDE_KEY).agg(
        change_kind.alias("change_kind"),
        F.when(change_kind == "corrected", changed_columns).alias("changed_columns"),
        F.sum(count_delta * F.expr(hundredths_sql("total_amount"))).alias("cents"),
    )
    return ride_changes.groupBy("source_file", "change_kind", "changed_columns").agg(
        F.count("*").alias("rides"),
        from_hundredths(F.sum("cents")).alias("amount_change"),
    )


def compute_daily_totals(trips: DataFrame) -> DataFrame:
    """Aggregate silver trips into a trip count and total revenue per pickup date."""
    aggregations = [
        F.count("*").alias("total_trips"),
        money_sum("total_amount").alias("total_revenue"),
    ]
    return trips.groupBy(pickup_date()).agg(*aggregations)


def store_daily_totals(warehouse: Warehouse, trips: DataFrame) -> None:
    """Overwrite the daily totals table using silver trips from the original files."""
    table = warehouse.gold(DAILY_TOTALS_TABLE)
    table.overwrite(
        table.current(), compute_daily_totals(trips), notes={"revisions": {}}
    )


def upsert_daily_totals(warehouse: Warehouse, reissues: FileRevisions) -> DataFrame:
    """Recompute daily totals for the reissued months, upsert the changes in one commit, and return a diff of all days.

    A clean trip always falls within its file's month, so other months are unaffected. Revisions that are not newer
    than those already applied are ignored, which makes the upsert idempotent.
    """
    table = warehouse.gold(DAILY_TOTALS_TABLE)
    base = table.current()
    applied_revisions = base.notes.get("revisions", {})
    new_revisions = {
        name: revision
        for name, revision in reissues.revisions.items()
        if revision > applied_revisions.get(name, 0)
    }
    new_totals = compute_daily_totals(
        clean_trips(
            reissues.rows.filter(F.col("source_file").isin(*new_revisions)),
            warehouse.limits,
        )
    )

    is_restated = month_label(F.col("pickup_date")).isin(
        *map(month_of_file, new_revisions)
    )
    old_trips = F.col("old_trips")
    new_trips = F.col("new_trips")
    has_changed = (old_trips != new_trips) | ~F.col("old_revenue").eqNullSafe(
        F.col("new_revenue")
    )
    change_kind = first_matching_label(
        {"insert": old_trips == 0, "delete": new_trips == 0, "update": has_changed},
        "keep",
    )
    daily_diff = (
        table.scan(base)
        .toDF("pickup_date", "old_trips", "old_revenue")
        .join(new_totals, "pickup_date", "full")
        .select(
            "pickup_date",
            "old_trips",
            F.when(is_restated, F.col("total_trips"))
            .otherwise(old_trips)
            .alias("new_trips"),
            "old_revenue",
            F.when(is_restated, F.col("total_revenue"))
            .otherwise(F.col("old_revenue"))
            .alias("new_revenue"),
        )
        .fillna(0, ["old_trips", "new_trips"])
        .withColumn("change_kind", change_kind)
    )
    if new_revisions:
        daily_diff = materialize(daily_diff).rows
        changes = daily_diff.filter(F.col("change_kind") != "keep").select(
            "pickup_date",
            new_trips.alias("total_trips"),
            F.col("new_revenue").alias("total_revenue"),
        )
        upsert(
            table,
            base,
            changes,
            ["pickup_date"],
            F.col("total_trips") > 0,
            {"revisions": applied_revisions | new_revisions},
        )
    return daily_diff
