from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_tuples
from tests.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_df,
    make_silver_df,
    make_three_month_trips,
    make_trip,
)
from tripstrata import schemas
from tripstrata.operators.bags import fingerprint
from tripstrata.operators.cleaning import TripLimits
from tripstrata.plans import bronze, seeding, silver
from tripstrata.session import overriding
from tripstrata.sources.literals import create_small_dataframe
from tripstrata.upkeep import compaction, history, restatement


def make_reissues(spark, *rows) -> restatement.FileRevisions:
    return restatement.get_latest_revisions(
        make_df(spark, rows, schemas.INPUT_SCHEMAS["reissued_trips"])
    )


def test_restate_replaces_one_month_and_ignores_older_revisions(spark):
    warehouse = seeding.seed_bronze_and_silver(make_df(spark, make_three_month_trips()))
    silver.quarantine_files(warehouse)
    unaffected_segments = warehouse.silver.current().segments_of([FEBRUARY, MARCH])

    restatement.restate(
        warehouse,
        make_reissues(
            spark,
            make_trip(revision=1),
            make_trip("2024-01-20", total_amount=7.0, revision=2),
        ),
    )
    for revision in (1, 2):
        (result,) = restatement.restate(
            warehouse, make_reissues(spark, make_trip(revision=revision))
        )
        assert result.outcome == "skipped"

    assert (warehouse.bronze.current().number, warehouse.silver.current().number) == (
        4,
        4,
    )
    assert (
        warehouse.silver.current().segments_of([FEBRUARY, MARCH]) == unaffected_segments
    )
    assert warehouse.quarantine.read().isEmpty()
    january_df = (
        warehouse.gold("daily_summary").read().filter(F.month("pickup_date") == 1)
    )
    assert to_tuples(january_df.select("pickup_date", "total_revenue")) == [
        (date(2024, 1, 20), 7.0)
    ]


def test_withdrawn_month_is_removed_from_all_layers_and_can_be_reloaded(spark):
    raw_df = make_df(spark, make_three_month_trips())
    warehouse = seeding.seed_bronze_and_silver(raw_df)
    silver.quarantine_files(warehouse)
    for _ in range(2):
        restatement.withdraw_files(warehouse, [JANUARY])

    tables = (warehouse.bronze, warehouse.silver, warehouse.quarantine)
    assert [(table.current().number, table.read().count()) for table in tables] == [
        (4, 4),
        (4, 4),
        (4, 0),
    ]
    assert warehouse.gold("daily_summary").read().count() == 2
    assert warehouse.bronze.read(3).count() == 7
    assert [result.source_file for result in bronze.ingest_rows(warehouse, raw_df)] == [
        JANUARY
    ]


def test_change_feed_reads_only_replaced_month_and_counts_duplicates(spark):
    warehouse = seeding.seed_bronze_and_silver(make_df(spark, make_three_month_trips()))
    start_version = warehouse.silver.current()
    pickup_time = "2024-03-10 02:30"
    restatement.restate(
        warehouse,
        make_reissues(
            spark,
            make_trip(pickup_time, revision=1),
            make_trip(pickup_time, tip_amount=None, revision=1),
        ),
    )

    changes_df = history.read_change_feed(
        warehouse.silver, start_version, warehouse.silver.current()
    )
    assert all(MARCH in path for path in changes_df.inputFiles())
    assert_same_rows(
        changes_df.select("tip_amount", "change_kind", "copies"),
        [(2.0, "delete", 2), (None, "insert", 1)],
    )


def test_daily_upsert_is_idempotent(spark, warehouse):
    restatement.store_daily_totals(
        warehouse, make_silver_df(spark, make_three_month_trips())
    )
    reissue = make_reissues(
        spark,
        make_trip(total_amount=None, revision=1),
        make_trip("2024-01-20", revision=1),
    )

    changes_df = restatement.upsert_daily_totals(warehouse, reissue).orderBy(
        "pickup_date"
    )
    assert [row.change_kind for row in changes_df.collect()] == [
        "update",
        "delete",
        "insert",
        "keep",
        "keep",
    ]
    assert {
        row.change_kind
        for row in restatement.upsert_daily_totals(warehouse, reissue).collect()
    } == {"keep"}

    table = warehouse.gold(restatement.DAILY_TOTALS_TABLE)
    assert table.current().number == 2
    january_rows = [(date(2024, 1, 15), 1, None), (date(2024, 1, 20), 1, 12.0)]
    assert_same_rows(
        table.read(),
        [*january_rows, (date(2024, 2, 29), 1, 12.0), (date(2024, 3, 10), 3, 36.0)],
    )


@pytest.fixture
def fragmented(spark, warehouse):
    bronze.ingest_rows(
        warehouse, make_df(spark, [*make_three_month_trips(), *[make_trip()] * 10])
    )
    with overriding(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        silver.transform_files(warehouse)
    return warehouse


def file_counts(table) -> list[int]:
    version = table.current()
    return [
        compaction.count_files(table, version.segments_of([partition]))
        for partition in (JANUARY, FEBRUARY, MARCH)
    ]


def test_compaction_merges_files_and_preserves_rows(fragmented):
    table = fragmented.silver
    assert file_counts(table) == [12, 1, 3]
    assert len(compaction.compact(table)) == 2
    assert compaction.compact(table) == []
    assert (file_counts(table), table.current().number) == ([1, 1, 1], 4)
    assert_same_rows(table.read(), table.read(3))
    assert history.read_change_feed(table, table.version(3), table.current()).isEmpty()
    assert {result.outcome for result in silver.transform_files(fragmented)} == {
        "skipped"
    }


def test_compaction_writes_multiple_files_for_month_above_target_size(fragmented):
    table = fragmented.silver
    (january_segment,) = table.current().segments_of([JANUARY])
    target_bytes = table.data.size(table.folder_of(january_segment)) // 3 + 1
    compaction.compact(table, target_bytes)
    assert file_counts(table) == [3, 1, 1]
    assert compaction.compact(table, target_bytes) == []


def test_compaction_that_drops_duplicate_rows_is_not_committed(fragmented, monkeypatch):
    table = fragmented.silver
    original_stage = fragmented.silver.stage
    monkeypatch.setattr(table, "stage", lambda df: original_stage(df.distinct()))
    with pytest.raises(compaction.RowMismatchError):
        compaction.compact(table)
    assert table.current().number == 3


def test_fingerprint_depends_on_null_position(spark):
    left_df, right_df = (
        create_small_dataframe(spark, [row], "a bigint, b bigint")
        for row in ((1, None), (None, 1))
    )
    assert fingerprint(left_df) != fingerprint(right_df)


def test_reclean_applies_new_limits_to_all_months_in_one_commit(spark):
    warehouse = seeding.seed_bronze_and_silver(
        make_df(spark, [*make_three_month_trips(), make_trip(fare_amount=600.0)])
    )
    before = warehouse.silver.current()
    restatement.reclean(warehouse, TripLimits(max_fare=1000.0))
    after = warehouse.silver.current()
    assert (
        after.number,
        after.total_rows,
        warehouse.silver.read(before.number).count(),
    ) == (before.number + 1, 7, 6)


def test_resync_detects_changed_month_with_same_row_count_and_is_idempotent(spark):
    warehouse = seeding.seed_bronze_and_silver(
        make_df(spark, [make_trip(), make_trip("2024-02-02")])
    )
    bronze.replace_files(
        warehouse, make_df(spark, [make_trip(fare_amount=11.0)]), {JANUARY: 1}
    )
    assert list(restatement.resync(warehouse).values()) == ["rebuilt", "kept"]
    resynced_version = warehouse.silver.current()
    assert (
        set(restatement.resync(warehouse).values()) == {"kept"}
        and warehouse.silver.current() == resynced_version
    )


def test_compare_layouts_reports_files_rows_and_revenue(spark):
    table = seeding.seed_silver_only(
        make_df(spark, [make_trip()] * 6).coalesce(1).repartition(3)
    ).silver
    before = table.current()
    compaction.compact(table)
    assert to_tuples(compaction.compare_layouts(table, before, table.current())) == [
        (JANUARY, 6, 6, 72.0, 3, 1)
    ]
