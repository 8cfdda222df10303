"""Test audits and reports on small datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.comparing import assert_same_rows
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
from tripstrata.catalog import files, health, landings
from tripstrata.functions.months import file_of_month
from tripstrata.plans import seeding
from tripstrata.quality import rejects
from tripstrata.reports import places, revenue, traffic
from tripstrata.sources.literals import create_small_dataframe
from tripstrata.upkeep import history, restatement

HOUR_MS = 3_600_000


def at_hour(hour: int) -> datetime:
    return datetime(1970, 1, 1, hour)


@pytest.fixture(scope="module")
def catalog(spark):
    """Return the table, snapshot and manifest entry DataFrames of a small catalog.

    Bronze loads January and February, rolls back February, then overwrites January.
    Silver contains only the original January load.
    """
    rows_by_table = {
        "catalog_tables": [
            (1, 7, "bronze", "trips", 13),
            (2, 7, "silver", "trips", 21),
        ],
        "table_snapshots": [
            (11, 1, None, 1, 1 * HOUR_MS, ("append", "10", "0", "10")),
            (12, 1, 11, 2, 2 * HOUR_MS, ("append", "6", "0", "15")),
            (13, 1, 11, 3, 9 * HOUR_MS, ("overwrite", "12", "10", "13")),
            (21, 2, None, 1, 3 * HOUR_MS, ("append", "8", "0", "8")),
        ],
        "manifest_entries": [
            (11, "added", "a", JANUARY, 10, 100),
            (12, "added", "b", FEBRUARY, 5, 50),
            (13, "deleted", "a", JANUARY, 10, 100),
            (13, "added", "c", JANUARY, 12, 150),
            (21, "added", "d", JANUARY, 8, 80),
        ],
    }
    return {
        name: create_small_dataframe(spark, rows, schemas.INPUT_SCHEMAS[name])
        for name, rows in rows_by_table.items()
    }.values()


def make_listings_df(spark, *name_size_pairs):
    return create_small_dataframe(
        spark,
        [(7, *pair, at_hour(0)) for pair in name_size_pairs],
        schemas.INPUT_SCHEMAS["landing_files"],
    )


def test_snapshot_log_audit_detects_row_count_mismatches(catalog):
    _, snapshots, entries = catalog
    assert_same_rows(
        health.audit_snapshot_log(snapshots, entries),
        [(1, 12, "wrong_added"), (1, 13, "wrong_total")],
    )


def test_silver_is_stale_after_bronze_restatement(catalog):
    tables, snapshots, _ = catalog
    assert_same_rows(
        health.find_stale_tables(snapshots, tables),
        [(2, 7, "silver", "trips", at_hour(3), at_hour(9), 6.0)],
    )


def test_storage_metrics_separate_live_and_historical_files(catalog):
    expected = [(7, "bronze", 3, 300, 1, 150, 50.0), (7, "silver", 1, 80, 1, 80, 0.0)]
    assert_same_rows(files.measure_storage(*catalog), expected)


def test_load_latency_flags_rolled_back_loads(spark, catalog):
    assert_same_rows(
        landings.measure_load_latency(
            make_listings_df(spark, (JANUARY, 1), (FEBRUARY, 1), (MARCH, 1)), *catalog
        ),
        [
            (7, JANUARY, at_hour(0), at_hour(1), at_hour(3), 60.0, 120.0, True, True),
            (7, FEBRUARY, at_hour(0), at_hour(2), None, 120.0, None, False, False),
            (7, MARCH, at_hour(0), None, None, None, None, False, False),
        ],
    )


def test_detects_landing_file_problems_and_missing_months(spark):
    june = file_of_month("2024-06")
    invalid_files = {
        f"{MARCH}.part": "unfinished",
        MARCH.upper(): "misnamed",
        "notes.txt": "stray",
    }
    listings_df = make_listings_df(
        spark,
        (JANUARY, 5),
        (JANUARY, 6),
        (FEBRUARY, 0),
        (june, 5),
        *((name, 5) for name in invalid_files),
    )
    problems = landings.find_landing_problems(listings_df).select(
        "file_name", "problem"
    )
    assert_same_rows(
        problems,
        [(JANUARY, "changed_size"), (FEBRUARY, "empty"), *invalid_files.items()],
    )
    assert_same_rows(
        landings.find_missing_months(listings_df), [(7, "2024-03", "2024-05", 3)]
    )


def test_history_and_growth_after_three_loads_and_rollback(spark):
    table = seeding.seed_bronze(make_df(spark, make_three_month_trips())).bronze
    table.rollback(2)
    versions = table.history().select(
        "version_no", "operation", "rows_added", "total_rows"
    )
    assert_same_rows(
        versions,
        [
            (1, "append", 3, 3),
            (2, "append", 1, 4),
            (3, "append", 3, 7),
            (4, "rollback", 0, 4),
        ],
    )
    assert_same_rows(history.summarise_growth(table), [(4, 3, 4, 7, 1)])


def test_restatement_detects_inserts_deletes_and_updates(spark):
    original_rows = [make_trip(seconds=1), make_trip(seconds=2), make_trip(seconds=3)]
    revised_rows = [
        make_trip(seconds=1),
        make_trip(seconds=2, tip_amount=3.0, total_amount=13.0),
        make_trip(seconds=4, total_amount=20.0),
    ]
    changes = restatement.get_changed_rows(
        make_df(spark, original_rows),
        restatement.FileRevisions({JANUARY: 1}, make_df(spark, revised_rows)),
    )
    assert_same_rows(
        restatement.summarise_corrections(changes).drop("source_file"),
        [
            ("added", None, 1, 20.0),
            ("withdrawn", None, 1, -12.0),
            ("corrected", "tip_amount,total_amount", 1, 1.0),
        ],
    )


def test_scorecard_flags_only_months_with_quality_issues(spark):
    valid_month = [make_trip(f"2024-01-{day:02}") for day in range(1, 32)]
    low_quality_month = [
        make_trip("2024-02-01"),
        make_trip("2024-02-02", fare_amount=0.0),
    ] * 29
    assert_same_rows(
        rejects.score_deliveries(make_df(spark, valid_month + low_quality_month)),
        [
            (JANUARY, 31, 0.0, 0, None, ""),
            (FEBRUARY, 58, 50.0, 28, 100.0, "many_rejects,empty_days,volume_jump"),
        ],
    )


def test_cleaning_bias_counts_rows_rejected_only_by_passenger_rule(spark):
    rows = [
        *[make_trip(vendorid=2)] * 3,
        make_trip(vendorid=2, passenger_count=None, total_amount=30.0),
        make_trip(fare_amount=0.0),
    ]
    bias = rejects.measure_cleaning_bias(make_df(spark, rows))
    assert_same_rows(bias, [("VeriFone", "Credit Card", 4, 1, 25.0, 66.0, 30.0)])


def test_revenue_bridge_splits_change_into_volume_distance_and_price(spark):
    rows = [
        make_trip(total_amount=10.0),
        *[make_trip("2024-02-02", trip_distance=3.0, total_amount=18.0)] * 2,
    ]
    assert_same_rows(
        revenue.monthly_bridge(make_silver_df(spark, rows)),
        [
            ("2024-01", 1, 2.0, 10.0, None, None, None),
            ("2024-02", 2, 6.0, 36.0, 10.0, 10.0, 6.0),
        ],
    )


def test_congestion_includes_low_volume_routes(spark):
    night_trips = [make_trip("2024-01-15 03:00", 600)] * 5
    rush_hour_trips = [make_trip(seconds=1200)] * 5
    result = traffic.congestion(
        make_silver_df(
            spark,
            [*night_trips, *rush_hour_trips, make_trip(seconds=3000, dolocationid=9)],
        )
    )
    assert_same_rows(
        result, [("weekday", 3, 5, 1.0, 0.0, 0), ("weekday", 8, 6, 2.5, 1.5, 1)]
    )


def test_trip_between_airports_is_counted_at_both_airports(spark):
    zones = [
        (1, "East", "Field", "Airport"),
        (2, "West", "Town", "Central"),
        (3, "West", "Strip", "Airport"),
    ]
    rows = [
        make_trip(ratecodeid=2.0, airport_fee=1.75),
        make_trip(dolocationid=3, total_amount=50.0),
    ]
    result = places.airport_traffic(
        make_silver_df(spark, rows),
        create_small_dataframe(spark, zones, schemas.INPUT_SCHEMAS["taxi_zones"]),
    )
    expected = [
        (1, "Field", "from", 2, 62.0, 50.0, 1.75),
        (3, "Strip", "to", 1, 50.0, 0.0, 0.0),
    ]
    assert_same_rows(
        result.filter("time_period = 'Morning Rush'").drop("time_period"), expected
    )
