"""Test batch and streaming ingestion of multi-part deliveries, evolved schemas and files missing required columns."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_arrow_table,
    write_landing_files,
    with_column_types,
    make_three_month_trips,
    make_trip,
)
from tripstrata import schemas
from tripstrata.plans import bronze
from tripstrata.sources.landing import COMPLETION_MARKER

EVOLVED_SCHEMA = with_column_types(
    schemas.TRIP_SCHEMA, passenger_count="bigint", district_fee="double"
)


@pytest.fixture(
    params=["catch-up --no-publish", "drain --checkpoint {landing}-progress"],
    ids=["run", "stream"],
)
def load(request, shell, landing_path):
    return lambda: shell(
        f"{request.param} --landing {{landing}}".format(landing=landing_path)
    )


@pytest.fixture
def january(landing_path):
    (landing_path / JANUARY).mkdir()
    return landing_path / JANUARY


def test_part_files_load_as_one_version_only_after_completion_marker(
    load, shell, warehouse, january
):
    pq.write_table(
        make_arrow_table([make_trip()], schemas.TRIP_SCHEMA), january / "a.parquet"
    )
    assert "waiting" in load()[1]
    pq.write_table(
        make_arrow_table([make_trip()] * 4, schemas.TRIP_SCHEMA), january / "b.parquet"
    )
    assert load()[0] == warehouse.bronze.current().number == 0
    (january / COMPLETION_MARKER).touch()
    assert "loaded (5 rows read, 5 added, 1 versions)" in load()[1]

    pq.write_table(
        make_arrow_table([make_trip()], schemas.TRIP_SCHEMA), january / "c.parquet"
    )
    exit_code, output = load()
    assert (exit_code, warehouse.bronze.current().total_rows) == (
        2,
        5,
    ) and "has gained 1 parts" in output
    shell(f"restate --landing {january.parent} --month 2024-01 --revision 1")
    assert (load()[0], warehouse.bronze.current().total_rows) == (0, 6)


def test_reads_each_file_and_part_with_its_own_schema(
    load, warehouse, landing_path, january
):
    pq.write_table(
        make_arrow_table([make_trip(passenger_count=1.5)], schemas.TRIP_SCHEMA),
        january / "a.parquet",
    )
    pq.write_table(
        make_arrow_table(
            [make_trip(passenger_count=2, district_fee=0.5)], EVOLVED_SCHEMA
        ),
        january / "b.parquet",
    )
    (january / COMPLETION_MARKER).touch()
    write_landing_files(
        landing_path,
        [make_trip("2024-02-02", passenger_count=3, district_fee=0.75)],
        EVOLVED_SCHEMA,
    )
    write_landing_files(landing_path, [make_trip("2024-03-03")])
    assert load()[0] == 0
    assert_same_rows(
        warehouse.bronze.read().select(
            "_source_file", "passenger_count", "district_fee"
        ),
        [
            (JANUARY, 1.5, None),
            (JANUARY, 2.0, 0.5),
            (FEBRUARY, 3.0, 0.75),
            (MARCH, 1.0, None),
        ],
    )


def test_rejects_file_missing_required_column_until_corrected(
    load, warehouse, landing_path
):
    write_landing_files(landing_path, make_three_month_trips())
    pq.write_table(
        make_arrow_table([make_trip()], schemas.TRIP_SCHEMA).rename_columns(
            {"fare_amount": "fare"}
        ),
        landing_path / JANUARY,
    )
    exit_code, output = load()
    assert exit_code == 2 and f"refused: {JANUARY} lacks fare_amount" in output
    assert (
        list(warehouse.bronze.current().partitions) == [FEBRUARY, MARCH]
        and not warehouse.bronze.uncommitted()
    )

    write_landing_files(landing_path, [make_trip()])
    assert (load()[0], warehouse.bronze.current().number) == (0, 3)


def test_rejects_only_months_with_invalid_part_or_value(
    warehouse, landing, landing_path, january
):
    pq.write_table(
        make_arrow_table([make_trip()], schemas.TRIP_SCHEMA), january / "a.parquet"
    )
    pq.write_table(
        make_arrow_table([make_trip()], schemas.TRIP_SCHEMA).drop_columns(
            ["tip_amount", "extra"]
        ),
        january / "b.parquet",
    )
    (january / COMPLETION_MARKER).touch()
    write_landing_files(
        landing_path,
        [make_trip("2024-02-02", vendorid=1.5), make_trip("2024-03-03")],
        with_column_types(schemas.TRIP_SCHEMA, vendorid="double"),
    )
    results = bronze.ingest_files(warehouse, landing)
    assert [result.outcome for result in results] == ["refused", "refused", "loaded"]
    assert results[0].problem.columns == ["extra", "tip_amount"]
