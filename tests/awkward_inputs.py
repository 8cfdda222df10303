"""Synthetic test data for every input table, covering the edge cases and bad values the schemas allow."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import INF, NAN, make_arrow_table, with_column_types, make_trip
from tripstrata import schemas
from tripstrata.functions.months import file_of_month

# February is missing, and March and November include daylight saving time transitions.
MONTHS = ("2023-12", "2024-01", "2024-03", "2024-04", "2024-10", "2024-11")
EVOLVED_SCHEMA = with_column_types(
    schemas.RAW_SCHEMA,
    vendorid="int",
    payment_type="int",
    passenger_count="bigint",
    ratecodeid="bigint",
    district_fee="double",
)
EDGE_CASE_VALUES = {
    "vendorid": [None, 6, 7],
    "passenger_count": [None, 0.0, -1.0, NAN, 2.5],
    "trip_distance": [None, 0.0, 1.0, 20.0, 100.0, 100.01, NAN, INF],
    "ratecodeid": [None, 2.0, 99.0, NAN],
    "store_and_fwd_flag": [None, "", "n", " N ", "Ｙ", "N" * 300],
    "pulocationid": [None, 0, -3, 999],
    "dolocationid": [None, 0, 999, 2**40],
    "payment_type": [None, 0, 3, 4, 5, 99],
    "fare_amount": [None, 0.0, -5.0, 500.0, 500.01, NAN, -INF],
    "extra": [None, -0.0, 2.5, NAN, 2e9],
    "tip_amount": [None, 0.0, -1.0],
    "total_amount": [None, 0.0, -7.25],
    "airport_fee": [None, 1.75],
}
LOGGED_COUNTS = [
    "7",
    "120",
    "007",
    None,
    "",
    "-1",
    "1.0",
    "٣",
    "5\n",
    "9" * 18,
    "9" * 19,
]


def _random_trip(rng: random.Random, month: str) -> dict:
    start = datetime.fromisoformat(f"{month}-01")
    pickup_time = start + timedelta(
        minutes=rng.choice([rng.randrange(-600, 32 * 1440), 30 * rng.randrange(96)])
    )
    seconds = rng.choice(
        [rng.randrange(30, 4000)] * 12
        + [None, -90, 0, 7.5, 22.5, 60, 10_800, 86_400, 86_401]
    )
    fare = rng.randrange(300, 4000)
    tip = rng.choice([0, rng.randrange(900)])
    row = make_trip(
        pickup_time,
        seconds,
        month,
        vendorid=rng.choice([1, 2, 2]),
        payment_type=rng.choice([1, 1, 2]),
        pulocationid=rng.choice([1, 1, 1, 2, 3, 4, 5]),
        dolocationid=rng.randrange(1, 8),
        trip_distance=rng.randrange(1, 1500) / 100,
        fare_amount=fare / 100,
        tip_amount=tip / 100,
        total_amount=(fare + tip) / 100,
    )
    return row | {
        name: rng.choice(values)
        for name, values in EDGE_CASE_VALUES.items()
        if rng.random() < 0.07
    }


def _raw_trips(rng: random.Random) -> list[dict]:
    rows = [_random_trip(rng, month) for month in MONTHS for _ in range(250)]
    for row in rng.sample(rows, 200):
        reversal = {
            name: -(row[name] or 1.0) for name in ("fare_amount", "total_amount")
        }
        source = {"source_file": file_of_month(rng.choice(MONTHS))}
        rows += [
            row | rng.choice([{}, {}, {"tip_amount": 9.0}, reversal, source])
            for _ in range(rng.randrange(1, 4))
        ]
    late_trip = make_trip("2023-12-31 23:58", month="2024-01", vendorid=6)
    return [
        *rows,
        *[make_trip("2024-03-10 02:30", 3600, pulocationid=4)] * 400,
        *[
            make_trip("2024-11-03 01:30:00.000001", 1799.999999),
            make_trip("2024-04-30 23:30", 1800),
        ],
        *[
            make_trip(None, month="2024-01"),
            make_trip("2002-01-01", month="2024-01"),
            make_trip("2084-12-31", month="2024-03"),
        ]
        * 2,
        *[
            late_trip,
            late_trip | {"vendorid": 7},
            late_trip | {"source_file": file_of_month("2023-12")},
        ],
        *[
            make_trip(
                "2024-06-03 05:00", payment_type=6, total_amount=NAN, tip_amount=NAN
            )
        ]
        * 2,
        make_trip("2024-07-04 05:00", payment_type=6, total_amount=INF),
        make_trip(
            "2024-07-04 05:00", payment_type=6, total_amount=-INF, fare_amount=-1.0
        ),
        make_trip(
            "2024-08-05 05:00",
            None,
            total_amount=None,
            tip_amount=None,
            pulocationid=50,
            dolocationid=51,
        ),
        make_trip("2024-12-05", fare_amount=0.0, total_amount=None),
    ]


def _reissued_trips(rng: random.Random, raw: list[dict]) -> list[dict]:
    rows = [make_trip("2024-02-02", revision=3), make_trip("2024-02-03", revision=4)]
    rows.append(make_trip("2024-08-05", fare_amount=0.0, revision=1))
    for month, revision in (
        ("2024-01", 1),
        ("2024-01", 5),
        ("2024-03", 2),
        ("2024-06", 1),
    ):
        sampled = [
            row
            for row in raw
            if row["source_file"] == file_of_month(month) and rng.random() < 0.97
        ]
        rows += [
            row | {"revision": revision}
            for row in [*sampled, *(_random_trip(rng, month) for _ in range(5))]
        ]
    return rows


def _evolved_trips(rng: random.Random) -> list[dict]:
    return [
        _random_trip(rng, month)
        | {"passenger_count": rng.choice([1, 2, None]), "ratecodeid": 1}
        | {"district_fee": rng.choice([0.75, 0.0, None, NAN])}
        for month in ("2024-11", "2025-01")
        for _ in range(40)
    ]


def _column_checks() -> list[tuple]:
    value_lists = [
        None,
        [],
        [
            "1",
            "2.0",
            "2.00",
            "+6",
            "7.",
            " 7",
            "6\n",
            "1e0",
            "-0",
            "2.5",
            "NaN",
            "N",
            "n",
            "",
            None,
        ],
    ]
    columns = [*schemas.RAW_SCHEMA.names, "VendorID", "cab"]
    checks = [
        (name, check_type, None)
        for name in columns
        for check_type in ("not_null", "unique", "Unique")
    ]
    checks += [
        (name, "accepted_values", values) for name in columns for values in value_lists
    ]
    return [(check_id, *check) for check_id, check in enumerate(checks)]


def _catalog_rows(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate snapshot logs with rollbacks, missing or cross-table parents, cycles and large sequence number gaps."""
    ids = rng.sample(range(1, 10**6), 400)
    files = [file_of_month(month) for month in MONTHS]
    snapshots, tables, entries = [], [], {}
    for table_id in range(40):
        history = ids[
            table_id * 10 : table_id * 10 + rng.choice([0, 1, 2, 6, 10, 10, 10])
        ]
        sequence_step = rng.choice([1, 3, -2, 3000])
        for index, snapshot_id in enumerate(history):
            previous = history[index - 1] if index else None
            parent = rng.choice(
                [previous] * 12
                + [None, 0, rng.choice(history), rng.choice(history), rng.choice(ids)]
            )
            counts = [rng.choice(LOGGED_COUNTS) for _ in range(3)]
            summary = rng.choice(
                [None, *[(rng.choice(["append", "Replace ", None]), *counts)] * 5]
            )
            timestamp_ms = rng.choice(
                [rng.randrange(2 * 10**12), -1, 1_710_037_800_999]
            )
            snapshots.append(
                (
                    snapshot_id,
                    table_id,
                    parent,
                    index * sequence_step,
                    timestamp_ms,
                    summary,
                )
            )
            for _ in range(rng.randrange(5)):
                path = f"data/{rng.randrange(25)} .parquet"
                status = rng.choice(["added"] * 4 + ["deleted", "ADDED"])
                size = rng.choice([0, 1000, 2**25 - 1, 2**25])
                source = rng.choice([None, *files[:3]])
                entries[snapshot_id, path] = (
                    snapshot_id,
                    status,
                    path,
                    source,
                    rng.randrange(99),
                    size,
                )
        current_snapshot_id = rng.choice(
            [*history[-1:] * 8, *history, None, 0, rng.choice(ids)]
        )
        layer = rng.choice(["bronze", "silver"] * 2 + ["gold", "Bronze"])
        tables.append((table_id, table_id // 5, layer, "t", current_snapshot_id))
    invalid_names = [
        files[0].upper(),
        " " + files[0],
        files[0] + ".part",
        files[0] + "\n",
    ]
    invalid_names.append("yellow_tripdata_2024-13.parquet")
    listings = [
        (rng.randrange(9), rng.choice(files[:4] * 3 + invalid_names), None, None)
        for _ in range(90)
    ]
    timestamps = [datetime(2024, 3, 10, 2, 30), datetime(1999, 12, 31)]
    listings += [
        (*listing[:2], rng.choice([0, 7, 7, 9]), rng.choice(timestamps))
        for listing in listings[:50] * 2
    ]
    return {
        "catalog_tables": tables[:-3],
        "table_snapshots": snapshots,
        "manifest_entries": [*entries.values(), (0, "added", "orphan", files[0], 1, 1)],
        "landing_files": listings,
    }


def _rows_to_dicts(rows: list[tuple], columns: list[str]) -> list[dict]:
    return [dict(zip(columns, row, strict=True)) for row in rows]


@cache
def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    raw = _raw_trips(rng)
    zones = [
        (1, "North", "Field", "Airport"),
        (2, "north ", "Twin", None),
        (3, None, "Twin", None),
        (4, "Unknown", None, None),
        (80, "Süd", '"Quay"', "Outer"),
    ]
    tuples_by_table = {
        "taxi_zones": zones,
        "column_checks": _column_checks(),
        **_catalog_rows(rng),
    }
    return {
        "raw_trips": raw,
        "reissued_trips": _reissued_trips(rng, raw),
        "evolved_trips": _evolved_trips(rng),
        **{
            name: _rows_to_dicts(rows, schemas.INPUT_SCHEMAS[name].names)
            for name, rows in tuples_by_table.items()
        },
    }


def write(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(rows, schemas.INPUT_SCHEMAS.get(name, EVOLVED_SCHEMA)),
            folder / f"{name}.parquet",
            row_group_size=300,
        )
    return str(folder)
