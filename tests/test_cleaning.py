from __future__ import annotations

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_tuples
from tests.rows import INF, NAN, make_df, make_silver_df, make_trip
from tripstrata.operators.cleaning import TripLimits, clean_trips, rejected_rows

VALID_TRIPS = [
    make_trip(),
    make_trip(fare_amount=500.0),
    make_trip(trip_distance=100.0),
    make_trip("2024-01-01 00:00"),
    make_trip("2024-01-31 23:59:59.999999"),
    make_trip("2024-12-31 23:00"),
    make_trip(seconds=-60),
    make_trip(seconds=None),
    make_trip(total_amount=NAN, vendorid=None, payment_type=None),
]
REJECTED_CASES = [
    (make_trip(fare_amount=0.0), "fare_not_positive"),
    (make_trip(fare_amount=500.01), "fare_too_high"),
    (make_trip(fare_amount=INF), "fare_too_high"),
    (make_trip(fare_amount=NAN), "fare_missing"),
    (make_trip(trip_distance=None), "distance_missing"),
    (make_trip(trip_distance=100.01), "distance_too_long"),
    (make_trip(passenger_count=NAN), "passengers_missing"),
    (make_trip("2023-12-31 23:59:59.999999", month="2024-01"), "pickup_outside_month"),
    (make_trip("2025-01-01 00:00", month="2024-12"), "pickup_outside_month"),
    (make_trip("2002-01-15 08:00", month="2024-01"), "pickup_outside_month"),
    (
        make_trip(
            None,
            month="2024-01",
            fare_amount=None,
            trip_distance=0.0,
            passenger_count=0.0,
        ),
        "fare_missing,distance_not_positive,passengers_not_positive,pickup_missing",
    ),
]


def test_each_row_is_either_valid_or_rejected_with_reasons(spark):
    rows = [
        row | {"pulocationid": row_id}
        for row_id, row in enumerate(
            [*VALID_TRIPS, *(row for row, _ in REJECTED_CASES)]
        )
    ]
    raw_df = make_df(spark, rows)
    assert_same_rows(
        clean_trips(raw_df).select("pickup_location_id"),
        [(row_id,) for row_id in range(len(VALID_TRIPS))],
    )
    assert_same_rows(
        rejected_rows(raw_df).select("pulocationid", "reasons"),
        [
            (row_id, reasons)
            for row_id, (_, reasons) in enumerate(REJECTED_CASES, len(VALID_TRIPS))
        ],
    )


def test_trip_limits_are_configurable(spark):
    raw_df = make_df(
        spark, [make_trip(fare_amount=30.0), make_trip(trip_distance=150.0)]
    )
    limits = TripLimits(20.0, 200.0)
    assert to_tuples(clean_trips(raw_df, limits).select("trip_distance")) == [(150.0,)]
    assert to_tuples(rejected_rows(raw_df, limits).select("reasons")) == [
        ("fare_too_high",)
    ]


def test_durations_round_half_even_to_two_decimals(spark):
    minutes_by_seconds = {
        7.5: 0.12,
        22.5: 0.38,
        -7.5: -0.12,
        60.9: 1.02,
        7.500001: 0.13,
        -60: -1.0,
        259_200: 4320.0,
        None: None,
    }
    trips_df = make_silver_df(
        spark, [make_trip(seconds=seconds) for seconds in minutes_by_seconds]
    )
    assert to_tuples(trips_df.select("trip_duration_minutes")) == [
        (minutes,) for minutes in minutes_by_seconds.values()
    ]


def test_calendar_columns_use_wall_clock_time_across_dst_transitions(spark):
    trips_df = make_silver_df(
        spark,
        [
            make_trip(),
            make_trip("2024-03-10 02:30", 3600),
            make_trip("2024-11-03 00:30", 7200),
        ],
    )
    calendar_df = trips_df.select(
        "pickup_day_of_week", "pickup_hour", "trip_duration_minutes"
    )
    assert to_tuples(calendar_df) == [(0, 8, 15.0), (6, 2, 60.0), (6, 0, 120.0)]


def test_maps_vendor_and_payment_codes_to_labels(spark):
    trips_df = make_silver_df(
        spark,
        [
            make_trip(vendorid=code, payment_type=code)
            for code in (1, 2, 3, 4, 5, 6, 0, None)
        ],
    )
    assert [
        label
        for (label,) in to_tuples(
            trips_df.select(F.concat_ws("/", "vendor_name", "payment_type"))
        )
    ] == [
        "Creative Mobile Technologies/Credit Card",
        "VeriFone/Cash",
        "Unknown/No Charge",
        "Unknown/Dispute",
        "Unknown/Unknown",
        "Unknown/Voided",
        "Unknown/Unknown",
        "Unknown/Unknown",
    ]
