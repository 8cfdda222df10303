from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_tuples
from tests.rows import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_arrow_table,
    make_df,
    write_landing_files,
    with_column_types,
    make_three_month_trips,
    make_trip,
)
from tripstrata import schemas
from tripstrata.operators.evolution import SchemaMismatch
from tripstrata.plans import bronze, silver
from tripstrata.plans.loading import LoadResult
from tripstrata.sources.landing import TripArchive


def test_ingests_each_month_once_with_provenance_columns(
    spark, warehouse, landing, landing_path
):
    write_landing_files(landing_path, make_three_month_trips())
    assert bronze.ingest_month(warehouse, landing, "2024-01") == LoadResult(
        JANUARY, "loaded", 1, 3, 3
    )
    january_rows = to_tuples(warehouse.bronze.read())

    write_landing_files(landing_path, [make_trip(total_amount=99.0)])
    results = bronze.ingest_files(warehouse, landing)
    assert [(result.outcome, result.rows_added) for result in results] == [
        ("skipped", 0),
        ("loaded", 1),
        ("loaded", 3),
    ]
    assert [
        list(warehouse.bronze.version(number).revisions)[-1] for number in (1, 2, 3)
    ] == [JANUARY, FEBRUARY, MARCH]

    bronze_df = warehouse.bronze.read()
    assert bronze_df.schema == schemas.BRONZE_SCHEMA
    assert_same_rows(bronze_df.filter(F.col("_source_file") == JANUARY), january_rows)
    assert_same_rows(
        bronze.to_raw_layout(bronze_df).select(*schemas.RAW_SCHEMA.names),
        make_df(spark, make_three_month_trips()),
    )
    assert (
        bronze_df.select("_source_file", "_ingested_at").dropna().distinct().count()
        == 3
    )


def test_ingests_month_from_directory_of_part_files(warehouse, landing, landing_path):
    write_landing_files(landing_path, [make_trip("2024-02-02")])
    (landing_path / JANUARY).mkdir()
    for part in ("part-0.parquet", "yellow_tripdata_2024-01_rest.parquet"):
        pq.write_table(
            make_arrow_table([make_trip()], schemas.TRIP_SCHEMA),
            landing_path / JANUARY / part,
        )
    (landing_path / JANUARY / "_SUCCESS").touch()
    results = bronze.ingest_files(warehouse, landing)
    assert [(result.source_file, result.rows_added) for result in results] == [
        (JANUARY, 2),
        (FEBRUARY, 1),
    ]


def test_ingests_months_from_archive(spark, warehouse):
    archive = TripArchive(make_df(spark, make_three_month_trips()))
    assert bronze.ingest_month(warehouse, archive, "2024-02") == LoadResult(
        FEBRUARY, "loaded", 1, 1, 1
    )
    assert [bronze.is_loaded(warehouse, month) for month in ("2024-01", "2024-02")] == [
        False,
        True,
    ]
    assert [result.outcome for result in bronze.ingest_files(warehouse, archive)] == [
        "loaded",
        "skipped",
        "loaded",
    ]
    with pytest.raises(FileNotFoundError):
        bronze.ingest_month(warehouse, archive, "2024-04")


def test_ignores_partial_and_misnamed_landing_files(warehouse, landing, landing_path):
    for name in (
        JANUARY + ".part",
        JANUARY.upper(),
        "yellow_tripdata_2024-13.parquet",
        "notes.txt",
    ):
        (landing_path / name).write_text("not a Parquet file")  # Dummy content
    assert bronze.ingest_files(warehouse, landing) == []
    with pytest.raises(FileNotFoundError):
        bronze.ingest_month(warehouse, landing, "2024-01")


def test_empty_file_counts_as_loaded(warehouse, landing, landing_path):
    pq.write_table(make_arrow_table([], schemas.TRIP_SCHEMA), landing_path / JANUARY)
    outcomes = [
        bronze.ingest_month(warehouse, landing, "2024-01").outcome for _ in range(2)
    ]
    assert outcomes == ["loaded", "skipped"]
    assert warehouse.bronze.read().isEmpty()


def test_schema_evolution_handles_new_columns_and_case_type_and_order_changes(
    warehouse, landing, landing_path
):
    write_landing_files(landing_path, [make_trip(), make_trip("2024-03-05")])
    evolved_schema = with_column_types(
        schemas.TRIP_SCHEMA,
        vendorid="int",
        passenger_count="bigint",
        payment_type="double",
        district_fee="double",
    )
    table = make_arrow_table(
        [
            make_trip(
                "2024-02-05",
                vendorid=2,
                passenger_count=3,
                payment_type=2.0,
                district_fee=0.75,
            )
        ],
        evolved_schema,
    )
    table = table.select(table.column_names[::-1]).rename_columns(
        {"vendorid": "VendorID"}
    )
    pq.write_table(table, landing_path / FEBRUARY)

    bronze.ingest_files(warehouse, landing)
    assert warehouse.bronze.read(1).schema == schemas.BRONZE_SCHEMA
    assert set(warehouse.bronze.read(1).inputFiles()) < set(
        warehouse.bronze.read().inputFiles()
    )
    assert warehouse.bronze.read().drop("district_fee").schema == schemas.BRONZE_SCHEMA
    assert_same_rows(
        warehouse.bronze.read().select(
            "vendorid", "passenger_count", "payment_type", "airport_fee", "district_fee"
        ),
        [(1, 1.0, 1, 0.0, None), (2, 3.0, 2, 0.0, 0.75), (1, 1.0, 1, 0.0, None)],
    )
    assert [result.rows_added for result in silver.transform_files(warehouse)] == [
        1,
        1,
        1,
    ]


@pytest.mark.parametrize(
    ("column", "kind", "value"),
    [
        ("vendorid", "double", 1.5),
        ("passenger_count", "bigint", 2**53 + 1),
        ("fare_amount", "string", "ten"),
    ],
)
def test_rejects_entire_file_on_lossy_cast(
    warehouse, landing, landing_path, column, kind, value
):
    write_landing_files(
        landing_path,
        [make_trip(**{column: None}), make_trip(**{column: value})],
        with_column_types(schemas.TRIP_SCHEMA, **{column: kind}),
    )
    with pytest.raises(SchemaMismatch, match=f"{JANUARY}: {column}"):
        bronze.ingest_month(warehouse, landing, "2024-01")
    assert warehouse.bronze.current().number == 0


def test_silver_transforms_only_requested_month_and_skips_rerun(spark, warehouse):
    bronze.ingest_rows(warehouse, make_df(spark, make_three_month_trips()))
    assert silver.transform_month(warehouse, "2024-01") == LoadResult(
        JANUARY, "loaded", 1, rows_read=3, rows_added=2
    )
    assert silver.transform_month(warehouse, "2024-01") == LoadResult(
        JANUARY, "skipped", 1
    )
    silver_df = warehouse.silver.read()
    assert silver_df.schema == schemas.SILVER_SCHEMA
    assert (
        to_tuples(
            silver_df.selectExpr("_source_file", "_transformed_at >= _ingested_at")
        )
        == [(JANUARY, True)] * 2
    )


def test_silver_replaces_month_after_bronze_rollback_and_reload(spark, warehouse):
    bronze.ingest_rows(warehouse, make_df(spark, [make_trip(total_amount=1.0)]))
    silver.transform_files(warehouse)
    warehouse.bronze.rollback(0)
    bronze.ingest_rows(warehouse, make_df(spark, [make_trip(total_amount=2.0)]))
    assert silver.transform_month(warehouse, "2024-01").outcome == "replaced"
    assert to_tuples(warehouse.silver.read().select("total_amount")) == [(2.0,)]


def test_silver_warns_and_writes_nothing_for_month_missing_from_bronze(
    warehouse, caplog
):
    assert silver.transform_month(warehouse, "2024-01") == LoadResult(
        JANUARY, "missing", 0
    )
    assert JANUARY in caplog.text


def test_month_without_valid_trips_is_not_reprocessed(spark, warehouse):
    bronze.ingest_rows(warehouse, make_df(spark, [make_trip(fare_amount=0.0)]))
    assert [silver.transform_month(warehouse, "2024-01").outcome for _ in range(2)] == [
        "loaded",
        "skipped",
    ]


def test_transformed_at_never_precedes_ingested_at(spark):
    ingested_at = datetime(2030, 1, 1, 12)
    bronze_df = bronze.with_provenance(make_df(spark, [make_trip()]), ingested_at)
    silver_df = silver.silver_rows(bronze_df, transformed_at=datetime(2029, 1, 1))
    assert to_tuples(silver_df.select("_ingested_at", "_transformed_at")) == [
        (ingested_at, ingested_at)
    ]


def test_quarantine_and_silver_row_counts_sum_to_bronze(spark, warehouse):
    bronze.ingest_rows(warehouse, make_df(spark, make_three_month_trips()))
    silver.transform_files(warehouse)
    silver.quarantine_files(warehouse)
    assert {result.outcome for result in silver.quarantine_files(warehouse)} == {
        "skipped"
    }
    assert to_tuples(
        warehouse.quarantine.read(partitions=[JANUARY]).select("reasons")
    ) == [("fare_not_positive",)]
    assert warehouse.quarantine.read().count() + warehouse.silver.read().count() == len(
        make_three_month_trips()
    )
