"""Schema definitions for the input, bronze and silver tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
WALL_CLOCK = TimestampNTZType()


def _make_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


# Schema of a monthly trip file.
TRIP_SCHEMA = _make_schema(
    vendorid=LONG,
    tpep_pickup_datetime=WALL_CLOCK,
    tpep_dropoff_datetime=WALL_CLOCK,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    ratecodeid=DOUBLE,
    store_and_fwd_flag=TEXT,
    pulocationid=LONG,
    dolocationid=LONG,
    payment_type=LONG,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

# The charges that add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Charges present only in newer files. The bronze schema evolves to include them when the first such file is loaded.
OPTIONAL_CHARGE_COLUMNS = ("district_fee",)

# Trips have no ID, so these columns form the natural key.
RIDE_KEY = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
)
RIDE_DETAIL_COLUMNS = tuple(name for name in TRIP_COLUMNS if name not in RIDE_KEY)

# The origin and destination zones of a silver trip.
ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")

# Raw trips from any number of files, each tagged with its source file name.
RAW_SCHEMA = _concat_schemas(_make_schema(source_file=TEXT), TRIP_SCHEMA)

QUARANTINE_SCHEMA = _concat_schemas(RAW_SCHEMA, _make_schema(reasons=TEXT))

PROVENANCE_SCHEMA = _make_schema(_source_file=TEXT, _ingested_at=WALL_CLOCK)
BRONZE_SCHEMA = _concat_schemas(TRIP_SCHEMA, PROVENANCE_SCHEMA)

SILVER_SCHEMA = _concat_schemas(
    _make_schema(
        vendor_name=TEXT,
        pickup_datetime=WALL_CLOCK,
        dropoff_datetime=WALL_CLOCK,
        pickup_hour=LONG,
        pickup_day_of_week=LONG,
        passenger_count=DOUBLE,
        trip_distance=DOUBLE,
        trip_duration_minutes=DOUBLE,
        pickup_location_id=LONG,
        dropoff_location_id=LONG,
        ratecode_id=DOUBLE,
        store_and_fwd_flag=TEXT,
        **dict.fromkeys(CHARGE_COLUMNS, DOUBLE),
        total_amount=DOUBLE,
        payment_type=TEXT,
    ),
    PROVENANCE_SCHEMA,
    _make_schema(_transformed_at=WALL_CLOCK),
)

# Input table schemas. evolved_trips is intentionally omitted: its schema is inferred from its files.
INPUT_SCHEMAS = {
    "raw_trips": RAW_SCHEMA,
    "reissued_trips": _concat_schemas(
        _make_schema(source_file=TEXT, revision=LONG), TRIP_SCHEMA
    ),
    "taxi_zones": _make_schema(
        locationid=LONG, borough=TEXT, zone_name=TEXT, service_zone=TEXT
    ),
    "column_checks": _make_schema(
        check_id=LONG,
        column_name=TEXT,
        check_kind=TEXT,
        accepted_values=ArrayType(TEXT),
    ),
    "catalog_tables": _make_schema(
        table_id=LONG,
        warehouse_id=LONG,
        layer=TEXT,
        table_name=TEXT,
        current_snapshot_id=LONG,
    ),
    "table_snapshots": _make_schema(
        snapshot_id=LONG,
        table_id=LONG,
        parent_snapshot_id=LONG,
        sequence_number=LONG,
        timestamp_ms=LONG,
        summary=_make_schema(
            operation=TEXT, added_records=TEXT, deleted_records=TEXT, total_records=TEXT
        ),
    ),
    "manifest_entries": _make_schema(
        snapshot_id=LONG,
        entry_status=TEXT,
        file_path=TEXT,
        source_file=TEXT,
        record_count=LONG,
        file_size_bytes=LONG,
    ),
    "landing_files": _make_schema(
        warehouse_id=LONG, file_name=TEXT, size_bytes=LONG, modified_at=WALL_CLOCK
    ),
}
