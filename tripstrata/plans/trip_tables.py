"""Register bronze and silver in the catalog so that SQL queries see exactly their current versions.

A table's data directory also contains superseded and uncommitted rows, so its subdirectories are registered as
partitions of a storage table and readers query a view of the current partitions. Replacing the view switches all
months atomically, and filters on ``_source_file`` still benefit from partition pruning.
"""

from __future__ import annotations

import zlib

from tripstrata.functions.quoting import name_sql, string_literal_sql
from tripstrata.sources.versioned import WRITE_ID, VersionedTable

TRIPS_VIEW = "trips"


def publish_table(table: VersionedTable, namespace: str) -> None:
    """Create or replace the ``<namespace>.trips`` view over a partitioned table's current version."""
    sql = table.spark.sql
    version = table.current()
    namespace = name_sql(namespace)
    columns_ddl = ", ".join(
        f"{name_sql(field.name)} {field.dataType.simpleString()}"
        for field in version.schema
    )
    storage_table = f"{namespace}.storage_{zlib.crc32(columns_ddl.encode()):08x}"
    sql(
        f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {string_literal_sql(f'{table.path}/catalog')}"
    )
    sql(
        f"CREATE TABLE IF NOT EXISTS {storage_table} ({columns_ddl}, {WRITE_ID} string) USING parquet "
        f"PARTITIONED BY ({WRITE_ID}, {table.partition_by}) LOCATION {string_literal_sql(table.data.path)} "
        f"COMMENT 'The rows of all versions. Query {TRIPS_VIEW} instead.'"
    )
    active_partitions = [
        (string_literal_sql(segment.write), string_literal_sql(segment.partition))
        for segment in version.segments
        if segment.rows
    ]
    if active_partitions:
        partition_specs = (
            f"PARTITION ({WRITE_ID} = {write_id}, {table.partition_by} = {value})"
            for write_id, value in active_partitions
        )
        sql(
            f"ALTER TABLE {storage_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
    active_keys_sql = (
        ", ".join(f"{write_id} || {value}" for write_id, value in active_partitions)
        or "NULL"
    )
    sql(
        f"CREATE OR REPLACE VIEW {namespace}.{TRIPS_VIEW} AS SELECT {', '.join(map(name_sql, version.schema.names))} "
        f"FROM {storage_table} WHERE {WRITE_ID} || {table.partition_by} IN ({active_keys_sql})"
    )
