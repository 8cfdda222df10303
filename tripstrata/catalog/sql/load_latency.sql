WITH additions AS (
    SELECT warehouse_id, source_file AS file_name, layer, make_timestamp(timestamp_ms * 1000) AS committed_at
    FROM catalog_tables JOIN table_snapshots USING (table_id) JOIN manifest_entries USING (snapshot_id)
    WHERE entry_status = 'added'
), loaded AS (
    SELECT warehouse_id, source_file AS file_name, list(layer) AS layers
    FROM catalog_tables JOIN live_entries ON tip = current_snapshot_id GROUP BY ALL
)
SELECT warehouse_id, file_name, min(modified_at) AS landed_at,
    min(committed_at) FILTER (layer = 'bronze') AS bronze_at, min(committed_at) FILTER (layer = 'silver') AS silver_at,
    (epoch_us(bronze_at) - epoch_us(landed_at)) / 6e7 AS minutes_to_bronze,
    (epoch_us(silver_at) - epoch_us(bronze_at)) / 6e7 AS minutes_to_silver,
    coalesce(bool_or('bronze' IN layers), false) AS in_bronze, coalesce(bool_or('silver' IN layers), false) AS in_silver
FROM listings LEFT JOIN additions USING (warehouse_id, file_name) LEFT JOIN loaded USING (warehouse_id, file_name)
WHERE is_monthly GROUP BY warehouse_id, file_name
