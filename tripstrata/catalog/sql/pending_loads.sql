WITH loaded AS (
    SELECT warehouse_id, source_file AS file_name, layer
    FROM catalog_tables JOIN live_entries ON tip = current_snapshot_id
)
SELECT warehouse_id, file_name, if(bool_or(layer = 'bronze'), 'silver', 'bronze') AS next_layer,
    row_number() OVER (PARTITION BY warehouse_id ORDER BY file_name) AS load_order
FROM listings LEFT JOIN loaded USING (warehouse_id, file_name) WHERE is_monthly
GROUP BY warehouse_id, file_name HAVING count(DISTINCT layer) FILTER (layer IN ('bronze', 'silver')) < 2
