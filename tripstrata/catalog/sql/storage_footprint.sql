WITH files AS (
    SELECT table_id, warehouse_id, layer, current_snapshot_id, file_path, max(file_size_bytes) AS size
    FROM catalog_tables JOIN table_snapshots USING (table_id) JOIN manifest_entries USING (snapshot_id)
    WHERE entry_status = 'added' GROUP BY ALL
),
marked AS (
    SELECT *, EXISTS (FROM live_entries l WHERE l.tip = f.current_snapshot_id AND l.file_path = f.file_path) AS is_live
    FROM files f
)
SELECT warehouse_id, layer, count(*) AS stored_files, CAST(sum(size) AS BIGINT) AS stored_bytes,
    count(*) FILTER (is_live) AS live_files, CAST(sum(if(is_live, size, 0)) AS BIGINT) AS live_bytes,
    100e0 * (stored_bytes - live_bytes) / nullif(stored_bytes, 0) AS history_pct
FROM marked GROUP BY warehouse_id, layer
