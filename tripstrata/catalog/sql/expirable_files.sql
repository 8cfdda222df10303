WITH kept AS (
    SELECT table_id, current_snapshot_id AS tip FROM catalog_tables
    UNION SELECT table_id, snapshot_id FROM table_snapshots
        QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY sequence_number DESC, snapshot_id DESC) <= 3
)
SELECT table_id, file_path, max(record_count) AS record_count, max(file_size_bytes) AS file_size_bytes
FROM catalog_tables JOIN table_snapshots USING (table_id) JOIN manifest_entries USING (snapshot_id)
ANTI JOIN (SELECT table_id, file_path FROM kept JOIN live_entries USING (tip)) USING (table_id, file_path)
WHERE entry_status = 'added' GROUP BY ALL
