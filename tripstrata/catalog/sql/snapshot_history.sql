SELECT table_id, snapshot_id,
    row_number() OVER (PARTITION BY table_id ORDER BY sequence_number, snapshot_id) AS ordinal,
    strftime(epoch_ms(timestamp_ms), '%Y-%m-%d %H:%M:%S') AS committed_utc,
    coalesce(summary.operation, '?') AS operation,
    if(regexp_full_match(summary.added_records, '[0-9]{1,18}'), TRY_CAST(summary.added_records AS BIGINT), 0)
        AS rows_added,
    if(regexp_full_match(summary.total_records, '[0-9]{1,18}'), TRY_CAST(summary.total_records AS BIGINT), 0)
        AS total_rows,
    snapshot_id IS NOT DISTINCT FROM current_snapshot_id AS is_current
FROM table_snapshots LEFT JOIN catalog_tables USING (table_id)
