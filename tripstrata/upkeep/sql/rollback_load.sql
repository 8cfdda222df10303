SELECT source_file, if(is_latest, 0, raw_rows) AS rows_after_rollback, raw_rows AS rows_in_undone_version,
    is_latest AS reloaded, raw_rows AS rows_at_end
FROM file_counts
