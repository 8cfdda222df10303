SELECT load_no AS version_no, 'append' AS operation, raw_rows AS rows_added,
    CAST(sum(raw_rows) OVER (ORDER BY load_no) AS BIGINT) AS total_rows, is_latest AS is_current
FROM file_counts
