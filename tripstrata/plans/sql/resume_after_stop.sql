SELECT source_file, raw_rows AS bronze_rows, if(is_latest, 0, clean_rows) AS silver_rows_at_stop,
    clean_rows AS silver_rows, CAST(1 AS BIGINT) AS bronze_commits, clean_rows AS gold_trips
FROM file_counts
