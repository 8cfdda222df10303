SELECT table_id, source_file, count(*) AS live_files, count(*) FILTER (file_size_bytes < 33554432) AS small_files,
    CAST(sum(record_count) FILTER (file_size_bytes < 33554432) AS BIGINT) AS small_records,
    CAST(sum(file_size_bytes) FILTER (file_size_bytes < 33554432) AS BIGINT) AS small_bytes,
    CAST(greatest(1, ceil(small_bytes / 134217728)) AS BIGINT) AS target_files
FROM catalog_tables JOIN live_entries ON tip = current_snapshot_id GROUP BY 1, 2 HAVING small_files >= 2
