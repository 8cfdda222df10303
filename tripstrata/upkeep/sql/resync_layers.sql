WITH final AS (
    SELECT source_file, max(revision) > 0 AS is_reissued, count(*) AS held_rows,
        count(*) FILTER (sound AND month_offset = 0) AS kept_rows
    FROM latest_issues GROUP BY source_file
)
SELECT source_file,
    CASE WHEN raw_rows IS NULL THEN 'added' WHEN is_reissued THEN 'rebuilt' WHEN is_latest THEN 'removed' ELSE 'kept' END
        AS action,
    if(action = 'removed', 0, held_rows) AS bronze_rows, coalesce(clean_rows, 0) AS silver_rows_before,
    if(action = 'removed', 0, kept_rows) AS silver_rows_after, silver_rows_after AS gold_trips
FROM final LEFT JOIN file_counts USING (source_file)
