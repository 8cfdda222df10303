SELECT source_file, stored_rows_before, current_rows, current_rows AS stored_rows_after,
    stored_rows_before - current_rows AS freed_rows
FROM (SELECT source_file, count(*) AS stored_rows_before FROM judged_rows GROUP BY 1)
JOIN (SELECT source_file, count(*) AS current_rows FROM latest_issues GROUP BY 1) USING (source_file)
