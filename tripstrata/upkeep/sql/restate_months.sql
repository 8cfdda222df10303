SELECT source_file, revision, count(*) AS bronze_rows, count(*) FILTER (sound AND month_offset = 0) AS silver_rows,
    round(sum(total_amount) FILTER (sound AND month_offset = 0), 2) AS total_revenue
FROM latest_issues GROUP BY source_file, revision
