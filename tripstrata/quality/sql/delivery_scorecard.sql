WITH files AS (
    SELECT source_file, count(*) AS file_rows,
        100e0 * count(*) FILTER ((sound AND month_offset = 0) IS NOT TRUE) / count(*) AS rejected_pct,
        day(last_day(CAST(substr(source_file, 17, 7) || '-01' AS DATE))) AS calendar_days,
        count(DISTINCT CAST(pickup AS DATE)) FILTER (sound AND month_offset = 0) AS busy_days
    FROM first_issues GROUP BY source_file
),
measured AS (
    SELECT source_file, file_rows, rejected_pct, calendar_days - busy_days AS empty_days,
        100 * (file_rows / calendar_days / lag(file_rows / calendar_days) OVER (ORDER BY source_file) - 1)
            AS volume_change_pct
    FROM files
)
SELECT *, concat_ws(',',
    CASE WHEN rejected_pct > 20 THEN 'many_rejects' END, CASE WHEN empty_days > 0 THEN 'empty_days' END,
    CASE WHEN abs(volume_change_pct) > 25 THEN 'volume_jump' END
) AS findings
FROM measured
