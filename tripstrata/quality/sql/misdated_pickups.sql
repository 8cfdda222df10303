SELECT source_file,
    CASE WHEN pickup IS NULL THEN 'missing' WHEN month_offset < -1 THEN 'far_past'
        WHEN month_offset > 1 THEN 'far_future'
        WHEN month_offset = -1 THEN 'previous_month' ELSE 'next_month' END AS offset_kind,
    count(*) AS row_count, min(pickup) AS earliest_pickup, max(pickup) AS latest_pickup
FROM first_issues WHERE month_offset IS DISTINCT FROM 0 GROUP BY ALL
