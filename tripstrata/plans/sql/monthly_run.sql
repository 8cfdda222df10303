WITH reports (gold_table, report) AS (VALUES
    ('trips_by_hour', 'peak_hours'), ('trips_by_payment', 'revenue_by_payment'),
    ('vendor_summary', 'vendor_comparison'), ('daily_summary', 'weekly_trends')
),
relations AS (SELECT gold_table, unnest([gold_table, 'stg_' || gold_table, report]) AS relation_name FROM reports)
SELECT relation_name, count(total_trips) AS row_count, CAST(coalesce(sum(total_trips), 0) AS BIGINT) AS total_trips
FROM relations r LEFT JOIN gold_rows g ON g.gold_table = r.gold_table AND (reportable OR relation_name = r.gold_table)
GROUP BY relation_name
UNION ALL SELECT 'bronze', count(*), count(*) FROM raw_trips
UNION ALL SELECT 'silver', count(*), count(*) FROM clean_trips
