-- Keys and counts of a grouped table cannot be null or repeated, so only two tests depend on the data.
WITH views (model_name, key_name) AS (VALUES
    ('stg_trips_by_hour', 'pickup_hour'), ('stg_trips_by_payment', NULL), ('stg_vendor_summary', NULL),
    ('stg_daily_summary', 'pickup_date'), ('peak_hours', 'pickup_hour'), ('revenue_by_payment', 'payment_type'),
    ('vendor_comparison', 'vendor_name'), ('weekly_trends', 'pickup_date')
),
tests (model_name, column_name, test_name, failures) AS (
    SELECT model_name, 'total_trips', 'not_null', 0 FROM views
    UNION ALL SELECT model_name, key_name, unnest(['not_null', 'unique']), 0 FROM views WHERE key_name IS NOT NULL
    UNION ALL SELECT 'stg_daily_summary', 'avg_fare', 'not_null', 0
    UNION ALL SELECT 'stg_trips_by_payment', 'payment_type', 'accepted_values', 0
    UNION ALL SELECT 'peak_hours', 'time_period', 'accepted_values', 0
    UNION ALL SELECT 'stg_daily_summary', 'total_revenue', 'not_null', count(*)
        FROM gold_rows WHERE gold_table = 'daily_summary' AND reportable AND total_revenue IS NULL
    UNION ALL SELECT 'stg_vendor_summary', 'vendor_name', 'accepted_values', count(*)
        FROM gold_rows WHERE gold_table = 'vendor_summary' AND group_key = 'Unknown'
)
SELECT *, failures = 0 AS passed FROM tests
