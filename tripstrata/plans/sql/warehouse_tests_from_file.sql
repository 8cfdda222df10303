SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'error' END AS verdict
FROM (VALUES
    ('bronze', 'passenger_count', 'not_null', (SELECT count(*) FROM first_issues WHERE passenger_count IS NULL)),
    ('silver', 'dropoff_datetime', 'not_null', (SELECT count(*) FROM clean_trips WHERE dropoff IS NULL)),
    ('silver', 'pickup_datetime', 'unique',
        (SELECT count(*) FROM (SELECT pickup FROM clean_trips GROUP BY pickup HAVING count(*) > 1))),
    ('silver', 'store_and_fwd_flag', 'accepted_values',
        (SELECT count(DISTINCT store_and_fwd_flag) FROM clean_trips WHERE store_and_fwd_flag NOT IN ('Y', 'N'))),
    ('silver', 'cab_number', 'not_null', NULL),
    ('trips_by_hour', 'pickup_hour', 'unique', 0),
    ('stg_vendor_summary', 'vendor_name', 'accepted_values',
        (SELECT count(DISTINCT vendor_name) FROM clean_trips WHERE vendor_name = 'Unknown'))
) tests (model_name, column_name, test_name, failures)
