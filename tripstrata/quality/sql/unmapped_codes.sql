SELECT column_name, raw_code, count(*) AS total_trips, min(source_file) AS first_file, max(source_file) AS last_file
FROM (
    SELECT 'vendorid' AS column_name, vendorid AS raw_code, source_file FROM clean_trips WHERE vendor_name = 'Unknown'
    UNION ALL SELECT 'payment_type', payment_type, source_file
        FROM clean_trips WHERE payment_type IS NULL OR payment_type NOT BETWEEN 1 AND 6
    UNION ALL SELECT 'pulocationid', pulocationid, source_file
        FROM clean_trips ANTI JOIN taxi_zones ON locationid = pulocationid
    UNION ALL SELECT 'dolocationid', dolocationid, source_file
        FROM clean_trips ANTI JOIN taxi_zones ON locationid = dolocationid
)
GROUP BY ALL
