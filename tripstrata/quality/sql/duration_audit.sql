SELECT vendor_name,
    CASE WHEN dropoff IS NULL THEN 'missing' WHEN minutes < 0 THEN 'negative' WHEN minutes = 0 THEN 'zero'
        WHEN minutes < 1 THEN 'short' WHEN minutes <= 180 THEN 'normal' ELSE 'long' END AS duration_class,
    count(*) AS total_trips, 100e0 * count(*) / sum(count(*)) OVER (PARTITION BY vendor_name) AS pct_of_vendor_trips,
    avg(minutes) AS avg_minutes
FROM clean_trips GROUP BY 1, 2
