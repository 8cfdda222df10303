SELECT pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, time_period, count(*) AS total_trips,
    quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.9) AS p90_minutes
FROM clean_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND minutes > 0 GROUP BY ALL
