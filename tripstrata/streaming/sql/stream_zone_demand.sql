SELECT pulocationid AS pickup_location_id, window_start, window_start + INTERVAL 60 MINUTE AS window_end,
    count(*) AS total_trips, sum(passenger_count) AS total_passengers
FROM (
    SELECT pulocationid, passenger_count,
        time_bucket(INTERVAL 30 MINUTE, pickup) - to_minutes(unnest([0, 30])) AS window_start
    FROM clean_trips WHERE pulocationid IS NOT NULL
)
GROUP BY pulocationid, window_start
