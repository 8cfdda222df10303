WITH calendar AS (
    SELECT pulocationid, CAST(unnest(generate_series(
        (SELECT min(pickup_date) FROM clean_trips), (SELECT max(pickup_date) FROM clean_trips), INTERVAL 1 DAY
    )) AS DATE) AS pickup_date
    FROM (SELECT DISTINCT pulocationid FROM clean_trips WHERE pulocationid IS NOT NULL)
)
SELECT pulocationid AS pickup_location_id, pickup_date, count(pickup) AS total_trips,
    count(pickup) - lag(count(pickup)) OVER (PARTITION BY pulocationid ORDER BY pickup_date) AS trips_vs_prev_day,
    avg(count(pickup)) OVER (PARTITION BY pulocationid ORDER BY pickup_date ROWS 6 PRECEDING) AS avg_trips_7d
FROM calendar LEFT JOIN clean_trips USING (pulocationid, pickup_date) GROUP BY pulocationid, pickup_date
