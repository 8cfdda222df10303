SELECT CASE WHEN trip_distance > 20 THEN '20-100' WHEN trip_distance > 10 THEN '10-20'
        WHEN trip_distance > 5 THEN '5-10'
        WHEN trip_distance > 2 THEN '2-5' WHEN trip_distance > 1 THEN '1-2' ELSE '0-1' END AS distance_band,
    vendor_name, count(*) AS total_trips, avg(fare_amount) AS avg_fare,
    sum(fare_amount) / sum(trip_distance) AS fare_per_mile,
    100e0 * count(*) / sum(count(*)) OVER (PARTITION BY distance_band) AS market_share_pct
FROM clean_trips GROUP BY 1, 2
