WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips,
        list(fare_amount ORDER BY fare_amount)[(count(*) + 1) // 2] AS median_fare
    FROM clean_trips GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT pickup AS pickup_datetime, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
    trip_distance, fare_amount, route_trips, median_fare, if(fare_amount > median_fare, 'high', 'low') AS outlier_kind
FROM clean_trips JOIN routes USING (pulocationid, dolocationid)
WHERE fare_amount > 2 * median_fare OR fare_amount < median_fare / 2
