SELECT pickup_month,
    row_number() OVER (PARTITION BY pickup_month ORDER BY count(*) DESC, pulocationid, dolocationid) AS route_rank,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, origin.zone_name AS pickup_zone,
    destination.zone_name AS dropoff_zone, count(*) AS total_trips, round(sum(total_amount), 2) AS total_revenue,
    avg(fare_amount) AS avg_fare
FROM clean_trips
LEFT JOIN taxi_zones origin ON origin.locationid = pulocationid
LEFT JOIN taxi_zones destination ON destination.locationid = dolocationid
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pickup_month, pulocationid, dolocationid, origin.zone_name, destination.zone_name QUALIFY route_rank <= 10
