SELECT time_period, coalesce(origin.borough, 'Unknown') AS pickup_borough,
    coalesce(destination.borough, 'Unknown') AS dropoff_borough, count(*) AS total_trips,
    round(sum(total_amount), 2) AS total_revenue,
    100e0 * count(*) / sum(count(*)) OVER (PARTITION BY time_period, pickup_borough) AS pct_of_origin_trips
FROM clean_trips
LEFT JOIN taxi_zones origin ON origin.locationid = pulocationid
LEFT JOIN taxi_zones destination ON destination.locationid = dolocationid
GROUP BY 1, 2, 3
