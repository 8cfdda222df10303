SELECT locationid AS location_id, zone_name AS airport, direction, time_period, count(*) AS total_trips,
    round(sum(total_amount), 2) AS total_revenue, 100e0 * count(*) FILTER (ratecodeid = 2) / count(*) AS flat_fare_pct,
    round(sum(airport_fee), 2) AS airport_fees
FROM (
    SELECT *, 'from' AS direction, pulocationid AS locationid FROM clean_trips
    UNION ALL SELECT *, 'to', dolocationid FROM clean_trips
) JOIN taxi_zones USING (locationid)
WHERE service_zone = 'Airport' GROUP BY ALL
