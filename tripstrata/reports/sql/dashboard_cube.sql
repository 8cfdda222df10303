SELECT coalesce(c.pickup_month, 'All') AS pickup_month, coalesce(c.time_period, 'All') AS time_period,
    coalesce(c.vendor_name, 'All') AS vendor_name, coalesce(payment_label, 'All') AS payment_type,
    count(*) AS total_trips, round(sum(total_amount), 2) AS total_revenue, avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_trip_distance
FROM clean_trips c GROUP BY CUBE (c.pickup_month, c.time_period, c.vendor_name, payment_label) HAVING count(*) > 0
