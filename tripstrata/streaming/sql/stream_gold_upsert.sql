SELECT pickup_date, payment_label AS payment_type, count(*) AS total_trips,
    round(sum(total_amount), 2) AS total_revenue,
    avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_trip_distance, avg(tip_amount) AS avg_tip
FROM clean_trips GROUP BY pickup_date, payment_label
