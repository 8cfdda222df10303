WITH months AS (
    SELECT pickup_month, date_trunc('month', pickup_date) AS first_day, count(*) AS trips, sum(trip_distance) AS miles,
        round(sum(total_amount), 2) AS revenue
    FROM clean_trips WHERE isfinite(total_amount) GROUP BY ALL
)
SELECT m.pickup_month, m.trips AS total_trips, m.miles AS total_miles, m.revenue AS total_revenue,
    (m.trips - b.trips) * b.revenue / b.trips AS volume_effect,
    m.trips * (m.miles / m.trips - b.miles / b.trips) * b.revenue / b.miles AS distance_effect,
    m.miles * (m.revenue / m.miles - b.revenue / b.miles) AS price_effect
FROM months m LEFT JOIN months b ON b.first_day + INTERVAL 1 MONTH = m.first_day
