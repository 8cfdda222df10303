WITH days AS (SELECT * FROM gold_rows WHERE gold_table = 'daily_summary' AND reportable)
SELECT d.pickup_date, d.total_trips, d.total_revenue, d.avg_fare, d.avg_distance AS avg_trip_distance,
    CAST(d.total_trips - earlier.total_trips AS DOUBLE) AS trips_vs_prev_day,
    round(d.total_revenue - earlier.total_revenue, 2) AS revenue_vs_prev_day
FROM days d ASOF LEFT JOIN days earlier ON d.pickup_date > earlier.pickup_date ORDER BY 1
