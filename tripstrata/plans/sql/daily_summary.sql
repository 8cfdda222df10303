SELECT pickup_date, total_trips, total_revenue, avg_fare, avg_distance AS avg_trip_distance
FROM gold_rows WHERE gold_table = 'daily_summary' ORDER BY 1
