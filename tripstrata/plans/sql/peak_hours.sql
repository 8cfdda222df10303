SELECT pickup_hour, total_trips, avg_fare, avg_distance AS avg_trip_distance, trip_share AS pct_of_daily_trips,
    time_period
FROM gold_rows WHERE gold_table = 'trips_by_hour' ORDER BY 2 DESC, 1
