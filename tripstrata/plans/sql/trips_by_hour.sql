SELECT pickup_hour, total_trips, avg_fare, avg_distance AS avg_trip_distance
FROM gold_rows WHERE gold_table = 'trips_by_hour' ORDER BY 1
