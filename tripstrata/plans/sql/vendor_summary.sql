SELECT group_key AS vendor_name, total_trips, avg_fare, avg_distance, avg_duration_minutes
FROM gold_rows WHERE gold_table = 'vendor_summary' ORDER BY 1
