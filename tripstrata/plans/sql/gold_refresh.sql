SELECT gold_table, group_key, total_trips, total_revenue, avg_fare, avg_distance, avg_tip, avg_duration_minutes
FROM gold_rows
