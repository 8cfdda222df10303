SELECT gold_table, group_key, total_trips, total_revenue, fare / 100 AS avg_fare, distance / 100 AS avg_distance,
    tip / 100 AS avg_tip, duration / 100 AS avg_duration_minutes
FROM summary_means
