SELECT group_key AS vendor_name, total_trips, avg_fare, avg_distance, avg_duration_minutes,
    if(avg_distance = 0, NULL, round(avg_fare / avg_distance, 2)) AS fare_per_mile, trip_share AS market_share_pct
FROM gold_rows WHERE gold_table = 'vendor_summary' ORDER BY 2 DESC, 1
