SELECT group_key AS payment_type, total_trips, total_revenue, avg_tip
FROM gold_rows WHERE gold_table = 'trips_by_payment' ORDER BY 1
