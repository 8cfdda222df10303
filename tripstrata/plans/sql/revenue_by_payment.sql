SELECT group_key AS payment_type, total_trips, total_revenue, avg_tip,
    round(100 * total_revenue / nullif(sum(total_revenue) OVER (), 0), 2) AS pct_of_total_revenue,
    trip_share AS pct_of_total_trips
FROM gold_rows WHERE gold_table = 'trips_by_payment' ORDER BY 3 DESC NULLS LAST, 1
