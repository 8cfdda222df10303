SELECT vendor_name, payment_label AS payment_type, count(*) AS paid_trips, count(*) FILTER (NOT sound) AS dropped_trips,
    100e0 * dropped_trips / paid_trips AS dropped_pct, round(sum(total_amount), 2) AS paid_revenue,
    round(sum(total_amount) FILTER (NOT sound), 2) AS dropped_revenue
FROM first_issues
WHERE month_offset = 0 AND fare_amount > 0 AND fare_amount <= 500 AND trip_distance > 0 AND trip_distance <= 100
    AND NOT isnan(fare_amount + trip_distance)
GROUP BY vendor_name, payment_label
