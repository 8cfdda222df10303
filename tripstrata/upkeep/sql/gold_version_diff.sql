SELECT payment_label AS payment_type, count(*) FILTER (NOT is_latest) AS trips_before, count(*) AS trips_after,
    trips_after - trips_before AS trips_change, round(sum(total_amount) FILTER (NOT is_latest), 2) AS revenue_before,
    round(sum(total_amount), 2) AS revenue_after,
    round(coalesce(revenue_after, 0) - coalesce(revenue_before, 0), 2) AS revenue_change
FROM clean_trips JOIN file_counts USING (source_file) GROUP BY payment_label
