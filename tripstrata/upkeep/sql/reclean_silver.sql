WITH judged_twice AS (
    SELECT source_file, total_amount, coalesce(sound AND month_offset = 0, false) AS was_clean, coalesce(
        fare_amount > 0 AND fare_amount <= 1000 AND trip_distance > 0 AND trip_distance <= 30
        AND passenger_count > 0 AND NOT isnan(passenger_count) AND month_offset = 0, false
    ) AS is_clean
    FROM first_issues
)
SELECT source_file, count(*) FILTER (was_clean) AS rows_before,
    count(*) FILTER (is_clean AND NOT was_clean) AS admitted_rows,
    count(*) FILTER (was_clean AND NOT is_clean) AS dropped_rows, count(*) FILTER (is_clean) AS rows_after,
    round(sum(total_amount) FILTER (was_clean), 2) AS revenue_before,
    round(sum(total_amount) FILTER (is_clean), 2) AS revenue_after, rows_after AS gold_trips
FROM judged_twice GROUP BY source_file
