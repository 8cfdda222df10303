WITH sides AS (
    SELECT pickup_date, total_amount, false AS is_new FROM clean_trips
    UNION ALL SELECT CAST(pickup AS DATE), total_amount, true FROM latest_issues WHERE sound AND month_offset = 0
)
SELECT pickup_date, count(*) FILTER (NOT is_new) AS old_trips, count(*) FILTER (is_new) AS new_trips,
    round(sum(total_amount) FILTER (NOT is_new), 2) AS old_revenue,
    round(sum(total_amount) FILTER (is_new), 2) AS new_revenue,
    CASE WHEN old_trips = 0 THEN 'insert' WHEN new_trips = 0 THEN 'delete'
        WHEN old_trips <> new_trips OR old_revenue IS DISTINCT FROM new_revenue THEN 'update' ELSE 'keep'
    END AS change_kind
FROM sides GROUP BY pickup_date
