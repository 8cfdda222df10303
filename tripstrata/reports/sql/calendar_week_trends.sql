WITH weeks AS (
    SELECT CAST(date_trunc('week', pickup) AS DATE) AS week_start, count(DISTINCT pickup_date) AS active_days,
        count(*) AS total_trips, round(sum(total_amount), 2) AS total_revenue
    FROM clean_trips GROUP BY 1
)
SELECT w.*, w.total_trips - earlier.total_trips AS trips_vs_prev_week,
    round(w.total_revenue - earlier.total_revenue, 2) AS revenue_vs_prev_week
FROM weeks w LEFT JOIN weeks earlier ON earlier.week_start = w.week_start - 7
