SELECT run_no, pickup_date, count(*) AS total_trips, round(sum(total_amount), 2) AS total_revenue
FROM clean_trips JOIN file_counts USING (source_file), range(1, 4) runs (run_no)
WHERE (run_no = 3 OR NOT is_latest) AND if(
    run_no = 1,
    pickup_date BETWEEN DATE '2024-01-01' AND DATE '2024-10-31',
    pickup_date BETWEEN DATE '2023-12-15' AND DATE '2024-12-15'
)
GROUP BY ALL
