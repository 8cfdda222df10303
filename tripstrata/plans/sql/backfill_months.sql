WITH added AS (
    SELECT run_month, coalesce(raw_rows, 0) AS bronze_added, coalesce(clean_rows, 0) AS silver_added, clean_amount
    FROM (SELECT printf('2024-%02d', range) AS run_month FROM range(1, 11))
    LEFT JOIN file_counts ON substr(source_file, 17, 7) = run_month
)
SELECT run_month, bronze_added, silver_added,
    CAST(sum(bronze_added) OVER to_date AS BIGINT) AS bronze_total,
    CAST(sum(silver_added) OVER to_date AS BIGINT) AS silver_total,
    round(sum(clean_amount) OVER to_date, 2) AS revenue_to_date
FROM added WINDOW to_date AS (ORDER BY run_month)
