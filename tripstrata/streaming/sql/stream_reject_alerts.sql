SELECT CAST(pickup AS DATE) AS pickup_date, vendor_name, count(*) AS total_rows,
    count(*) FILTER (NOT sound) AS rejected_rows, 100e0 * rejected_rows / total_rows AS rejected_pct
FROM first_issues WHERE month_offset = 0 GROUP BY 1, 2 HAVING total_rows >= 10 AND 4 * rejected_rows > total_rows
