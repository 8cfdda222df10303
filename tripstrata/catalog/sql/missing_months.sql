WITH landed AS (
    SELECT DISTINCT warehouse_id, CAST(substr(file_name, 17, 7) || '-01' AS DATE) AS covered
    FROM listings WHERE is_monthly
)
SELECT a.warehouse_id, strftime(a.covered + INTERVAL 1 MONTH, '%Y-%m') AS first_missing,
    strftime(min(b.covered) - INTERVAL 1 MONTH, '%Y-%m') AS last_missing,
    date_diff('month', a.covered, min(b.covered)) - 1 AS missing_months
FROM landed a JOIN landed b ON a.warehouse_id = b.warehouse_id AND a.covered < b.covered
GROUP BY a.warehouse_id, a.covered HAVING missing_months > 0
