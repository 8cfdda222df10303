WITH visible AS (
    SELECT unnest(['loaded', 'uncommitted', 'rolled_back']) AS stage, * FROM first_issues
    UNION ALL
    SELECT 'restated', * FROM latest_issues
)
SELECT stage, layer, source_file, count(*) AS row_count, round(sum(total_amount), 2) AS billed_amount
FROM visible, (VALUES ('bronze'), ('silver')) layers (layer)
WHERE layer = 'bronze' OR sound AND month_offset = 0
GROUP BY ALL
