SELECT vendorid, lag(pickup) OVER (PARTITION BY vendorid ORDER BY pickup) AS gap_start, pickup AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 6e7 AS gap_minutes
FROM (SELECT DISTINCT vendorid, pickup FROM first_issues WHERE vendorid IS NOT NULL AND month_offset = 0)
QUALIFY gap_minutes > 60
