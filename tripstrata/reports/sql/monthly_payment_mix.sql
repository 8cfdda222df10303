WITH cells AS (
    SELECT pickup_month, payment_label, strftime(min(pickup_date) - INTERVAL 1 MONTH, '%Y-%m') AS month_before,
        count(*) AS total_trips, 100e0 * count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS share,
        100 * avg(CAST(tip_amount > 0 AS INTEGER)) FILTER (NOT isnan(tip_amount)) AS tipped_pct,
        100 * sum(tip_amount) FILTER (NOT isnan(tip_amount)) / sum(fare_amount) FILTER (NOT isnan(tip_amount))
            AS tip_pct_of_fare
    FROM clean_trips GROUP BY 1, 2
)
SELECT c.pickup_month, c.payment_label AS payment_type, c.total_trips, c.share AS pct_of_month_trips,
    CASE WHEN c.month_before IN (SELECT pickup_month FROM cells) THEN coalesce(earlier.share, 0) END AS prev_month_pct,
    c.tipped_pct, c.tip_pct_of_fare
FROM cells c
LEFT JOIN cells earlier ON earlier.pickup_month = c.month_before AND earlier.payment_label = c.payment_label
