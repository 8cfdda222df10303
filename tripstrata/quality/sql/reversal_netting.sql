WITH reversals AS (
    SELECT (vendorid, pickup, dropoff, pulocationid, dolocationid, -total_amount) AS charge, count(*) AS refunds
    FROM first_issues WHERE fare_amount < 0 AND total_amount < 0 GROUP BY 1
),
charges AS (
    SELECT pickup_date, total_amount, (vendorid, pickup, dropoff, pulocationid, dolocationid, total_amount) AS charge,
        row_number() OVER (PARTITION BY charge) AS copy_no
    FROM clean_trips
)
SELECT pickup_date, count(*) AS total_trips, count(*) FILTER (copy_no <= refunds) AS cancelled_trips,
    round(coalesce(sum(total_amount), 0), 2) AS gross_revenue,
    round(coalesce(sum(total_amount) FILTER (copy_no > coalesce(refunds, 0)), 0), 2) AS net_revenue
FROM charges c LEFT JOIN reversals r ON c.charge IS NOT DISTINCT FROM r.charge GROUP BY pickup_date
