WITH pieces AS (
    SELECT service_date, greatest(pickup, CAST(service_date AS TIMESTAMP)) AS since,
        least(dropoff, CAST(service_date + 1 AS TIMESTAMP)) AS until
    FROM (
        SELECT pickup, dropoff, unnest([pickup_date, pickup_date + 1]) AS service_date
        FROM clean_trips WHERE minutes > 0 AND minutes <= 1440
    )
    WHERE since < until
),
levels AS (
    SELECT service_date, instant, sum(step) OVER (PARTITION BY service_date ORDER BY instant) AS under_way, length
    FROM (
        SELECT service_date, unnest([since, until]) AS instant, unnest([1, -1]) AS step,
            unnest([epoch_us(until) - epoch_us(since), 0]) AS length
        FROM pieces
    )
)
SELECT service_date, CAST(max(under_way) AS BIGINT) AS peak_trips,
    first(instant ORDER BY under_way DESC, instant) AS peak_at, sum(length) / 6e7 AS occupied_minutes
FROM levels GROUP BY service_date
