WITH observations AS (
    SELECT CAST(date_trunc('month', pickup) AS DATE) AS month,
        unnest(['fare_amount', 'trip_distance', 'tip_amount']) AS measure_name,
        unnest([fare_amount, trip_distance, tip_amount]) AS value
    FROM clean_trips
),
sides AS (
    SELECT measure_name, value, unnest([month, month + INTERVAL 1 MONTH]) AS compared, unnest([1, 0]) AS own
    FROM observations WHERE NOT isnan(value)
),
shares AS (
    SELECT measure_name, compared, sum(own) OVER whole AS own_count, sum(1 - own) OVER whole AS other_count,
        sum(own) OVER up_to / own_count - sum(1 - own) OVER up_to / other_count AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY measure_name, compared), up_to AS (PARTITION BY measure_name, compared ORDER BY value)
)
SELECT measure_name, strftime(compared, '%Y-%m') AS pickup_month, CAST(own_count AS BIGINT) AS value_count,
    CAST(other_count AS BIGINT) AS previous_count, max(abs(gap)) AS max_share_gap
FROM shares WHERE own_count > 0 AND other_count > 0 GROUP BY ALL
