SELECT range // 24 AS pickup_day_of_week, range % 24 AS pickup_hour, count(pickup) AS total_trips,
    100e0 * count(pickup) / nullif(sum(count(pickup)) OVER (PARTITION BY range // 24), 0) AS pct_of_weekday_trips,
    avg(fare_amount) AS avg_fare,
    60 * sum(trip_distance) FILTER (minutes BETWEEN 1 AND 180) / sum(minutes) FILTER (minutes BETWEEN 1 AND 180)
        AS speed_mph
FROM range(168) LEFT JOIN clean_trips ON range = (isodow(pickup) - 1) * 24 + hour(pickup) GROUP BY range
