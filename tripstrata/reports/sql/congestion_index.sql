WITH paced AS (
    SELECT *, count(*) OVER route < 10 AS is_thin, trip_distance * if(
        is_thin,
        quantile_cont(minutes / trip_distance, 0.1) OVER (PARTITION BY ceil(trip_distance)),
        quantile_cont(minutes / trip_distance, 0.1) OVER route
    ) AS free_minutes
    FROM clean_trips WHERE minutes BETWEEN 1 AND 180 AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    WINDOW route AS (PARTITION BY pulocationid, dolocationid)
)
SELECT if(isodow(pickup) < 6, 'weekday', 'weekend') AS day_kind, pickup_hour, count(*) AS total_trips,
    sum(minutes) / sum(free_minutes) AS travel_time_index, sum(minutes - free_minutes) / 60 AS delay_hours,
    count(*) FILTER (is_thin) AS thin_route_trips
FROM paced GROUP BY ALL
