WITH days AS (
    SELECT pulocationid, pickup_date, count(*) AS trips FROM clean_trips WHERE pulocationid IS NOT NULL GROUP BY ALL
)
SELECT d.pulocationid AS pickup_location_id, d.pickup_date, d.trips AS total_trips,
    coalesce(sum(earlier.trips), 0) / 4 AS usual_trips
FROM days d
LEFT JOIN days earlier
    ON earlier.pulocationid = d.pulocationid AND d.pickup_date - earlier.pickup_date IN (7, 14, 21, 28)
WHERE d.pickup_date >= (SELECT min(pickup_date) + 28 FROM clean_trips)
GROUP BY 1, 2, 3 HAVING total_trips >= 5 AND total_trips > 3 * usual_trips
