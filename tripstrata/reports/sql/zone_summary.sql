WITH starts AS (
    SELECT pulocationid AS locationid, count(*) AS started, round(sum(total_amount), 2) AS total_revenue
    FROM clean_trips WHERE pulocationid IS NOT NULL GROUP BY 1
),
ends AS (
    SELECT dolocationid AS locationid, count(*) AS ended FROM clean_trips WHERE dolocationid IS NOT NULL GROUP BY 1
)
SELECT locationid AS location_id, borough, zone_name, coalesce(started, 0) AS pickups, coalesce(ended, 0) AS dropoffs,
    dropoffs - pickups AS net_inflow, total_revenue, 100e0 * pickups / sum(started) OVER () AS pct_of_pickups
FROM taxi_zones FULL JOIN starts USING (locationid) FULL JOIN ends USING (locationid)
