WITH RECURSIVE flows AS (
    SELECT pulocationid, dolocationid, count(*) AS trips FROM clean_trips WHERE pulocationid <> dolocationid
    GROUP BY ALL
),
links AS (
    SELECT pulocationid AS location_id, first(dolocationid ORDER BY trips DESC, dolocationid) AS main_destination_id
    FROM flows GROUP BY 1
),
neighbours (one, other) AS (SELECT * FROM links UNION SELECT main_destination_id, location_id FROM links),
connected (location_id, member) AS (
    SELECT DISTINCT id, id FROM (SELECT unnest([pulocationid, dolocationid]) AS id FROM flows)
    UNION SELECT location_id, other FROM connected JOIN neighbours ON one = member
)
SELECT location_id, main_destination_id, min(member) AS catchment_id, count(*) AS catchment_zones
FROM connected LEFT JOIN links USING (location_id) GROUP BY ALL
