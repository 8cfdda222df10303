WITH cells AS (
    SELECT source_file, column_name, if(isfinite(cell[1]), cell[1], NULL) AS value
    FROM (
        UNPIVOT (
            SELECT source_file, [CAST(COLUMNS(
                * EXCLUDE (source_file, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag)
            ) AS DOUBLE)]
            FROM raw_trips
        ) ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE cell
    )
)
SELECT source_file, column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
    count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
    count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM cells GROUP BY ALL
