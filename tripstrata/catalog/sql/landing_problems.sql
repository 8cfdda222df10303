SELECT warehouse_id, file_name, min(size_bytes) AS least_bytes, max(size_bytes) AS greatest_bytes,
    max(modified_at) AS last_modified_at,
    CASE
        WHEN is_monthly THEN
            CASE WHEN greatest_bytes <= 0 THEN 'empty' WHEN count(DISTINCT size_bytes) > 1 THEN 'changed_size' END
        WHEN regexp_full_match(file_name, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet\.part') THEN 'unfinished'
        WHEN contains(lower(file_name), 'yellow_tripdata_') THEN 'misnamed'
        ELSE 'stray'
    END AS problem
FROM listings GROUP BY warehouse_id, file_name, is_monthly HAVING problem IS NOT NULL
