SELECT count(*) AS versions, arg_min(raw_rows, load_no) AS first_total, CAST(sum(raw_rows) AS BIGINT) AS current_total,
    current_total AS largest_total, CAST(0 AS BIGINT) AS rollbacks
FROM file_counts HAVING versions > 1
