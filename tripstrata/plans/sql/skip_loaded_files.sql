SELECT source_file, revision, count(*) AS offered_rows,
    if(row_number() OVER in_order = 1, 'loaded', 'skipped') AS outcome, first(count(*)) OVER in_order AS stored_rows
FROM judged_rows GROUP BY source_file, revision WINDOW in_order AS (PARTITION BY source_file ORDER BY revision)
