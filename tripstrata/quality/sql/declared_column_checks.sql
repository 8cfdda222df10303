WITH cells AS (
    SELECT column_name, cell.kind, count(*) AS copies,
        if(cell.kind = 'DOUBLE' AND cell.text IN ('-nan', '-0.0'), cell.text[2:], cell.text) AS text
    FROM (
        UNPIVOT (SELECT {kind: typeof(COLUMNS(*)), text: CAST(COLUMNS(*) AS VARCHAR)} FROM raw_trips)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
    GROUP BY ALL
),
counted AS (
    SELECT check_id, sum(copies) FILTER (
        CASE check_kind
            WHEN 'not_null' THEN text IS NULL
            WHEN 'unique' THEN text IS NOT NULL AND copies > 1
            ELSE text IS NOT NULL AND len(list_filter(coalesce(accepted_values, []), lambda entry:
                if(kind = 'VARCHAR', entry = text,
                    regexp_full_match(entry, '-?[0-9]+(\.[0-9]+)?')
                    AND TRY_CAST(entry AS DOUBLE) = TRY_CAST(text AS DOUBLE))
            )) = 0
        END
    ) AS failing
    FROM column_checks JOIN cells USING (column_name) GROUP BY check_id
)
SELECT check_id, column_name, check_kind,
    CASE WHEN check_kind IN ('not_null', 'unique') AND column_type IS NOT NULL
        OR check_kind = 'accepted_values' AND column_type <> 'TIMESTAMP' THEN CAST(coalesce(failing, 0) AS BIGINT)
    END AS failing_rows,
    CASE WHEN failing_rows IS NULL THEN 'error' WHEN failing_rows = 0 THEN 'pass' ELSE 'fail' END AS verdict
FROM column_checks LEFT JOIN counted USING (check_id) LEFT JOIN (DESCRIBE raw_trips) USING (column_name)
