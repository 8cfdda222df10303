WITH traced AS (
    SELECT tip AS snapshot_id, count(*) AS ancestry_size,
        max(a.snapshot_id) FILTER (parent.snapshot_id IS NULL) AS root_snapshot_id
    FROM ancestry a LEFT JOIN table_snapshots parent ON parent.snapshot_id = a.parent_snapshot_id GROUP BY tip
),
current_lines AS (SELECT table_id, snapshot_id, tip FROM catalog_tables JOIN ancestry ON tip = current_snapshot_id)
SELECT snapshot_id, table_id, ancestry_size, root_snapshot_id, tip IS NOT NULL AS in_current_line
FROM table_snapshots JOIN traced USING (snapshot_id) LEFT JOIN current_lines USING (table_id, snapshot_id)
