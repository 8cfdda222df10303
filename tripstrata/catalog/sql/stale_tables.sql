WITH changes AS (
    SELECT tip, make_timestamp(max(timestamp_ms) * 1000) AS changed_at
    FROM ancestry JOIN table_snapshots USING (snapshot_id)
    WHERE summary.operation IS DISTINCT FROM 'replace' GROUP BY tip
),
dated AS (SELECT t.*, changed_at FROM catalog_tables t LEFT JOIN changes ON tip = current_snapshot_id)
SELECT t.table_id, t.warehouse_id, t.layer, t.table_name, t.changed_at, max(u.changed_at) AS upstream_changed_at,
    (epoch_us(upstream_changed_at) - epoch_us(t.changed_at)) / 36e8 AS hours_behind
FROM dated t JOIN dated u
    ON u.warehouse_id = t.warehouse_id
    AND u.layer = CASE t.layer WHEN 'silver' THEN 'bronze' WHEN 'gold' THEN 'silver' END
WHERE u.changed_at > coalesce(t.changed_at, '-infinity')
GROUP BY t.table_id, t.warehouse_id, t.layer, t.table_name, t.changed_at
