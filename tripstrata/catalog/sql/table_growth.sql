WITH totals AS (
    SELECT *, if(regexp_full_match(summary.total_records, '[0-9]{1,18}'), TRY_CAST(summary.total_records AS BIGINT), 0)
        AS total
    FROM table_snapshots
)
SELECT table_id, count(*) AS snapshot_count,
    first(snapshot_id ORDER BY sequence_number, snapshot_id) AS first_snapshot_id,
    first(total ORDER BY sequence_number, snapshot_id) AS first_total,
    last(total ORDER BY sequence_number, snapshot_id) AS last_total,
    coalesce(current_snapshot_id <> last(snapshot_id ORDER BY sequence_number, snapshot_id), false) AS rolled_back,
    max(total) FILTER (snapshot_id = current_snapshot_id) AS current_total
FROM catalog_tables JOIN totals USING (table_id) GROUP BY table_id, current_snapshot_id HAVING count(*) >= 2
