WITH logged AS (
    SELECT s.*,
        try_cast(regexp_extract(summary.total_records, '^[0-9]{1,18}$') AS BIGINT) AS logged_total,
        try_cast(regexp_extract(summary.added_records, '^[0-9]{1,18}$') AS BIGINT) AS logged_added,
        try_cast(regexp_extract(summary.deleted_records, '^[0-9]{1,18}$') AS BIGINT) AS logged_deleted,
        coalesce(added, 0) AS added, coalesce(deleted, 0) AS deleted
    FROM table_snapshots s LEFT JOIN (
        SELECT snapshot_id, sum(record_count) FILTER (entry_status = 'added') AS added,
            sum(record_count) FILTER (entry_status = 'deleted') AS deleted
        FROM manifest_entries GROUP BY snapshot_id
    ) USING (snapshot_id)
)
SELECT s.table_id, s.snapshot_id, concat_ws(',',
    CASE WHEN s.parent_snapshot_id IS NOT NULL AND p.snapshot_id IS NULL THEN 'lost_parent' END,
    CASE WHEN p.table_id <> s.table_id THEN 'foreign_parent' END,
    CASE WHEN p.timestamp_ms > s.timestamp_ms THEN 'older_than_parent' END,
    CASE WHEN s.logged_total IS NULL THEN 'unreadable_total' END,
    CASE WHEN s.logged_added <> s.added THEN 'wrong_added' END,
    CASE WHEN s.logged_deleted <> s.deleted THEN 'wrong_deleted' END,
    CASE WHEN s.logged_total - s.added + s.deleted <> if(s.parent_snapshot_id IS NULL, 0, p.logged_total)
        THEN 'wrong_total' END
) AS findings
FROM logged s LEFT JOIN logged p ON p.snapshot_id = s.parent_snapshot_id WHERE findings <> ''
