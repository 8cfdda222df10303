SELECT v.load_no AS version_no, f.source_file, f.raw_rows AS row_count, round(f.raw_amount, 2) AS billed_amount,
    f.latest_pickup
FROM file_counts v JOIN file_counts f ON f.load_no <= v.load_no
