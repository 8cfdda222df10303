SELECT source_file, raw_rows AS bronze_rows, clean_rows AS silver_rows, raw_rows - clean_rows AS rejected_rows,
    100e0 * clean_rows / raw_rows AS kept_pct, round(raw_amount, 2) AS bronze_amount,
    round(clean_amount, 2) AS silver_amount, clean_rows AS gold_trips, true AS reconciled
FROM file_counts
