SELECT source_file, reason, count(*) AS file_rows, count(*) FILTER (list_contains(reason_list, reason)) AS failing_rows,
    count(*) FILTER (reason_list = [reason]) AS sole_reason_rows
FROM (
    SELECT source_file, reason_list, unnest([
        'fare_missing', 'fare_not_positive', 'fare_too_high', 'distance_missing', 'distance_not_positive',
        'distance_too_long', 'passengers_missing', 'passengers_not_positive', 'pickup_missing', 'pickup_outside_month'
    ]) AS reason
    FROM rejections
)
GROUP BY source_file, reason
