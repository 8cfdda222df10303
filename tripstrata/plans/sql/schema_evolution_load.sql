SELECT * EXCLUDE (source_file), source_file AS _source_file
FROM (
    SELECT * FROM raw_trips
    UNION ALL BY NAME SELECT * FROM evolved_trips WHERE source_file NOT IN (SELECT source_file FROM raw_trips)
)
