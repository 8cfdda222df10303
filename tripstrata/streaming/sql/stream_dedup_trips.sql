SELECT DISTINCT * EXCLUDE (source_file) FROM raw_trips
