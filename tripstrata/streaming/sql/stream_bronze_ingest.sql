SELECT * EXCLUDE (source_file), source_file AS _source_file FROM raw_trips
