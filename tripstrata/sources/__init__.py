"""Data sources and storage: input tables, landing folders and versioned Parquet tables."""
