"""Warehouse maintenance: table history, corrections to monthly data, compaction and version expiry."""
