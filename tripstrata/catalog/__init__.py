"""Table history and maintenance reports across warehouses, using only the catalog's metadata tables."""
