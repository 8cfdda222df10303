"""Spark analytics for monthly taxi trip files, using a medallion (bronze/silver/gold) architecture."""

__version__ = "0.1.0"
