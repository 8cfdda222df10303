"""Helpers for safely embedding identifiers and literals in SQL strings and query plans."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_sql(name: str) -> str:
    """Quote a column or database identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal_sql(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_literal(values: list, array_type: str) -> Column:
    """Build an array literal from one JSON string, to avoid passing it to Spark element by element."""
    return F.from_json(F.lit(json.dumps(values)), array_type)
