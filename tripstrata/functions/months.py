"""Helpers for ``YYYY-MM`` month strings and monthly trip file names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstrata.functions.times import month_label

# Monthly files are named yellow_tripdata_YYYY-MM.parquet, with a .part suffix while downloading.
FILE_PREFIX = "yellow_tripdata_"
FILE_SUFFIX = ".parquet"
PARTIAL_FILE_SUFFIX = ".part"

MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"
FILE_PATTERN = FILE_PREFIX + MONTH_PATTERN + re.escape(FILE_SUFFIX)
FILE_GLOB = FILE_PREFIX + "[0-9][0-9][0-9][0-9]-{0[1-9],1[0-2]}" + FILE_SUFFIX
MONTH_LENGTH = len("YYYY-MM")
FILE_NAME_LENGTH = len(FILE_PREFIX) + MONTH_LENGTH + len(FILE_SUFFIX)


def checked_month(month: str) -> str:
    """Validate and return a ``YYYY-MM`` month, raising ``ValueError`` if it is malformed."""
    if not re.fullmatch(MONTH_PATTERN, month):
        raise ValueError(f"expected a month as YYYY-MM, got {month!r}")
    return month


def file_of_month(month: str) -> str:
    """Return the trip file name for a month."""
    return FILE_PREFIX + checked_month(month) + FILE_SUFFIX


def month_of_file(name: str) -> str:
    """Parse the month from a trip file name."""
    return checked_month(name.removeprefix(FILE_PREFIX).removesuffix(FILE_SUFFIX))


def month_index(month: str) -> int:
    """Convert a month to an index in which consecutive months differ by one."""
    return int(checked_month(month)[:4]) * 12 + int(month[5:]) - 1


def month_range(first: str, last: str) -> list[str]:
    """List the months from ``first`` to ``last`` inclusive, in order."""
    start, end = month_index(first), month_index(last)
    if end < start:
        raise ValueError(f"the last month, {last}, lies before the first, {first}")
    return [
        f"{index // 12:04d}-{index % 12 + 1:02d}" for index in range(start, end + 1)
    ]


def file_month_sql(name: str) -> str:
    """Return SQL that parses a trip file name into the first day of its month."""
    # A binary substring seeks straight to the offset, while a string substring decodes every preceding character.
    return f"date(string(substring(binary({name}), {len(FILE_PREFIX) + 1}, {MONTH_LENGTH})))"


def file_month(column: str) -> Column:
    """Parse a column of trip file names into the first day of each file's month."""
    return F.expr(file_month_sql(column))


def file_name_for_date(day: Column) -> Column:
    """Return the name of the trip file that covers a date."""
    return F.concat(F.lit(FILE_PREFIX), month_label(day), F.lit(FILE_SUFFIX))


def is_trip_file(name: Column) -> Column:
    """Check whether a name fully matches the monthly trip file pattern."""
    return name.rlike(rf"\A{FILE_PATTERN}\z")


def file_of_path(path: Column) -> Column:
    """Extract the trip file name from a path, even if the file is a folder of Parquet part files."""
    month = F.substring(F.substring_index(path, "/" + FILE_PREFIX, -1), 1, MONTH_LENGTH)
    return F.concat(F.lit(FILE_PREFIX), month, F.lit(FILE_SUFFIX))


def scanned_file_name() -> Column:
    """Return a scanned row's source trip file name. The full path is parsed only for part files."""
    name = F.col("_metadata.file_name")
    is_single_file = name.startswith(FILE_PREFIX) & (
        F.octet_length(name) == FILE_NAME_LENGTH
    )
    return F.when(is_single_file, name).otherwise(
        file_of_path(F.col("_metadata.file_path"))
    )
