"""Labels for vendor, payment and tariff codes, and for hours of the day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstrata.functions.quoting import string_literal_sql

# The publisher's code mappings, and the default label for null or unmapped codes.
VENDORS = {1: "Creative Mobile Technologies", 2: "VeriFone"}
PAYMENT_METHODS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided",
}
TARIFFS = {
    1: "Metered",
    2: "Airport flat fare",
    3: "Far airport",
    4: "Out of town",
    5: "Agreed",
    6: "Group",
}
UNKNOWN = "Unknown"

# Time-of-day periods as inclusive hour ranges, and the default label for all other hours.
TIME_PERIODS = {
    "Morning Rush": (7, 9),
    "Lunch": (11, 14),
    "Evening Rush": (17, 19),
    "Late Night": (20, 23),
}
OFF_PEAK = "Off Peak"


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Build a single ``CASE`` expression that returns the label of the first matching condition."""
    (label, condition), *rest = conditions.items()
    case = F.when(condition, label)
    for label, condition in rest:
        case = case.when(condition, label)
    return case.otherwise(default)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all matching conditions, in order, as a comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def decode_sql(code: str, labels: Mapping[int, str]) -> str:
    """Return SQL that maps a code to its label, defaulting to ``Unknown``."""
    return _case_sql(
        {f"{code} = {value}": label for value, label in labels.items()}, UNKNOWN
    )


def time_period_sql(hour: str) -> str:
    """Return SQL that maps an hour to its time-of-day period."""
    periods = {
        f"{hour} BETWEEN {first} AND {last}": name
        for name, (first, last) in TIME_PERIODS.items()
    }
    return _case_sql(periods, OFF_PEAK)


def time_period() -> Column:
    """Derive ``time_period`` from a silver trip's pickup hour."""
    return F.expr(time_period_sql("pickup_hour")).alias("time_period")


def _case_sql(labels: Mapping[str, str], default: str) -> str:
    cases = " ".join(
        f"WHEN {condition} THEN {string_literal_sql(label)}"
        for condition, label in labels.items()
    )
    return f"CASE {cases} ELSE {string_literal_sql(default)} END"
