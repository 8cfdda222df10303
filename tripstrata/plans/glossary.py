"""Descriptions of the published columns, stored as catalog comments and shown by ``DESCRIBE`` and BI tools."""

from __future__ import annotations

from collections.abc import Iterable

from tripstrata.functions.quoting import string_literal_sql

COLUMN_DESCRIPTIONS = {
    "pickup_hour": "Wall-clock hour in which the trips began, 0 to 23",
    "pickup_date": "Wall-clock date on which the trips began",
    "payment_type": "How the trips were paid; Unknown covers missing and unlisted codes",
    "vendor_name": "Whose meter recorded the trips; Unknown covers missing and unlisted codes",
    "total_trips": "Clean trips, repeated records included",
    "total_revenue": "Everything billed, with tips, tolls and surcharges",
    "avg_fare": "Mean metered fare per trip",
    "avg_tip": "Mean recorded tip per trip",
    "avg_distance": "Mean miles per trip",
    "avg_trip_distance": "Mean miles per trip",
    "avg_duration_minutes": "Mean minutes from pickup to dropoff, faulty clocks included",
    "time_period": "Named part of the day that the hour belongs to",
    "pct_of_daily_trips": "This hour's percentage of all trips",
    "pct_of_total_trips": "This payment method's percentage of all trips",
    "pct_of_total_revenue": "This payment method's percentage of all revenue",
    "market_share_pct": "This vendor's percentage of all trips",
    "fare_per_mile": "Mean fare divided by mean distance",
    "trips_vs_prev_day": "Trips gained since the previous day that had any",
    "revenue_vs_prev_day": "Revenue gained since the previous day that had trips",
    "_created_at": "When the gold table was last refreshed, in UTC",
}


def commented_columns_sql(column_names: Iterable[str]) -> str:
    """Build a view's SQL column list with a ``COMMENT`` clause for each column."""
    return ", ".join(
        f"{name} COMMENT {string_literal_sql(COLUMN_DESCRIPTIONS[name])}"
        for name in column_names
    )
