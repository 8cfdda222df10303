"""Traffic reports: trip concurrency and congestion delay.

All reports take silver trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.times import (
    has_plausible_duration,
    micros_between,
    pickup_date,
)
from tripstrata.operators.joins import as_lookup
from tripstrata.operators.quantiles import exact_quantiles
from tripstrata.reports.places import trips_with_route_and_duration
from tripstrata.schemas import ROUTE_KEY

MICROS_PER_MINUTE = 60_000_000
MINUTES_PER_DAY = 24 * 60
MICROS_PER_DAY = MINUTES_PER_DAY * MICROS_PER_MINUTE


def daily_concurrency(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips, when it was first reached, and the total occupied minutes.

    The first pass aggregates starts and ends per minute to find the few candidate peak minutes. The second runs
    a sweep line over only those minutes. Both aggregate before the shuffle, and no task sorts a full day of events.
    """
    events = _build_trip_events(trips)
    minute_key = ["service_date", "minute"]
    event_time = F.col("at")
    running_window = (
        Window.partitionBy(*minute_key)
        .orderBy(event_time)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    peak_at = F.timestamp_add(
        "MICROSECOND",
        -F.col("peak.earliness"),
        F.col("service_date").cast("timestamp_ntz"),
    )
    return (
        events.join(as_lookup(_find_candidate_peak_minutes(events)), minute_key)
        .groupBy(*minute_key, "opening_level", "occupied_minutes", event_time)
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "peak_trips", F.col("opening_level") + F.sum("change").over(running_window)
        )
        .groupBy("service_date", "occupied_minutes")
        .agg(
            F.max(F.struct("peak_trips", (-event_time).alias("earliness"))).alias(
                "peak"
            )
        )
        .select(
            "service_date",
            "peak.peak_trips",
            peak_at.alias("peak_at"),
            "occupied_minutes",
        )
    )


def congestion(
    trips: DataFrame, free_flow_quantile: float = 0.1, min_route_trips: int = 10
) -> DataFrame:
    """Compare actual and free-flow travel time by pickup hour, for weekdays and weekends.

    A route's free-flow pace, in minutes per mile, is the ``free_flow_quantile`` quantile of its trips' paces.
    ``travel_time_index`` is actual time divided by free-flow time. Per-route baselines control for the changing
    mix of fast airport trips and slow crosstown trips. Routes with fewer than ``min_route_trips`` trips fall back
    to the free-flow pace of all trips in the same one-mile bucket; ``thin_route_trips`` counts the affected trips.
    """
    minutes = F.col("minutes")
    miles = F.col("trip_distance")
    valid_trips = trips_with_route_and_duration(trips).filter(has_plausible_duration())
    valid_trips = valid_trips.withColumns(
        {"pace": minutes / miles, "whole_miles": F.ceil(miles)}
    )
    route_paces = exact_quantiles(
        valid_trips, ROUTE_KEY, "pace", {"route_pace": free_flow_quantile}
    )
    distance_paces = exact_quantiles(
        valid_trips, ["whole_miles"], "pace", {"length_pace": free_flow_quantile}
    )
    day_kind = F.when(F.col("pickup_day_of_week") < 5, "weekday").otherwise("weekend")
    actual_minutes = F.sum(minutes)
    free_flow_minutes = F.sum(miles * F.coalesce("route_pace", "length_pace"))
    return (
        valid_trips.join(
            as_lookup(route_paces.filter(F.col("value_count") >= min_route_trips)),
            list(ROUTE_KEY),
            "left",
        )
        .join(as_lookup(distance_paces), "whole_miles")
        .groupBy(day_kind.alias("day_kind"), "pickup_hour")
        .agg(
            F.count("*").alias("total_trips"),
            (actual_minutes / free_flow_minutes).alias("travel_time_index"),
            ((actual_minutes - free_flow_minutes) / 60).alias("delay_hours"),
            F.count_if(F.col("route_pace").isNull()).alias("thin_route_trips"),
        )
    )


def _build_trip_events(trips: DataFrame) -> DataFrame:
    """Explode trips into +1/-1 ``change`` events with a ``service_date``, ``minute`` and microsecond offset ``at``.

    Trips longer than 24 hours are excluded. A trip that crosses midnight gets another start event at midnight,
    so each day can be processed independently.
    """
    intervals = (
        trips.filter(F.col("dropoff_datetime") > F.col("pickup_datetime"))
        .withColumn("midnight", pickup_date().cast("timestamp_ntz"))
        .select(
            pickup_date(),
            micros_between("midnight", "pickup_datetime").alias("start"),
            micros_between("midnight", "dropoff_datetime").alias("end"),
        )
    )
    start = F.col("start")
    end = F.col("end")
    offset = F.col("offset")
    event_offsets = F.array(
        start,
        F.when(end > MICROS_PER_DAY, MICROS_PER_DAY),
        F.when(end != MICROS_PER_DAY, end),
    )
    events = F.posexplode(F.when(end - start <= MICROS_PER_DAY, event_offsets)).alias(
        "event_no", "offset"
    )
    return (
        intervals.select("pickup_date", events)
        .filter(offset.isNotNull())
        .select(
            F.date_add("pickup_date", (offset >= MICROS_PER_DAY).cast("int")).alias(
                "service_date"
            ),
            F.floor(offset % MICROS_PER_DAY / MICROS_PER_MINUTE).alias("minute"),
            (offset % MICROS_PER_DAY).alias("at"),
            F.when(F.col("event_no") < 2, 1).otherwise(-1).alias("change"),
        )
    )


def _find_candidate_peak_minutes(events: DataFrame) -> DataFrame:
    """Return minutes that may contain the daily peak, with their ``opening_level`` and the day's ``occupied_minutes``.

    The highest end-of-minute concurrency is a lower bound on the peak. A minute is pruned if its upper bound,
    which assumes all starts precede all ends, is below that.
    """
    change, net = F.col("change"), F.col("net")
    minute_totals = events.groupBy("service_date", "minute").agg(
        F.sum(change).alias("net"),
        F.count_if(change > 0).alias("starts"),
        # Each change applies until the end of the day, so weight it by the time remaining.
        F.sum(change * (MICROS_PER_DAY - F.col("at")).cast("double")).alias("micros"),
    )
    running_window = (
        Window.partitionBy("service_date")
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    day_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    closing_level = F.col("closing_level")
    return (
        minute_totals.withColumn("closing_level", F.sum(net).over(running_window))
        .select(
            "service_date",
            "minute",
            (closing_level - net).alias("opening_level"),
            (F.sum("micros").over(day_window) / MICROS_PER_MINUTE).alias(
                "occupied_minutes"
            ),
            (
                closing_level - net + F.col("starts")
                >= F.max(closing_level).over(day_window)
            ).alias("possible"),
        )
        .filter("possible")
    )
