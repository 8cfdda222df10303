"""Revenue reports by dimension, week, payment method, charge and trip distance.

Trips are aggregated first, so windows and unpivots run on aggregates only.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.amounts import (
    is_finite,
    money_sum,
    nan_as_null,
    percent,
    safe_divide,
    two_decimals,
)
from tripstrata.functions.labels import first_matching_label, time_period
from tripstrata.functions.times import (
    month_label,
    month_number,
    pickup_date,
    pickup_month,
)
from tripstrata.operators.cleaning import (
    DEFAULT_LIMITS,
    TripLimits,
    is_clean,
    select_silver_columns,
)
from tripstrata.operators.totals import (
    subtotal_merge_aggregates,
    figure,
    precise_figure,
    compute_subtotals,
)
from tripstrata.schemas import CHARGE_COLUMNS, OPTIONAL_CHARGE_COLUMNS

CUBE_DIMENSIONS = ("pickup_month", "time_period", "vendor_name", "payment_type")

# Edges of the distance bands in miles; a band excludes its lower edge and includes its upper.
DISTANCE_BIN_EDGES = (0, 1, 2, 5, 10, 20, 100)


def cube(trips: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and averages for every combination of dimensions, labelling rollups ``All``.

    The cube runs on subtotals at the finest grain to avoid expanding every trip into sixteen grouping sets.
    """
    subtotals = compute_subtotals(
        trips, pickup_month(), time_period(), "vendor_name", "payment_type"
    )
    return (
        subtotals.withColumn("pickup_month", month_label(F.col("pickup_month")))
        .cube(*CUBE_DIMENSIONS)
        .agg(*subtotal_merge_aggregates())
        .select(
            *(F.coalesce(name, F.lit("All")).alias(name) for name in CUBE_DIMENSIONS),
            "total_trips",
            figure("total_revenue"),
            precise_figure("avg_fare"),
            precise_figure("avg_trip_distance"),
        )
    )


def by_calendar_week(trips: DataFrame) -> DataFrame:
    """Aggregate trips and revenue per Monday-to-Sunday week, with the change from the previous week if it had trips."""
    week_start = F.trunc("pickup_date", "week").alias("week_start")
    weekly_totals = (
        compute_subtotals(trips, pickup_date())
        .groupBy(week_start)
        .agg(F.count("*").alias("active_days"), *subtotal_merge_aggregates())
        .select("week_start", "active_days", "total_trips", figure("total_revenue"))
    )
    prev_week_window = Window.orderBy(F.unix_date("week_start")).rangeBetween(
        -7, -7
    )  # Only one row per week

    def delta(column: str) -> Column:
        return F.col(column) - F.first(column).over(prev_week_window)

    return weekly_totals.withColumns(
        {
            "trips_vs_prev_week": delta("total_trips"),
            "revenue_vs_prev_week": two_decimals(delta("total_revenue")),
        }
    )


def monthly_bridge(trips: DataFrame) -> DataFrame:
    """Decompose the month-over-month revenue change into volume, distance and price effects.

    Revenue = trips * miles per trip * revenue per mile. The current month's factors are substituted one at a
    time, so the three effects sum to the total change. Trips without a finite ``total_amount`` are excluded.
    """
    monthly_totals = (
        trips.filter(is_finite(F.col("total_amount")))
        .groupBy(pickup_month())
        .agg(
            F.count("*").alias("total_trips"),
            F.sum("trip_distance").alias("total_miles"),
            money_sum("total_amount").alias("total_revenue"),
        )
    )
    prev_month_window = Window.orderBy(
        month_number(F.col("pickup_month"))
    ).rangeBetween(
        -1, -1
    )  # Only one row per month
    count, miles, revenue = metrics = [
        F.col(name) for name in ("total_trips", "total_miles", "total_revenue")
    ]
    prev_count, prev_miles, prev_revenue = (
        F.first(metric).over(prev_month_window) for metric in metrics
    )
    volume_adjusted = prev_revenue * count / prev_count
    distance_adjusted = prev_revenue * miles / prev_miles
    return monthly_totals.select(
        month_label(F.col("pickup_month")).alias("pickup_month"),
        *metrics,
        (volume_adjusted - prev_revenue).alias("volume_effect"),
        (distance_adjusted - volume_adjusted).alias("distance_effect"),
        (revenue - distance_adjusted).alias("price_effect"),
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Return each payment method's monthly share of trips, its previous month's share and its tip metrics."""
    tip = nan_as_null(F.col("tip_amount"))
    payment_stats = trips.groupBy(pickup_month(), "payment_type").agg(
        F.count("*").alias("total_trips"),
        percent(F.count_if(tip > 0), F.count(tip)).alias("tipped_pct"),
        percent(F.sum(tip), F.sum(F.when(tip.isNotNull(), F.col("fare_amount")))).alias(
            "tip_pct_of_fare"
        ),
    )
    month_window = Window.orderBy(
        month_number(F.col("pickup_month"))
    )  # Only six rows per month
    count = F.sum("total_trips")
    prev_method_count = F.coalesce(
        count.over(month_window.partitionBy("payment_type").rangeBetween(-1, -1)),
        F.lit(0),
    )
    shares = payment_stats.select(
        "pickup_month",
        "payment_type",
        "total_trips",
        percent(
            F.col("total_trips"), count.over(month_window.rangeBetween(0, 0))
        ).alias("pct_of_month_trips"),
        percent(prev_method_count, count.over(month_window.rangeBetween(-1, -1))).alias(
            "prev_month_pct"
        ),
        "tipped_pct",
        "tip_pct_of_fare",
    )
    return shares.withColumn("pickup_month", month_label(F.col("pickup_month")))


def by_charge(delivered: DataFrame, limits: TripLimits = DEFAULT_LIMITS) -> DataFrame:
    """Aggregate clean trips by month and charge: reported count, non-zero count and sum (null if never reported).

    Takes raw rows because silver does not include the optional charge columns found in newer files.
    """

    def aggregate_charge(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("charge_name"),
            F.count(name).alias("reported_trips"),
            F.count_if(F.col(name) != 0).alias("charged_trips"),
            money_sum(name).alias("amount"),
        )

    optional_columns = [
        name for name in OPTIONAL_CHARGE_COLUMNS if name in delivered.columns
    ]
    charge_columns = [*CHARGE_COLUMNS, *optional_columns]
    return (
        select_silver_columns(delivered.filter(is_clean(limits)), *optional_columns)
        .select(
            pickup_month(),
            *(nan_as_null(F.col(name)).alias(name) for name in charge_columns),
        )
        .groupBy("pickup_month")
        .agg(F.array(*map(aggregate_charge, charge_columns)).alias("charges"))
        .select(
            month_label(F.col("pickup_month")).alias("pickup_month"),
            F.inline("charges"),
        )
    )


def by_distance_band(
    trips: DataFrame, edges: Sequence[float] = DISTANCE_BIN_EDGES
) -> DataFrame:
    """Return each vendor's fare per mile and market share by distance band."""
    band_conditions = {
        f"{low}-{high}": F.col("trip_distance") <= high for low, high in pairwise(edges)
    }
    band = first_matching_label(band_conditions, f"{edges[-1]}+")
    band_total = F.sum("total_trips").over(Window.partitionBy("distance_band"))
    return (
        trips.groupBy(band.alias("distance_band"), "vendor_name")
        .agg(
            F.count("*").alias("total_trips"),
            F.avg("fare_amount").alias("avg_fare"),
            safe_divide(F.sum("fare_amount"), F.sum("trip_distance")).alias(
                "fare_per_mile"
            ),
        )
        .withColumn("market_share_pct", percent(F.col("total_trips"), band_total))
    )
