"""Billing audits: mismatched totals, refunds and fare outliers by route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.amounts import (
    from_hundredths,
    hundredths_sql,
    sum_hundredths,
    whole_cents_sql,
)
from tripstrata.functions.labels import first_matching_label
from tripstrata.functions.times import pickup_date
from tripstrata.operators.cleaning import (
    DEFAULT_LIMITS,
    TripLimits,
    is_clean,
    filter_known_routes,
)
from tripstrata.operators.joins import as_lookup, join_null_safe
from tripstrata.operators.quantiles import order_statistics
from tripstrata.schemas import CHARGE_COLUMNS, RIDE_KEY, ROUTE_KEY

MAX_COMPARABLE_AMOUNT = 1e9


def find_total_mismatches(trips: DataFrame) -> DataFrame:
    """Count silver trips whose billed total differs from the sum of their charges, by vendor and gap in cents.

    Null charges are treated as zero. Trips with a null total, or with an amount that is NaN or exceeds
    ``MAX_COMPARABLE_AMOUNT`` in magnitude, cannot be compared and are excluded.
    """
    is_comparable = (
        F.greatest(*map(F.abs, ("total_amount", *CHARGE_COLUMNS)))
        <= MAX_COMPARABLE_AMOUNT
    )
    charge_sum_sql = " + ".join(
        f"coalesce({whole_cents_sql(name)}, 0)" for name in CHARGE_COLUMNS
    )
    gap_cents = F.when(
        is_comparable, F.expr(f"{whole_cents_sql('total_amount')} - ({charge_sum_sql})")
    )
    return (
        trips.select("vendor_name", gap_cents.alias("gap_cents"), pickup_date())
        .filter(F.col("gap_cents") != 0)
        .groupBy("vendor_name", "gap_cents")
        .agg(
            F.count("*").alias("total_trips"),
            F.min("pickup_date").alias("first_date"),
            F.max("pickup_date").alias("last_date"),
        )
    )


def net_reversals(
    delivered: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute daily revenue gross and net of refunds. Cleaning drops a reversal but keeps the original charge.

    A reversal cancels one clean trip with the same ride key and the opposite total. Reversals are counted per
    ride key and amount and offset against the matching trip count, which avoids row-by-row pairing. Trips
    without a reversal are aggregated into one group per day before the shuffle.
    """
    total = F.col("total_amount")
    join_keys = [*RIDE_KEY, "total_amount"]
    reversals = (
        delivered.filter((F.col("fare_amount") < 0) & (total < 0))
        .groupBy(*RIDE_KEY, (-total).alias("total_amount"))
        .agg(F.count("*").alias("reversals"))
    )
    trips = join_null_safe(
        delivered.filter(is_clean(limits)).select(*join_keys),
        as_lookup(reversals),
        join_keys,
        "left",
    )
    reversal_keys = [
        F.when(F.col("reversals").isNotNull(), F.col(name)).alias(f"_{name}")
        for name in join_keys
    ]
    grouped_df = trips.groupBy(
        F.col("tpep_pickup_datetime").cast("date").alias("pickup_date"),
        "reversals",
        *reversal_keys,
    ).agg(F.count("*").alias("trips"), sum_hundredths("total_amount").alias("cents"))

    cancelled = F.least("trips", F.coalesce("reversals", F.lit(0)))
    remaining = F.col("trips") - cancelled
    net_cents = F.when(cancelled == 0, F.col("cents")).when(
        remaining > 0, remaining * F.expr(hundredths_sql("_total_amount"))
    )
    return grouped_df.groupBy("pickup_date").agg(
        F.sum("trips").alias("total_trips"),
        F.sum(cancelled).alias("cancelled_trips"),
        F.coalesce(from_hundredths(F.sum("cents")), F.lit(0.0)).alias("gross_revenue"),
        F.coalesce(from_hundredths(F.sum(net_cents)), F.lit(0.0)).alias("net_revenue"),
    )


def find_fare_outliers(
    trips: DataFrame, min_route_trips: int = 10, factor: float = 2.0
) -> DataFrame:
    """Return silver trips with a fare above ``factor`` times, or below 1/``factor`` of, their route's median.

    Uses the lower median, so the result is always an observed fare. Routes with fewer than
    ``min_route_trips`` trips are skipped.
    """
    known_route_df = filter_known_routes(trips)
    fare = F.col("fare_amount")
    median = F.col("median_fare")
    route_medians = (
        order_statistics(
            known_route_df,
            ROUTE_KEY,
            "fare_amount",
            {"median_fare": F.ceil(F.col("value_count") / 2)},
        )
        .withColumnRenamed("value_count", "route_trips")
        .filter(F.col("route_trips") >= min_route_trips)
    )
    kind = first_matching_label(
        {"high": fare > median * factor, "low": fare < median / factor}
    )
    return (
        known_route_df.join(as_lookup(route_medians), list(ROUTE_KEY))
        .select(
            "pickup_datetime",
            *ROUTE_KEY,
            "trip_distance",
            fare,
            "route_trips",
            median,
            kind.alias("outlier_kind"),
        )
        .filter(F.col("outlier_kind").isNotNull())
    )
