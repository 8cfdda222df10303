"""Zone, route and borough reports.

All reports take silver trips. Trips are aggregated before the join with the zone lookup, so the join runs on
aggregates only and a busy airport does not skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.amounts import money_sum, percent
from tripstrata.functions.labels import UNKNOWN, time_period
from tripstrata.functions.times import month_label, pickup_month, trip_minutes
from tripstrata.operators.cleaning import filter_known_routes
from tripstrata.operators.materialize import materialize
from tripstrata.operators.quantiles import exact_quantiles
from tripstrata.operators.totals import merge_subtotals, figure, compute_subtotals
from tripstrata.schemas import ROUTE_KEY

# The service_zone value for airports in the zone lookup, and the rate code for the flat airport fare.
AIRPORT = "Airport"
FLAT_FARE_TARIFF = 2


def with_zone_attribute(
    df: DataFrame, zones: DataFrame, attribute: str, suffix: str
) -> DataFrame:
    """Add a zone attribute as ``pickup_<suffix>`` and ``dropoff_<suffix>``; null for zones not in the lookup."""
    for prefix in ("pickup", "dropoff"):
        lookup = zones.select("locationid", attribute).toDF(
            f"{prefix}_location_id", f"{prefix}_{suffix}"
        )
        df = df.join(lookup, f"{prefix}_location_id", "left")
    return df


def summarise_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickups, dropoffs, net inflow and revenue for every zone in the lookup or referenced by a trip."""
    null_amount = F.lit(None).cast("double")
    endpoints = F.stack(
        F.lit(2),
        ROUTE_KEY[0],
        F.lit(True),
        "total_amount",
        ROUTE_KEY[1],
        F.lit(False),
        null_amount,
    )
    traffic = materialize(
        trips.select(endpoints.alias("location_id", "is_pickup", "total_amount"))
        .filter(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
            money_sum("total_amount").alias("total_revenue"),
        ),
        all_pickups=F.sum("pickups"),
    )
    return (
        traffic.rows.join(
            zones.withColumnRenamed("locationid", "location_id"), "location_id", "full"
        )
        .fillna(0, ["pickups", "dropoffs"])
        .select(
            "location_id",
            "borough",
            "zone_name",
            "pickups",
            "dropoffs",
            (F.col("dropoffs") - F.col("pickups")).alias("net_inflow"),
            "total_revenue",
            percent(F.col("pickups"), F.lit(traffic["all_pickups"] or 0)).alias(
                "pct_of_pickups"
            ),
        )
    )


def busiest_routes(
    trips: DataFrame, zones: DataFrame, per_month: int = 10
) -> DataFrame:
    """Return each month's top routes by trip count, with zone names, revenue and mean fare. Ties go to lower IDs."""
    rank_window = Window.partitionBy("pickup_month").orderBy(
        F.desc("total_trips"), *ROUTE_KEY
    )
    ranked = (
        filter_known_routes(trips)
        .groupBy(pickup_month(), *ROUTE_KEY)
        .agg(
            F.count("*").alias("total_trips"),
            money_sum("total_amount").alias("total_revenue"),
            F.avg("fare_amount").alias("avg_fare"),
        )
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= per_month)
    )
    return with_zone_attribute(ranked, zones, "zone_name", "zone").select(
        month_label(F.col("pickup_month")).alias("pickup_month"),
        F.col("route_rank").cast("long"),
        *ROUTE_KEY,
        "pickup_zone",
        "dropoff_zone",
        "total_trips",
        "total_revenue",
        "avg_fare",
    )


def flows_between_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by borough pair and time period. Missing boroughs are labelled ``Unknown``."""
    keys = ["time_period", "pickup_borough", "dropoff_borough"]
    routes = with_zone_attribute(
        compute_subtotals(trips, time_period(), *ROUTE_KEY), zones, "borough", "borough"
    )
    origin_total = F.sum("total_trips").over(
        Window.partitionBy("time_period", "pickup_borough")
    )
    return merge_subtotals(routes.fillna(UNKNOWN, keys), *keys).select(
        *keys,
        "total_trips",
        figure("total_revenue"),
        percent(F.col("total_trips"), origin_total).alias("pct_of_origin_trips"),
    )


def airport_traffic(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, revenue, flat-fare share and fees by airport, direction (``from``/``to``) and time period.

    A trip between two airports is counted for both.
    """
    endpoints = F.stack(
        F.lit(2), F.lit("from"), ROUTE_KEY[0], F.lit("to"), ROUTE_KEY[1]
    ).alias("direction", "location_id")
    traffic = (
        trips.select("*", time_period())
        .select("*", endpoints)
        .groupBy("location_id", "direction", "time_period")
        .agg(
            F.count("*").alias("total_trips"),
            money_sum("total_amount").alias("total_revenue"),
            percent(
                F.count_if(F.col("ratecode_id") == FLAT_FARE_TARIFF), F.count("*")
            ).alias("flat_fare_pct"),
            money_sum("airport_fee").alias("airport_fees"),
        )
    )
    airports = zones.filter(F.col("service_zone") == AIRPORT).select(
        "locationid", "zone_name"
    )
    return airports.toDF("location_id", "airport").join(traffic, "location_id")


def trips_with_route_and_duration(trips: DataFrame) -> DataFrame:
    """Filter to trips with both zone IDs and a positive duration, and add the duration as ``minutes``."""
    valid_trips = filter_known_routes(trips).filter(
        F.col("dropoff_datetime") > F.col("pickup_datetime")
    )
    return valid_trips.withColumn("minutes", trip_minutes())


def travel_time_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of trip duration per route and time period."""
    durations = trips_with_route_and_duration(trips).select(
        *ROUTE_KEY, time_period(), "minutes"
    )
    probabilities = {"median_minutes": 0.5, "p90_minutes": 0.9}
    quantiles = exact_quantiles(
        durations, [*ROUTE_KEY, "time_period"], "minutes", probabilities
    )
    return quantiles.withColumnRenamed("value_count", "total_trips")
