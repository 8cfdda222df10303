"""Graph analysis of the trip network between zones. Every function takes silver trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.cleaning import filter_known_routes
from tripstrata.operators.materialize import materialize
from tripstrata.operators.pagerank import pagerank
from tripstrata.operators.paths import shortest_paths
from tripstrata.operators.pointers import find_cycles
from tripstrata.operators.quantiles import exact_quantiles
from tripstrata.reports.places import trips_with_route_and_duration
from tripstrata.schemas import ROUTE_KEY


def trip_flows(trips: DataFrame) -> DataFrame:
    """Return one edge per route, weighted by trip count."""
    return (
        filter_known_routes(trips)
        .groupBy(*ROUTE_KEY)
        .count()
        .toDF("source", "target", "weight")
    )


def filter_interzone_trips(trips: DataFrame) -> DataFrame:
    """Return the trips whose pickup and dropoff zones differ."""
    return trips.filter(F.col("pickup_location_id") != F.col("dropoff_location_id"))


def rank_by_flow(trips: DataFrame) -> DataFrame:
    """Compute each zone's PageRank over the trip flows: its steady-state share of cabs."""
    return pagerank(trip_flows(trips)).select(
        F.col("node").alias("location_id"),
        F.col("outflow").alias("outgoing_trips"),
        F.col("rank").alias("flow_rank"),
    )


def quickest_travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute all-pairs shortest paths over routes with at least ``min_trips`` trips, weighted by median duration."""
    medians = exact_quantiles(
        trips_with_route_and_duration(filter_interzone_trips(trips)),
        ROUTE_KEY,
        "minutes",
        {"median": 0.5},
    )
    edges = (
        medians.filter(F.col("value_count") >= min_trips)
        .select(*ROUTE_KEY, "median")
        .toDF("source", "target", "weight")
    )
    paths = shortest_paths(edges).select("source", "target", "distance", "weight")
    return paths.toDF(
        "from_location_id", "to_location_id", "travel_minutes", "direct_minutes"
    )


def catchments(trips: DataFrame) -> DataFrame:
    """Find service areas: the connected components formed by linking each zone to its most frequent destination.

    Each zone has at most one outgoing edge, so every path ends in a cycle or at a sink node. Two zones share
    a catchment if and only if they reach the same cycle or sink.
    """
    null_destination = F.lit(None).cast("long")
    endpoints = F.stack(
        F.lit(2),
        "source",
        "target",
        "weight",
        "target",
        null_destination,
        F.lit(0).cast("long"),
    )
    zones = materialize(
        trip_flows(filter_interzone_trips(trips))
        .select(endpoints.alias("node", "destination", "trips"))
        .groupBy("node")
        .agg(
            F.min_by("destination", F.struct(-F.col("trips"), "destination")).alias(
                "main_destination_id"
            )
        )
    ).rows
    membership = find_cycles(
        zones.select("node", F.coalesce("main_destination_id", "node").alias("target"))
    )
    components = membership.groupBy("loop_id").agg(
        F.min("node").alias("catchment_id"), F.count("*").alias("catchment_zones")
    )
    return (
        zones.join(membership, "node")
        .join(components, "loop_id")
        .select(
            F.col("node").alias("location_id"),
            "main_destination_id",
            "catchment_id",
            "catchment_zones",
        )
    )
