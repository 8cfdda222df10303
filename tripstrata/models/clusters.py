"""Cluster zones by hourly demand profile, into groups such as commuter, nightlife and airport zones."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.quoting import array_literal
from tripstrata.operators.materialize import materialize

KMEANS_RESTARTS = 10


def hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return the trip count and 24 hourly shares for each pickup zone with at least ``min_trips`` silver trips."""
    hours = range(24)
    by_hour = F.map_from_entries(F.collect_list(F.struct("pickup_hour", "count")))
    shares = F.array(
        *(
            F.coalesce(F.col("by_hour")[hour], F.lit(0)) / F.col("total_trips")
            for hour in hours
        )
    )
    return (
        trips.filter(F.col("pickup_location_id").isNotNull())
        .groupBy("pickup_location_id", "pickup_hour")
        .count()
        .groupBy("pickup_location_id")
        .agg(F.sum("count").alias("total_trips"), by_hour.alias("by_hour"))
        .filter(F.col("total_trips") >= min_trips)
        .select("pickup_location_id", "total_trips", shares.alias("profile"))
    )


def cluster_zones(
    trips: DataFrame, clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Cluster zones with k-means, run to convergence. Clusters are numbered from 1 in order of their lowest zone id.

    Returns fewer clusters than requested only if there are too few distinct profiles.
    """
    zones = materialize(hourly_profiles(trips, min_trips)).rows
    sample_profiles = [
        row.profile for row in zones.select("profile").distinct().take(clusters + 1)
    ]
    for attempt in range(KMEANS_RESTARTS):
        centres = (
            sample_profiles
            if len(sample_profiles) <= clusters
            else _fit_centres(zones, clusters, seed=attempt)
        )
        assignments = _with_nearest_centre(zones, centres)
        min_zone_ids = dict(
            assignments.groupBy("nearest").agg(F.min("pickup_location_id")).collect()
        )
        if len(min_zone_ids) == len(centres):
            cluster_order = F.lit(sorted(min_zone_ids, key=min_zone_ids.get)).cast(
                "array<bigint>"
            )
            cluster_no = F.array_position(cluster_order, F.col("nearest")).alias(
                "cluster_no"
            )
            return assignments.select(
                "pickup_location_id", "total_trips", cluster_no, "centre_distance"
            )
    raise RuntimeError(
        f"k-means left a cluster empty in each of {KMEANS_RESTARTS} attempts"
    )


def _fit_centres(zones: DataFrame, clusters: int, seed: int) -> list[list[float]]:
    kmeans = KMeans(
        k=clusters, seed=seed, initSteps=clusters, maxIter=10_000, tol=1e-12
    )
    model = kmeans.fit(
        zones.select(array_to_vector(F.col("profile")).alias("features"))
    )
    return [centre.tolist() for centre in model.clusterCenters()]


def _with_nearest_centre(zones: DataFrame, centres: list[list[float]]) -> DataFrame:
    def euclidean_distance(centre: Column) -> Column:
        squared_diffs = F.zip_with("profile", centre, lambda x, y: (x - y) ** 2)
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    distances = F.transform(
        array_literal(centres, "array<array<double>>"), euclidean_distance
    )
    min_distance = F.array_min(distances)
    return zones.withColumns(
        {
            "centre_distance": min_distance,
            "nearest": F.array_position(distances, min_distance),
        }
    )
