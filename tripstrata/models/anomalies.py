"""Per-route anomaly scoring, to detect bad records that pass the fixed cleaning rules.

Each trip has four features: distance, fare per mile, minutes per mile, and tip relative to the fare.
Each is converted to a z-score against the other trips on the same route. Low-volume routes are shrunk towards
the citywide mean and get a wider tolerance, as in a random-effects model. The anomaly score is the Euclidean
norm of the four z-scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.amounts import clamp, is_finite
from tripstrata.operators.joins import as_lookup, join_null_safe
from tripstrata.operators.materialize import Materialized, materialize
from tripstrata.schemas import ROUTE_KEY

# Baseline statistics use values clamped to these ranges, so that outliers do not inflate the variance.
TRAINING_RANGES = {
    "distance": (0.1, 100.0),
    "fare": (1.0, 40.0),
    "duration": (0.7, 25.0),
    "tip": (1.0, 2.0),
}

MISSING_VALUE_Z_SCORE = 3.0
MIN_VARIANCE = 1e-4
MIN_FEATURE_VALUE = 1e-3


@dataclass(frozen=True)
class FeatureStats:
    """A feature's citywide mean and its within-route and between-route variances."""

    mean: float
    within: float
    between: float


def log_scaled_features() -> dict[str, Column]:
    """Return the log-scaled features of a silver trip. Missing or non-finite values become null."""
    miles = F.col("trip_distance")
    fare = F.col("fare_amount")
    features = {
        "distance": miles,
        "fare": fare / miles,
        "duration": F.col("trip_duration_minutes") / miles,
        "tip": 1 + F.col("tip_amount") / fare,
    }
    min_value = F.lit(MIN_FEATURE_VALUE)
    return {
        name: F.when(is_finite(value), F.log(F.greatest(value, min_value)))
        for name, value in features.items()
    }


def score_trips(trips: DataFrame) -> DataFrame:
    """Return each silver trip with its ``anomaly_score`` and top contributing feature. Scans the input twice."""
    features_df = trips.withColumns(log_scaled_features())
    route_stats = _aggregate_by_route(features_df)
    z_scores = {
        f"{name}_deviation": _z_score(name, _compute_feature_stats(route_stats, name))
        for name in TRAINING_RANGES
    }
    top_feature = F.greatest(
        *(F.struct(F.abs(f"{name}_deviation"), F.lit(name)) for name in TRAINING_RANGES)
    )
    return (
        join_null_safe(features_df, as_lookup(route_stats.rows), ROUTE_KEY, "left")
        .withColumns(z_scores)
        .select(
            "pickup_datetime",
            *ROUTE_KEY,
            "trip_distance",
            "trip_duration_minutes",
            "fare_amount",
            "tip_amount",
            "route_trips",
            F.sqrt(sum(F.col(name) * F.col(name) for name in z_scores)).alias(
                "anomaly_score"
            ),
            top_feature["col2"].alias("main_factor"),
        )
    )


def _clamp_to_training_range(name: str) -> Column:
    return clamp(F.col(name), *map(math.log, TRAINING_RANGES[name]))


def _aggregate_by_route(features_df: DataFrame) -> Materialized:
    route_aggs = [F.count("*").alias("route_trips")]
    citywide_aggs = {}
    for name in TRAINING_RANGES:
        value = _clamp_to_training_range(name)
        feature_aggs = {
            "count": F.count(value),
            "sum": F.sum(value),
            "squares": F.sum(value * value),
        }
        route_aggs += [
            aggregate.alias(f"{name}_{stat}")
            for stat, aggregate in feature_aggs.items()
        ]
        citywide_aggs |= {
            f"{name}_{stat}": F.sum(f"{name}_{stat}") for stat in feature_aggs
        }
        citywide_aggs[f"{name}_routes"] = F.count(f"{name}_sum")
        citywide_aggs[f"{name}_explained"] = F.sum(
            F.try_divide(F.col(f"{name}_sum") ** 2, f"{name}_count")
        )
    return materialize(
        features_df.groupBy(*ROUTE_KEY).agg(*route_aggs), **citywide_aggs
    )


def _compute_feature_stats(route_stats: Materialized, name: str) -> FeatureStats:
    count, total, sum_squares, num_routes, explained_squares = (
        route_stats[f"{name}_{stat}"] or 0
        for stat in ("count", "sum", "squares", "routes", "explained")
    )
    mean = total / max(count, 1)
    total_var = sum_squares / max(count, 1) - mean**2
    within_var = (
        (sum_squares - explained_squares) / (count - num_routes)
        if count > num_routes
        else total_var
    )
    return FeatureStats(
        mean, max(within_var, MIN_VARIANCE), max(total_var - within_var, MIN_VARIANCE)
    )


def _z_score(name: str, stats: FeatureStats) -> Column:
    """Return the feature's z-score against the leave-one-out route mean, shrunk towards the citywide mean."""
    prior_trips = stats.within / stats.between
    effective_count = F.col(f"{name}_count") - 1 + prior_trips
    expected = (
        F.col(f"{name}_sum") - _clamp_to_training_range(name) + prior_trips * stats.mean
    ) / effective_count
    z_score = (F.col(name) - expected) / F.sqrt(
        stats.within * (1 + 1 / effective_count)
    )
    return F.when(F.col(name).isNotNull(), z_score).otherwise(MISSING_VALUE_Z_SCORE)
