"""Entry points that run each model on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstrata.models import anomalies, clusters, forecast, tariffs
from tripstrata.models.trip_models import DurationModel, FareModel, TipModel
from tripstrata.sources.inputs import read_clean_trips


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares for the latest month's trips with a model trained on earlier months."""
    return FareModel().backtest(read_clean_trips(spark, data_dir))


def monthly_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare and the per-mile and per-minute rates for each month and tariff."""
    return tariffs.rate_cards(read_clean_trips(spark, data_dir))


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict durations for the latest month's trips from pickup time, zones and distance."""
    return DurationModel().backtest(read_clean_trips(spark, data_dir))


def tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the tip probability for the latest month's card-paid trips."""
    return TipModel().backtest(read_clean_trips(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the demand forecast on the last 14 days, returning predicted and actual pickups per zone."""
    return forecast.backtest(read_clean_trips(spark, data_dir))


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by hourly demand profile."""
    return clusters.cluster_zones(read_clean_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clean trip by how anomalous its distance, fare, duration and tip are for its route."""
    return anomalies.score_trips(read_clean_trips(spark, data_dir))
