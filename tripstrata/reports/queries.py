"""Report entry points that read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.reports import demand, network, places, revenue, traffic
from tripstrata.sources.inputs import read_clean_trips, read_table, read_tables
from tripstrata.sources.landing import TripArchive


def _read_trips_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_clean_trips(spark, data_dir), read_table(spark, data_dir, "taxi_zones")


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, revenue and averages by month, time period, vendor and payment method, with all subtotals."""
    return revenue.cube(read_clean_trips(spark, data_dir))


def calendar_week_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue per calendar week, with week-over-week changes."""
    return revenue.by_calendar_week(read_clean_trips(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the month-over-month revenue change into volume, distance and price-per-mile effects."""
    return revenue.monthly_bridge(read_clean_trips(spark, data_dir))


def monthly_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip share and tip metrics by month and payment method."""
    return revenue.payment_mix(read_clean_trips(spark, data_dir))


def revenue_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per charge across both schemas, including the evolved schema's district fee."""
    raw_trips, evolved_trips = read_tables(
        spark, data_dir, "raw_trips", "evolved_trips"
    )
    new_trips = evolved_trips.filter(
        ~F.col("source_file").isin(TripArchive(raw_trips).files())
    )
    return revenue.by_charge(raw_trips.unionByName(new_trips, allowMissingColumns=True))


def distance_band_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's fare per mile and market share by distance band."""
    return revenue.by_distance_band(read_clean_trips(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and traffic speed for each hour of the week."""
    return demand.by_hour_of_week(read_clean_trips(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak of concurrent trips, i.e. the fleet size required that day."""
    return traffic.daily_concurrency(read_clean_trips(spark, data_dir))


def congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual travel time relative to free-flow time by hour, for weekdays and weekends."""
    return traffic.congestion(read_clean_trips(spark, data_dir))


def zone_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily pickups per zone, with the day-over-day change and a seven-day moving average."""
    return demand.zone_daily_series(read_clean_trips(spark, data_dir))


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a zone's pickups far exceed its recent baseline for that weekday."""
    return demand.find_spikes(read_clean_trips(spark, data_dir))


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups, dropoffs, net inflow and revenue per zone, with zone and borough names."""
    return places.summarise_zones(*_read_trips_and_zones(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten busiest routes."""
    return places.busiest_routes(*_read_trips_and_zones(spark, data_dir))


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the borough origin-destination table for each time period."""
    return places.flows_between_boroughs(*_read_trips_and_zones(spark, data_dir))


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, revenue, flat-fare share and fees by airport, direction and time period."""
    return places.airport_traffic(*_read_trips_and_zones(spark, data_dir))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 90th percentile travel time per route and time period."""
    return places.travel_time_percentiles(read_clean_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by how likely a cab following the observed trip flows is to end up in each."""
    return network.rank_by_flow(read_clean_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel time between zones, including pairs with too few direct trips."""
    return network.quickest_travel_times(read_clean_trips(spark, data_dir))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas by their most frequent destinations."""
    return network.catchments(read_clean_trips(spark, data_dir))
