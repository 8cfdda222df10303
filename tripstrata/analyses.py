"""Registry of the audits, reports and models that can be run on a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripstrata.catalog import ancestry, files, health, history, landings
from tripstrata.catalog.inventory import Inventory, list_landing
from tripstrata.estimates import sketches
from tripstrata.models import anomalies, clusters, forecast, tariffs
from tripstrata.models.trip_models import DurationModel, FareModel, TipModel
from tripstrata.operators.cleaning import TripLimits
from tripstrata.plans.bronze import to_raw_layout
from tripstrata.plans.warehouse import Warehouse
from tripstrata.quality import billing, deliveries, rejects, values
from tripstrata.reports import demand, network, places, revenue, traffic

# Maps each analysis name to its function, followed by its input names in argument order.
ANALYSES = {
    "snapshot_history": (history.list_versions, "snapshots", "tables"),
    "table_growth": (history.summarise_growth, "snapshots", "tables"),
    "snapshot_lineage": (ancestry.trace_lineage, "snapshots", "tables"),
    "snapshot_log_audit": (health.audit_snapshot_log, "snapshots", "entries"),
    "stale_tables": (health.find_stale_tables, "snapshots", "tables"),
    "pending_loads": (
        landings.find_pending_loads,
        "listings",
        "tables",
        "snapshots",
        "entries",
    ),
    "landing_problems": (landings.find_landing_problems, "listings"),
    "missing_months": (landings.find_missing_months, "listings"),
    "load_latency": (
        landings.measure_load_latency,
        "listings",
        "tables",
        "snapshots",
        "entries",
    ),
    "storage_footprint": (files.measure_storage, "tables", "snapshots", "entries"),
    "compaction_candidates": (
        files.find_compaction_candidates,
        "tables",
        "snapshots",
        "entries",
    ),
    "expirable_files": (files.find_expirable_files, "tables", "snapshots", "entries"),
    "reject_reasons": (rejects.count_reject_reasons, "bronze", "limits"),
    "misdated_pickups": (rejects.classify_misdated, "bronze"),
    "delivery_scorecard": (rejects.score_deliveries, "bronze", "limits"),
    "cleaning_bias": (rejects.measure_cleaning_bias, "bronze", "limits"),
    "declared_column_checks": (deliveries.run_declared_checks, "bronze", "checks"),
    "duplicate_trips": (deliveries.find_duplicates, "bronze"),
    "column_profile": (deliveries.profile_columns, "bronze"),
    "vendor_feed_gaps": (deliveries.find_feed_gaps, "bronze"),
    "unmapped_codes": (values.find_unmapped_codes, "bronze", "zones", "limits"),
    "duration_audit": (values.audit_durations, "silver"),
    "monthly_value_drift": (values.measure_drift, "silver"),
    "fare_total_mismatches": (billing.find_total_mismatches, "silver"),
    "reversal_netting": (billing.net_reversals, "bronze", "limits"),
    "route_fare_outliers": (billing.find_fare_outliers, "silver"),
    "dashboard_cube": (revenue.cube, "silver"),
    "calendar_week_trends": (revenue.by_calendar_week, "silver"),
    "revenue_bridge": (revenue.monthly_bridge, "silver"),
    "monthly_payment_mix": (revenue.payment_mix, "silver"),
    "revenue_components": (revenue.by_charge, "bronze", "limits"),
    "distance_band_pricing": (revenue.by_distance_band, "silver"),
    "weekday_hour_demand": (demand.by_hour_of_week, "silver"),
    "zone_daily_trends": (demand.zone_daily_series, "silver"),
    "zone_demand_spikes": (demand.find_spikes, "silver"),
    "trips_in_progress": (traffic.daily_concurrency, "silver"),
    "congestion_index": (traffic.congestion, "silver"),
    "zone_summary": (places.summarise_zones, "silver", "zones"),
    "top_routes": (places.busiest_routes, "silver", "zones"),
    "borough_flows": (places.flows_between_boroughs, "silver", "zones"),
    "airport_traffic": (places.airport_traffic, "silver", "zones"),
    "route_duration_percentiles": (places.travel_time_percentiles, "silver"),
    "zone_flow_rank": (network.rank_by_flow, "silver"),
    "zone_travel_times": (network.quickest_travel_times, "silver"),
    "zone_catchments": (network.catchments, "silver"),
    "approx_trip_quantiles": (sketches.hourly_quantiles, "silver"),
    "approx_frequent_routes": (sketches.frequent_routes, "silver"),
    "fare_model": (FareModel().backtest, "silver"),
    "monthly_rate_card": (tariffs.rate_cards, "silver"),
    "duration_model": (DurationModel().backtest, "silver"),
    "tip_model": (TipModel().backtest, "silver"),
    "zone_demand_forecast": (forecast.backtest, "silver"),
    "zone_demand_outlook": (forecast.outlook, "silver"),
    "zone_profile_clusters": (clusters.cluster_zones, "silver"),
    "trip_anomaly_scores": (anomalies.score_trips, "silver"),
}


class MissingInput(ValueError):
    """Raised when an analysis requires an external input that was not provided."""


class AnalysisInputs:
    """Loads analysis inputs on demand from a warehouse and from external files."""

    def __init__(
        self,
        warehouse: Warehouse,
        zones_path: str | None = None,
        landing_path: str | None = None,
        checks_path: str | None = None,
    ):
        self.warehouse = warehouse
        self.zones_path = zones_path
        self.landing_path = landing_path
        self.checks_path = checks_path
        self._inventory = Inventory(warehouse.spark, [warehouse.root])

    def bronze(self) -> DataFrame:
        return to_raw_layout(self.warehouse.bronze.read())

    def silver(self) -> DataFrame:
        return self.warehouse.silver.read()

    def limits(self) -> TripLimits:
        return self.warehouse.limits

    def tables(self) -> DataFrame:
        return self._inventory.tables()

    def snapshots(self) -> DataFrame:
        return self._inventory.snapshots()

    def entries(self) -> DataFrame:
        return self._inventory.entries()

    def zones(self) -> DataFrame:
        if not self.zones_path:
            raise MissingInput("this analysis needs the zone lookup")
        return self.warehouse.spark.read.parquet(self.zones_path)

    def checks(self) -> DataFrame:
        if not self.checks_path:
            raise MissingInput("this analysis needs the table of declared checks")
        return self.warehouse.spark.read.parquet(self.checks_path)

    def listings(self) -> DataFrame:
        if not self.landing_path:
            raise MissingInput("this analysis needs the landing folder")
        any_table = self.tables().first()
        return list_landing(
            self.warehouse.spark,
            self.landing_path,
            any_table.warehouse_id if any_table else 0,
        )


def run_analysis(name: str, inputs: AnalysisInputs) -> DataFrame:
    """Run the named analysis from :data:`ANALYSES` on the current state of a warehouse."""
    analysis, *input_names = ANALYSES[name]
    return analysis(*(getattr(inputs, input_name)() for input_name in input_names))
