"""Entry points that run the data quality audits on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstrata.quality import billing, deliveries, rejects, values
from tripstrata.sources.inputs import read_clean_trips, read_raw_trips, read_tables


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per file that fail each cleaning rule, and those that fail only that rule."""
    return rejects.count_reject_reasons(read_raw_trips(spark, data_dir))


def misdated_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pickups outside their file's month as adjacent-month spillover or clock errors."""
    return rejects.classify_misdated(read_raw_trips(spark, data_dir))


def delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each monthly file's completeness from its reject rate, empty days and volume."""
    return rejects.score_deliveries(read_raw_trips(spark, data_dir))


def cleaning_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the paid trips and revenue dropped by the passenger count rule, by vendor and payment method."""
    return rejects.measure_cleaning_bias(read_raw_trips(spark, data_dir))


def declared_column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every check in ``column_checks`` against the raw trips."""
    return deliveries.run_declared_checks(
        *read_tables(spark, data_dir, "raw_trips", "column_checks")
    )


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides recorded more than once: exact duplicates, amendments or reversals."""
    return deliveries.find_duplicates(read_raw_trips(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column of each monthly file."""
    return deliveries.profile_columns(read_raw_trips(spark, data_dir))


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour between a vendor's consecutive pickups."""
    return deliveries.find_feed_gaps(read_raw_trips(spark, data_dir))


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor, payment and zone codes with no lookup entry."""
    return values.find_unmapped_codes(
        *read_tables(spark, data_dir, "raw_trips", "taxi_zones")
    )


def duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, negative and implausibly long durations per vendor."""
    return values.audit_durations(read_clean_trips(spark, data_dir))


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the fare, distance and tip distributions."""
    return values.measure_drift(read_clean_trips(spark, data_dir))


def fare_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billed totals that differ from the sum of their charges, by vendor and gap in cents."""
    return billing.find_total_mismatches(read_clean_trips(spark, data_dir))


def reversal_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue gross and net of refunds."""
    return billing.net_reversals(read_raw_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that cost more than twice or less than half their route's median fare."""
    return billing.find_fare_outliers(read_clean_trips(spark, data_dir))
