"""Data quality checks for the staged feeds and the street zone layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.plans import quality, zones
from kerbline.queries.data import DataFolder
from kerbline.session import ensure_min_parallelism


def oldest_and_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest full records in each feed's recent data."""
    data = DataFolder(spark, data_dir)
    return quality.get_feed_time_bounds(data.crashes, data.violations)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts of both feeds from staging to the serving table."""
    data = DataFolder(spark, data_dir)
    return quality.reconcile_counts(data.crashes, data.violations)


def pairing_loss_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data that positional pairing drops from the serving table on each day."""
    data = DataFolder(spark, data_dir)
    return quality.pairing_loss_by_day(data.crashes, data.violations)


def unplaced_row_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why rows in either feed do not match a community area."""
    data = DataFolder(spark, data_dir)
    return quality.unplaced_row_reasons(*data.feeds_and_areas())


def number_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that lenient numeric coercion truncates or replaces with 0."""
    data = DataFolder(spark, data_dir)
    return quality.number_coercion_audit(data.crashes, data.violations)


def profile_crash_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the staged crashes."""
    return quality.profile_text_columns(
        ensure_min_parallelism(DataFolder(spark, data_dir).crashes)
    )


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per category that the reports miss because of case or whitespace padding."""
    return quality.category_spellings(DataFolder(spark, data_dir).crashes)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag between event time and ingestion into staging, by month."""
    data = DataFolder(spark, data_dir)
    return quality.late_arrival_profile(data.crashes, data.violations)


def validate_zone_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometry faults of malformed street zones."""
    return zones.validate_zone_geometry(
        DataFolder(spark, data_dir).table("street_zones")
    )


def repair_zone_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the street zones with malformed polygons repaired."""
    return zones.repair_zone_geometry(DataFolder(spark, data_dir).table("street_zones"))
