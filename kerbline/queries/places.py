"""Point-in-polygon joins and analyses by place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.containment import PolygonIndex
from kerbline.plans import places
from kerbline.plans.cleaning import with_place
from kerbline.plans.etl import build_layer_index
from kerbline.queries.data import REVISED_LAYER, DataFolder, create_temp_store
from kerbline.session import run_concurrently


def join_point_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each crash to the community area that contains its coordinates."""
    data = DataFolder(spark, data_dir)
    return with_place(*data.crashes_and_areas(), "crash_seq").selectExpr(
        "crash_seq", "longitude", "latitude", "poly_seq", "place AS crash_place"
    )


def join_point_in_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each crash to its street zone, using a layer whose size scales with the data."""
    data = DataFolder(spark, data_dir)
    zones = PolygonIndex(data.table("street_zones"), "zone_seq", "zone_name")
    located = with_place(data.crashes, zones, "crash_seq")
    return located.selectExpr("crash_seq", "poly_seq AS zone_seq", "place AS zone_name")


def relabel_after_boundary_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how crashes are reassigned between places under the revised boundaries."""
    data = DataFolder(spark, data_dir)
    current_areas, revised_areas = run_concurrently(
        spark,
        lambda: data.areas.prepared(),
        lambda: build_layer_index(data.table("boundary_files"), REVISED_LAYER),
    )
    return places.relabel_after_boundary_change(
        data.crashes, current_areas, revised_areas
    )


def area_crash_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crashes per square kilometre for each area."""
    data = DataFolder(spark, data_dir)
    return places.area_crash_density(*data.crashes_and_areas())


def snap_unplaced_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest area for crashes on a boundary, in a hole or just outside the city."""
    data = DataFolder(spark, data_dir)
    return places.snap_unplaced_crashes(*data.crashes_and_areas())


def worst_street_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five street blocks with the most crashes in each place."""
    data = DataFolder(spark, data_dir)
    return places.worst_street_blocks(*data.crashes_and_areas())


def violation_totals_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank places by recorded violations, alongside the standard report's paired row counts."""
    data = DataFolder(spark, data_dir)
    return places.violation_totals_by_place(*data.feeds_and_areas())


def incidents_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank places by distinct incidents, deduplicating reloads, amendments and repeat reports."""
    data = DataFolder(spark, data_dir)
    return places.incidents_by_place(*data.crashes_and_areas())


def camera_coverage_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each place's crashes that occurred near a camera active that day."""
    data = DataFolder(spark, data_dir)
    return places.camera_coverage_by_place(*data.feeds_and_areas())


def top_causes_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common primary causes of crashes in each place."""
    data = DataFolder(spark, data_dir)
    return places.top_causes_per_place(*data.crashes_and_areas())


def place_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each place's monthly crash counts month over month and year over year."""
    data = DataFolder(spark, data_dir)
    return places.place_monthly_trend(*data.crashes_and_areas())


def approx_distinct_crash_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct crash reports per place and month, with totals."""
    data = DataFolder(spark, data_dir)
    return places.approx_distinct_crash_reports(*data.crashes_and_areas())


def approx_violation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the daily violation counts per camera in each place."""
    data = DataFolder(spark, data_dir)
    return places.approx_violation_quantiles(data.violations, data.areas)


def sample_crashes_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic weighted sample of each place's crashes, small enough for a map."""
    data = DataFolder(spark, data_dir)
    return places.sample_crashes_per_place(*data.crashes_and_areas())


def place_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both feeds by place and day without dropping rows, and return the stored panel."""
    data = DataFolder(spark, data_dir)
    panel = places.build_place_day_panel(*data.feeds_and_areas())
    return create_temp_store(spark).replace("place_day_panel", panel)


def crash_violation_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily violation and crash counts for each place."""
    data = DataFolder(spark, data_dir)
    panel = places.build_place_day_panel(*data.feeds_and_areas())
    return places.crash_violation_correlation(panel)
