"""Standard reports and their chart data, computed directly from staging.

A single report computes only the part of the serving table that it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.columns import filter_since
from kerbline.plans import charts, reports, serving
from kerbline.plans.datatable import (
    with_violation_place,
    mark_paired,
    count_rows_per_day,
)
from kerbline.queries.data import DataFolder, create_temp_store
from kerbline.schemas import SERVING_SINCE
from kerbline.session import materialize, run_concurrently

INJURIES_BY_LIGHTING = """
    SELECT crash_place, lighting_condition, count(*) AS crashes, sum(injuries_total) AS injuries,
           count(violation_date) AS paired_rows, max(crash_date) AS last_crash
    FROM datatable
    WHERE injuries_total >= 1
    GROUP BY crash_place, lighting_condition
"""


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eight reports on the stored serving table and union their saved results."""
    serving_store = DataFolder(spark, data_dir).serving_store()
    return reports.union_reports(
        reports.run_all_reports(serving_store, create_temp_store(spark))
    )


def scan_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the stored serving table with SQL for injury crashes by place and lighting."""
    serving_store = DataFolder(spark, data_dir).serving_store()
    return serving.scan_sql(spark, serving_store.folder, INJURIES_BY_LIGHTING)


def top_crash_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five community areas with the most crashes."""
    return reports.top_crash_places(DataFolder(spark, data_dir).located_crashes())


def top_violation_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five community areas with the most paired violation rows."""
    data = DataFolder(spark, data_dir)
    violations, areas = run_concurrently(
        spark,
        lambda: mark_paired(data.crashes, data.violations),
        lambda: data.areas.prepared(),
    )
    return reports.top_violation_places(
        with_violation_place(violations.filter("paired"), areas)
    )


def crashes_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes per day of the week."""
    return reports.crashes_by_weekday(DataFolder(spark, data_dir).served_crashes())


def violations_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paired violation rows per day of the week, using only the feeds' daily counts."""
    return _count_paired_by_weekday(
        _count_serving_rows_per_day(DataFolder(spark, data_dir))
    )


def road_defect_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five places for each of three road defects, including ties."""
    return reports.road_defect_hotspots(DataFolder(spark, data_dir).located_crashes())


def weather_crash_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes per place in rain and in snow."""
    return reports.weather_crash_places(DataFolder(spark, data_dir).located_crashes())


def uncontrolled_crash_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five places with the most crashes where there was no traffic control."""
    return reports.uncontrolled_crash_places(
        DataFolder(spark, data_dir).located_crashes()
    )


def avg_speed_limit_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean posted speed limit at crashes per day of the week."""
    return reports.avg_speed_limit_by_weekday(
        DataFolder(spark, data_dir).served_crashes()
    )


def weekday_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekday's percentage of crashes and of paired violation rows."""
    daily_counts = materialize(_count_serving_rows_per_day(DataFolder(spark, data_dir)))
    crashes = reports.aggregate_by_weekday(
        daily_counts, "date_r", "sum(crashes) AS total_crashes"
    )
    return charts.weekday_shares(
        crashes.filter("total_crashes > 0"), _count_paired_by_weekday(daily_counts)
    )


def road_defect_flow_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of the flow diagram from road defects to their top places."""
    return charts.road_defect_flow_nodes(road_defect_hotspots(spark, data_dir))


def road_defect_flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the flow diagram from road defects to their top places."""
    return charts.road_defect_flow_edges(road_defect_hotspots(spark, data_dir))


def weather_place_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf and parent nodes of the weather-by-place treemap."""
    return charts.weather_place_hierarchy(weather_crash_places(spark, data_dir))


def uncontrolled_place_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five places by uncontrolled crashes as percentages of their combined total."""
    return charts.uncontrolled_place_shares(uncontrolled_crash_places(spark, data_dir))


def speed_limit_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the axis range for the chart of mean speed limits by weekday."""
    return charts.speed_limit_axis(avg_speed_limit_by_weekday(spark, data_dir))


def _count_serving_rows_per_day(data: DataFolder) -> DataFrame:
    return count_rows_per_day(
        filter_since(data.crashes, "crash_date", SERVING_SINCE),
        filter_since(data.violations, "violation_date", SERVING_SINCE),
    )


def _count_paired_by_weekday(days: DataFrame) -> DataFrame:
    paired_days = days.filter("paired_rows > 0")
    return reports.aggregate_by_weekday(
        paired_days, "date_r", "sum(paired_rows) AS total_violations"
    )
