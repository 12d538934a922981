"""Chart data for the standard reports. Rendering is left to downstream tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc

from kerbline.operators.summaries import (
    build_flow_edges,
    build_flow_nodes,
    hierarchy_totals,
    with_pct_of_total,
    value_range,
)

SPEED_AXIS_PADDING = 5


def weekday_shares(crash_report: DataFrame, violation_report: DataFrame) -> DataFrame:
    """Return pie chart data: each weekday's percentage of crashes and of paired violation rows."""
    crashes = crash_report.selectExpr(
        "'crashes' AS series", "weekday", "total_crashes AS total"
    )
    violations = violation_report.selectExpr(
        "'violations'", "weekday", "total_violations"
    )
    return with_pct_of_total(crashes.union(violations), "total", within=["series"])


def road_defect_flow_nodes(hotspots: DataFrame) -> DataFrame:
    """Return flow diagram nodes: road defects and places, with their ids and crash totals."""
    return build_flow_nodes(
        hotspots, "road_defect", "crash_place", "total_crashes", _link_order()
    )


def road_defect_flow_edges(hotspots: DataFrame) -> DataFrame:
    """Return flow diagram edges: weighted links from road defects to places, as node id pairs."""
    return build_flow_edges(
        hotspots, "road_defect", "crash_place", _link_order()
    ).selectExpr(
        "source_id",
        "target_id",
        "road_defect AS source_label",
        "crash_place AS target_label",
        "total_crashes",
    )


def _link_order() -> list[Column]:
    return [asc("road_defect"), desc("total_crashes"), asc_nulls_last("crash_place")]


def weather_place_hierarchy(weather_report: DataFrame) -> DataFrame:
    """Return treemap data: crashes by weather and place.

    The colour value is the crash-weighted mean of the leaf totals.
    """
    path = ["weather_condition", "crash_place"]
    totals = hierarchy_totals(weather_report, path, "total_crashes", "total_crashes")
    return totals.withColumnRenamed("weighted_mean", "colour_value")


def uncontrolled_place_shares(uncontrolled_report: DataFrame) -> DataFrame:
    """Return sunburst data: each place's percentage of the report total and colour scale bounds."""
    return with_pct_of_total(uncontrolled_report, "total_crashes").selectExpr(
        "*",
        "min(total_crashes) OVER () AS scale_low",
        "max(total_crashes) OVER () AS scale_high",
    )


def speed_limit_axis(speed_report: DataFrame) -> DataFrame:
    """Return the padded axis range for the bar chart of mean speed limit by weekday."""
    return value_range(speed_report, "avg_speed_limit", SPEED_AXIS_PADDING)
