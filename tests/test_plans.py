"""Tests for the physical plans that jobs rely on at scale, and for job behaviour on empty tables."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbline.queries import places, quality, reports, safety, scans, steps
from kerbline.queries.catalogue import discover_jobs
from kerbline.queries.data import DataFolder
from tests.compare import capture_physical_plans, rows_of
from tests.conftest import configured, run_jobs_for


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_small_layer_is_broadcast_without_shuffle_or_python_udf(
    spark, data_dir, plan_of
):
    plan_nodes = set(nodes(plan_of(places.join_point_in_polygon(spark, data_dir))))
    assert "BroadcastHashJoin" in plan_nodes
    assert plan_nodes <= {
        "Scan",
        "Filter",
        "Project",
        "Generate",
        "AdaptiveSparkPlan",
    } | {
        "BroadcastExchange",
        "BroadcastHashJoin",
    }


def test_large_layer_is_joined_on_grid_cells_without_broadcast(
    spark, data_dir, tight_limits, plan_of
):
    plan = plan_of(places.join_point_in_zone(spark, data_dir))
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)


def test_report_prunes_columns_and_pushes_down_filters(spark, data_dir, plan_of):
    plan = plan_of(reports.road_defect_hotspots(spark, data_dir))
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan)
    assert "GreaterThanOrEqual(crash_date,2023-01-01T00:00)" in pushed_filters
    assert "In(road_defect" in pushed_filters
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "crash_date",
        "road_defect",
        "latitude",
        "longitude",
    ]


def test_full_build_scans_and_shuffles_wide_crash_rows_once(
    spark, data_dir, either_scale
):
    data = DataFolder(spark, data_dir.replace("sf0.01", "sf0.001"))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        plans = capture_physical_plans(spark, data.serving_store)
    node_details = [node for plan in plans for node in plan.split("\n\n")]
    crash_scans = [node for node in node_details if "staged_crashes" in node]
    shuffles = [node for node in node_details if re.match(r"\s*\(\d+\) Exchange", node)]
    assert sorted("damage#" in scan for scan in crash_scans) == [False, False, True]
    assert sum("damage#" in shuffle for shuffle in shuffles) <= 1
    assert not re.search("NestedLoop|Cartesian|Python|Arrow|street_name", plans[-1])


def test_csv_files_are_read_once_to_infer_and_apply_schema(spark, data_dir):
    plans = capture_physical_plans(
        spark, lambda: scans.scan_csv_inferred(spark, data_dir).count()
    )
    assert sum("regexp_extract_all(coalesce(body" in plan for plan in plans) == 1


def test_camera_joins_avoid_unnecessary_fan_out(spark, data_dir, plan_of):
    plan = plan_of(safety.crashes_before_and_after_camera(spark, data_dir))
    assert re.search(r"Left keys.*_cube.*stretch", plan)
    assert "Join type: LeftSemi" in plan_of(
        places.camera_coverage_by_place(spark, data_dir)
    )


def test_zone_repair_compares_edges_once(spark, data_dir):
    plans = capture_physical_plans(
        spark, lambda: quality.repair_zone_geometry(spark, data_dir).count()
    )
    assert sum(bool(re.search(r"Left keys.*cell_x", plan)) for plan in plans) == 1


def test_multi_column_sort_returns_expected_order(spark, data_dir):
    rows = rows_of(steps.sorted_weather_and_light_counts(spark, data_dir))
    assert len(rows) > 20
    assert rows == sorted(
        rows, key=lambda r: (r[0] is None, r[0], -r[2], r[1] is None, r[1])
    )


def test_sampling_applies_group_limit_before_shuffle(spark, data_dir, plan_of):
    plan_nodes = nodes(plan_of(places.sample_crashes_per_place(spark, data_dir)))
    assert plan_nodes.index("WindowGroupLimit") < plan_nodes.index("Exchange")


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(data_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


# Expected row counts for jobs that return rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "crashes_by_weekday_and_hour": 168,
    "number_coercion_audit": 9,
    "profile_crash_columns": 45,
    "reconcile_counts": 2,
    "speed_limit_value_range": 1,
    "speed_limit_extremes": 1,
}


@pytest.fixture(scope="module")
def empty_results(request, empty_dir):
    return run_jobs_for(request, empty_dir)


@pytest.mark.parametrize("name", discover_jobs())
def test_job_handles_empty_tables(empty_results, name):
    assert empty_results[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
