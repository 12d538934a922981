"""Each built-in job with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

import duckdb
import pytest

from kerbline.queries.catalogue import discover_jobs
from kerbline.queries.statements import has_statement, statement
from tests.compare import (
    assert_matches_statement,
    assert_same_rows,
    duckdb_over,
    materialize_statement,
)
from tests.conftest import LOW_THRESHOLD_CONF, configured, run_jobs_for

JOBS_WITH_STATEMENTS = sorted(filter(has_statement, discover_jobs()))

# Jobs whose plans change when a key is skewed or a lookup table is too large to broadcast.
SIZE_AWARE_JOBS = """
    build_datatable camera_site_history crash_amendment_log crash_blackspot_clusters
    crash_violation_pairs crashes_before_and_after_camera join_point_in_zone
    link_duplicate_reports nearest_camera_to_crash pairing_loss_by_day sink_insert_if_absent
    snap_unplaced_crashes stream_crash_bursts stream_positional_pairs unplaced_row_reasons
    upsert_amended_crashes camera_coverage_by_place stream_place_day_counts stream_top_crash_places
""".split()


@pytest.fixture(scope="module")
def results(request, data_dir):
    return run_jobs_for(request, data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_STATEMENTS)
def test_job_matches_reference_sql(results, data_dir, name):
    assert_matches_statement(results[name].result(), data_dir, name)


def test_reference_sql_runs_standalone(data_dir):
    standalone_rows = (
        duckdb_over.__wrapped__(data_dir).sql(statement("run_all_reports")).fetchall()
    )
    assert_same_rows(
        standalone_rows,
        materialize_statement(data_dir, "run_all_reports")
        .table("run_all_reports")
        .fetchall(),
    )


@pytest.fixture(scope="module")
def lopsided_dir(data_dir, tmp_path_factory) -> str:
    """Write a small, skewed copy of the tables where each key has one value in a third of the rows.

    The hot values are synthetic. A tenth of the rows have nulls instead.
    """
    output_dir = tmp_path_factory.mktemp("lopsided")
    source_dir = data_dir.replace("sf0.01", "sf0.001")

    def copy_with_skew(
        table_name: str, seq_col: str, *hot_value_groups: dict[str, str]
    ) -> None:
        skew_exprs = [
            f"""CASE WHEN hash({seq_col} * {i}) % 3 = 0 THEN {value}
                     WHEN hash({seq_col} * {i}) % 10 > 0 OR '{column}' = 'violation_date' THEN {column}
                END AS {column}"""
            for i, hot_values in enumerate(hot_value_groups, start=1)
            for column, value in hot_values.items()
        ]
        replace_clause = f"REPLACE ({', '.join(skew_exprs)})" if skew_exprs else ""
        query = f"SELECT * {replace_clause} FROM '{source_dir}/{table_name}.parquet' ORDER BY hash({seq_col})"
        duckdb.sql(query).write_parquet(f"{output_dir}/{table_name}.parquet")

    position = {"latitude": "'40.50011'", "longitude": "'-64.50013'"}
    crash_event = {
        "crash_date": "TIMESTAMP '2023-03-12 02:30:00'",
        "street_name": "'BUSY ST'",
    }
    crash_event |= {"street_no": "'1'", "street_direction": "'N'"}
    copy_with_skew(
        "staged_crashes",
        "crash_seq",
        {"crash_record_id": "'busy'"},
        crash_event,
        position,
    )
    camera_day = {"violation_date": "TIMESTAMP '2023-03-12'"}
    copy_with_skew(
        "staged_violations", "entry_seq", {"camera_id": "'BUSY'"}, camera_day, position
    )
    triangle = "[[[-64.501, 40.5], [-64.5, 40.5], [-64.5, 40.501]]]::DOUBLE[][][]"
    copy_with_skew("street_zones", "zone_seq", {"rings": triangle})
    copy_with_skew("community_areas", "poly_seq")
    return str(output_dir)


@pytest.fixture(scope="module")
def lopsided_results(request, spark, lopsided_dir):
    with configured(spark, LOW_THRESHOLD_CONF):
        return run_jobs_for(request, lopsided_dir)


@pytest.mark.parametrize("name", SIZE_AWARE_JOBS)
def test_job_matches_reference_sql_on_skewed_data(lopsided_results, lopsided_dir, name):
    assert_matches_statement(lopsided_results[name].result(), lopsided_dir, name)
