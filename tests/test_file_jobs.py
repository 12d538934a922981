"""Compare the jobs that read raw files with pure-Python reference implementations."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from kerbline.queries import loads, places, quality, scans, steps, storage, streams
from kerbline.schemas import CRASH_FIELDS, CRASH_INTEGER_FIELDS, VIOLATION_CELLS
from tests import brute_force as brute
from tests.compare import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def crash_load(data_dir):
    return brute.read_crash_files(brute.read_rows(data_dir, "crash_csv_files"))


@pytest.fixture(scope="module")
def violation_load(data_dir):
    return brute.read_violation_files(brute.read_rows(data_dir, "violation_json_files"))


@pytest.fixture(scope="module")
def revised_areas(spark, data_dir):
    layer_df = scans.scan_boundaries(spark, data_dir).filter(
        "layer = 'community_revised'"
    )
    return brute.Layer(
        rows_of(layer_df.orderBy("poly_seq").select("community", "rings"))
    )


@pytest.fixture(scope="module")
def current_areas(data_dir):
    areas = brute.read_rows(data_dir, "community_areas")
    return brute.Layer(brute.select_fields(areas, ["community", "rings"]))


def assert_matches_records(result_df, records: list[dict]) -> None:
    assert records
    assert_same_rows(result_df, brute.select_fields(records, result_df.columns))


def reference_serving_records(
    records: list[dict], prefix: str, integer_fields: list[str], areas: brute.Layer
) -> list[dict]:
    """Return records from 2023 onward with integers parsed and coordinates, place and date added."""
    rows = []
    for record in records:
        if record[f"{prefix}_date"].year >= 2023:
            x, y = brute.position(record)
            row = record | {
                name: int(brute.parse_number(record.get(name)))
                for name in integer_fields
            }
            row |= {f"{prefix}_longitude": x, f"{prefix}_latitude": y}
            row[f"{prefix}_place"] = areas.name_at(x, y)
            rows.append(row | {"date_r": record[f"{prefix}_date"].date()})
    return rows


def test_crash_load(spark, data_dir, crash_load):
    records, errors = crash_load
    for job in (
        loads.ingest_crashes,
        steps.crash_file_times,
        steps.crash_file_speed_limits,
    ):
        assert_matches_records(job(spark, data_dir), records)
    assert errors
    assert_same_rows(loads.validate_crash_records(spark, data_dir), errors)


def test_violation_load(spark, data_dir, violation_load):
    entries, errors = violation_load
    staged_ids = {
        row["row_id"] for row in brute.read_rows(data_dir, "staged_violations")
    }
    new_entries = [
        entry
        for entry in brute.deduplicate_by_row_id(entries)
        if entry["row_id"] not in staged_ids
    ]
    assert_matches_records(loads.ingest_violations(spark, data_dir), new_entries)
    dates_df = steps.violation_file_dates(spark, data_dir).withColumnRenamed(
        "record_no", "entry_no"
    )
    assert_matches_records(dates_df, entries)
    assert errors
    assert_same_rows(loads.validate_violation_entries(spark, data_dir), errors)


def test_resumed_load_accounts_for_every_file(
    spark, data_dir, crash_load, violation_load
):
    expected = []
    for feed, table_name, rows, errors in (
        ("crashes", "crash_csv_files", *crash_load),
        ("violations", "violation_json_files", *violation_load),
    ):
        staged = rows if feed == "crashes" else brute.deduplicate_by_row_id(rows)
        counts = Counter(row["file_id"] for row in staged)
        rejected_ids = {error[0] for error in errors}
        for (file_id,) in brute.select_fields(
            brute.read_rows(data_dir, table_name), ["file_id"]
        ):
            expected.append(
                (
                    feed,
                    file_id,
                    "rejected" if file_id in rejected_ids else "loaded",
                    counts[file_id],
                )
            )
    assert_same_rows(loads.resume_ingest_after_stop(spark, data_dir), expected)


def reference_serving_table(
    crash_load, violation_load, areas: brute.Layer
) -> list[dict]:
    """Build the expected serving table from the accepted records."""
    unmatched_by_date = defaultdict(list)
    entries = brute.deduplicate_by_row_id(violation_load[0])
    for row in reference_serving_records(entries, "violation", ["violations"], areas):
        unmatched_by_date[row["date_r"]].append(row)
    return [
        (unmatched_by_date[crash["date_r"]] or [{}]).pop(0) | crash
        for crash in reference_serving_records(
            crash_load[0], "crash", CRASH_INTEGER_FIELDS, areas
        )
    ]


def test_etl_end_to_end(spark, data_dir, crash_load, violation_load, revised_areas):
    expected = reference_serving_table(crash_load, violation_load, revised_areas)
    assert any(row.get("violation_place") for row in expected)
    assert_matches_records(loads.etl_files_to_datatable(spark, data_dir), expected)


def test_new_feed_columns_propagate_to_serving_table(
    spark, data_dir, crash_load, revised_areas
):
    rows = reference_serving_records(crash_load[0], "crash", [], revised_areas)
    derived_columns = {
        "file_id",
        "record_no",
        "crash_longitude",
        "crash_latitude",
        "crash_place",
        "date_r",
    }
    new_columns = (
        {name for row in rows for name in row} - derived_columns - set(CRASH_FIELDS)
    )
    expected = [
        row | {"column_name": n, "field_value": row.get(n)}
        for row in rows
        for n in new_columns
    ]
    assert_matches_records(loads.etl_with_new_feed_columns(spark, data_dir), expected)


def test_backfill(
    spark, data_dir, crash_load, violation_load, revised_areas, current_areas
):
    start, end = loads.BACKFILLED_PERIOD
    initial, rebuilt = (
        reference_serving_table(crash_load, violation_load, a)
        for a in (revised_areas, current_areas)
    )
    expected = [
        new if start <= str(old["date_r"]) < end else old
        for old, new in zip(initial, rebuilt)
    ]
    assert initial != expected != rebuilt
    assert_matches_records(loads.backfill_datatable_period(spark, data_dir), expected)


def test_streaming_loads(spark, data_dir, crash_load, violation_load, current_areas):
    expected_crashes = reference_serving_records(
        crash_load[0], "crash", CRASH_INTEGER_FIELDS, current_areas
    )
    assert_matches_records(
        streams.stream_crashes_to_located_table(spark, data_dir), expected_crashes
    )
    expected_violations = brute.deduplicate_by_row_id(violation_load[0])
    assert_matches_records(
        streams.stream_ingest_violations(spark, data_dir), expected_violations
    )


def test_upserts_corrected_violations(spark, data_dir, violation_load):
    staged = {
        row["row_id"]: row for row in brute.read_rows(data_dir, "staged_violations")
    }
    merged = {key: row | {"outcome": "kept"} for key, row in staged.items()}
    for entry in violation_load[0]:
        existing = merged.get(entry["row_id"])
        if not existing or brute.parse_number(entry["updated_at"]) > brute.parse_number(
            existing["updated_at"]
        ):
            outcome = "updated" if entry["row_id"] in staged else "inserted"
            merged[entry["row_id"]] = entry | {"outcome": outcome}
    assert len({row["outcome"] for row in merged.values()}) == 3
    assert_matches_records(
        storage.upsert_corrected_violations(spark, data_dir), list(merged.values())
    )


def test_bulk_load(spark, data_dir):
    readers = {
        "crash_json_files": brute.json_items,
        "violation_csv_files": brute.csv_dicts,
        "violation_json_files": lambda body: brute.json_items(body, "data"),
    }
    expected = []
    for feed, read in readers.items():
        for file in brute.read_rows(data_dir, feed):
            records = read(file["body"])
            count = len(records or [])
            expected.append((feed, file["file_id"], records is not None, count, count))
    assert_same_rows(loads.bulk_load_and_reconcile(spark, data_dir), expected)


def test_crash_json_exports(spark, data_dir):
    objects = [
        (file["file_id"], record_no, fields)
        for file in brute.read_rows(data_dir, "crash_json_files")
        for record_no, fields in enumerate(brute.json_items(file["body"]) or [])
    ]
    records = [
        {key.lower(): brute.json_text(value) for key, value in fields.items()}
        | {"file_id": file_id, "record_no": record_no}
        for file_id, record_no, fields in objects
    ]
    assert_matches_records(scans.scan_json_records(spark, data_dir), records)

    completeness_stats = []
    for key in {key for _, _, fields in objects for key in fields}:
        file_ids = [
            file_id for file_id, _, fields in objects if fields.get(key) is not None
        ]
        completeness_stats.append(
            (key, len(file_ids), len(objects) - len(file_ids), len(set(file_ids)))
        )
    assert_same_rows(scans.scan_staged_documents(spark, data_dir), completeness_stats)


def test_violation_envelopes(spark, data_dir):
    entries = [
        {"file_id": file["file_id"], "record_no": record_no}
        | {"cells": [brute.json_text(cell) for cell in cells]}
        for file in brute.read_rows(data_dir, "violation_json_files")
        for record_no, cells in enumerate(brute.json_items(file["body"], "data") or [])
    ]
    assert_matches_records(scans.scan_json_envelope(spark, data_dir), entries)
    records = [entry | dict(zip(VIOLATION_CELLS, entry["cells"])) for entry in entries]
    assert_matches_records(steps.violation_file_cells(spark, data_dir), records)


def test_violation_csv_exports(spark, data_dir):
    records = [
        fields | {"file_id": file["file_id"], "record_no": record_no}
        for file in brute.read_rows(data_dir, "violation_csv_files")
        for record_no, fields in enumerate(brute.csv_dicts(file["body"]))
    ]
    assert_matches_records(scans.scan_csv_strings(spark, data_dir), records)

    profile = rows_of(scans.scan_csv_inferred(spark, data_dir))
    assert {data_type for _, data_type, *_ in profile} == {"bigint", "double", "string"}
    for name, data_type, *stats in profile:
        fields = [record[name] or "" for record in records if name in record]
        values = [field.strip(" ") for field in fields if field.strip(" ")]
        is_numeric = bool(values) and all(map(brute.NUMBER_PATTERN.fullmatch, values))
        min_max = [
            agg(map(float, values)) if is_numeric else None for agg in (min, max)
        ]
        assert stats == [len(fields), len(values), *min_max]
        assert (data_type == "bigint") == (
            is_numeric and all(v.lstrip("+-").isdigit() for v in values)
        )


def test_relabelling(spark, data_dir, current_areas, revised_areas):
    positions = map(brute.position, brute.read_rows(data_dir, "staged_crashes"))
    transition_counts = Counter(
        (current_areas.name_at(*p), revised_areas.name_at(*p)) for p in positions
    )
    expected = [
        (old, new, count, old != new) for (old, new), count in transition_counts.items()
    ]
    assert_same_rows(places.relabel_after_boundary_change(spark, data_dir), expected)


def test_earliest_and_latest_records_include_all_fields(spark, data_dir):
    actual = {
        row[:2]: row[2:] for row in rows_of(quality.oldest_and_newest(spark, data_dir))
    }
    assert len(actual) == 4
    for feed, seq_col, time_col in (
        ("crashes", "crash_seq", "crash_date"),
        ("violations", "entry_seq", "violation_date"),
    ):
        rows = brute.read_rows(data_dir, f"staged_{feed}")
        recent_rows = [
            row for row in rows if row[time_col] and row[time_col].year >= 2024
        ]
        for label, agg in (("oldest", min), ("newest", max)):
            record = agg(recent_rows, key=lambda row: row[time_col])
            arrival_seq, event_time, _, record_json = actual[feed, label]
            assert (arrival_seq, event_time) == (record[seq_col], record[time_col])
            fields = json.loads(record_json)
            assert list(fields) == list(record)
            for name, value in record.items():
                is_temporal = isinstance(value, dt.date)
                assert (
                    value.fromisoformat(fields[name]) if is_temporal else fields[name]
                ) == value
