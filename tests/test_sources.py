"""Tests for the CSV, JSON and shapefile readers. The corrupt files are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
import struct

from kerbline.plans import bulk
from kerbline.sources import csv_files, json_files
from kerbline.sources.files import assign_file_ids, read_text_files
from tests.brute_force import json_text
from tests.builders import TOWN_POLYGONS, binary_files, box, day, shapefile, text_files
from tests.compare import assert_same_rows, rows_of


def make_file_bodies(spark, *texts):
    return text_files(spark, texts).select("file_id", "body")


def test_reads_directory_and_assigns_file_ids_in_name_order(spark, tmp_path):
    (tmp_path / "b c.csv").write_bytes("\N{BYTE ORDER MARK}A\né\n".encode())
    (tmp_path / "a.csv").write_bytes(b"A\r\n\xff")
    files_df = assign_file_ids(read_text_files(spark, str(tmp_path)))
    assert_same_rows(
        files_df.select("file_id", "file_name", "body"),
        [
            (0, f"file:{tmp_path}/a.csv", "A\r\n\N{REPLACEMENT CHARACTER}"),
            (1, f"file:{tmp_path}/b c.csv", "A\né\n"),
        ],
    )


def test_csv_parsing_matches_stdlib(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('a,,""\r\n é', k=rng.randrange(16))) for _ in range(3000)
    ]
    records_df = csv_files.parse_csv_records(
        make_file_bodies(spark, *(f"H\n{text}" for text in texts)), {"H": "h"}
    )
    fields_sql = "array(h) || coalesce(surplus_fields, array())"
    expected = [
        (file_id, record_no, record)
        for file_id, text in enumerate(texts)
        for record_no, record in enumerate(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        )
    ]
    assert_same_rows(
        records_df.selectExpr("file_id", "record_no", fields_sql), expected
    )


def test_fields_beyond_max_columns_overflow_into_map(spark):
    records_df = csv_files.scan_csv_strings(
        make_file_bodies(spark, "Z\n1", "junk,Z\nx,2"), max_columns=1
    )
    assert_same_rows(
        records_df.select("Z", "other_fields.junk"), [("1", None), ("2", "x")]
    )
    documents_df = json_files.json_documents(
        make_file_bodies(spark, '[{"Z": 1}, {"junk": "x", "Z": 2}]')
    )
    flattened_df = json_files.flatten_documents(documents_df, max_columns=1)
    assert_same_rows(
        flattened_df.select("Z", "other_fields.junk"), [("1", None), ("2", "x")]
    )


def test_overflow_columns_keep_inferred_types(spark, store):
    header = ",".join(f"c{i:04}" for i in range(1000))
    fields = ",".join("1" * 1000)
    wide_csv = f"{header},n,x,y\n{fields}, {2**62} ,1,7\n{fields},,2.5,z"
    bulk.load_inferred_csv(
        store, "typed", make_file_bodies(spark, wide_csv, f"{header}\n{fields}")
    )
    typed_df = store.read("typed")
    assert dict(typed_df.dtypes)["c0999"] == "bigint"
    value_exprs = "other_fields:n::bigint", "other_fields:x::double"
    assert_same_rows(
        typed_df.selectExpr("schema_of_variant(other_fields)", *value_exprs),
        [
            ("OBJECT<n: BIGINT, x: DOUBLE, y: STRING>", 2**62, 1.0),
            ("OBJECT<n: VOID, x: DOUBLE, y: STRING>", None, 2.5),
            (None, None, None),
        ],
    )


def test_excessively_nested_json_does_not_fail_other_files(spark):
    deep, too_deep = ('[{"a":' * depth + "1.0" + "}]" * depth for depth in (400, 1000))
    files_df = make_file_bodies(
        spark, *(f'{{"data": [[{cell}]]}}' for cell in (deep, too_deep))
    )
    assert_same_rows(
        json_files.envelope_entries(files_df), [(0, 0, [deep]), (1, None, None)]
    )


def test_malformed_json_detection_matches_stdlib(spark):
    valid_json = r'{"m": {"a": -1.5e3}, "data": [[0, "x\"1.0", null], [2.50, true]]}'
    rng, texts, expected = random.Random(0), [], []
    for file_id in range(2000):
        offset = rng.randrange(len(valid_json) + 1)
        inserted = rng.choice([*'[]{}",:.-0e\\ ', ""])
        texts.append(
            valid_json[:offset] + inserted + valid_json[offset + rng.randrange(3) :]
        )
        try:
            entries = json.loads(texts[-1], parse_int=str, parse_float=str)["data"]
            text_entries = [list(map(json_text, list.copy(cells))) for cells in entries]
            expected += [(file_id, *entry) for entry in enumerate(text_entries)]
        except (ValueError, KeyError, TypeError):
            expected.append((file_id, None, None))
    assert_same_rows(
        json_files.envelope_entries(make_file_bodies(spark, *texts)), expected
    )


def test_duplicate_json_keys_keep_last_value(spark):
    documents_df = json_files.json_documents(
        make_file_bodies(spark, '[{"a": 1, "b": 0.10, "a": 3}]')
    )
    assert documents_df.first().document == {"a": "3", "b": "0.10"}
    assert documents_df.selectExpr("explode(document)").count() == 2


def test_each_csv_file_is_parsed_with_its_own_header(spark):
    long_text = "🚗" * 200_000
    first_body = '\nA,B\r\n"say ""hi"",\r\n\r\nthen go",\r\n\r\n x \r\n1,2,3,\r\n'
    files_df = make_file_bodies(spark, first_body, f"C,A\n{long_text},\\N", "", "A,B\n")
    records_df = csv_files.scan_csv_strings(files_df)
    assert records_df.columns == [
        "file_id",
        "record_no",
        "surplus_fields",
        "A",
        "B",
        "C",
    ]
    assert_same_rows(
        records_df,
        [
            (0, 0, None, 'say "hi",\r\n\r\nthen go', "", None),
            (0, 1, None, " x ", None, None),
            (0, 2, ["3", ""], "1", "2", None),
            (1, 0, None, "\\N", None, long_text),
        ],
    )


def test_parses_csv_file_larger_than_one_batch(spark):
    files_df = make_file_bodies(
        spark, "N\n" + "\n".join(map(str, range(12_000))), "N\n0"
    )
    records_df = csv_files.parse_csv_records(files_df.coalesce(1), {"N": "N"})
    assert records_df.filter("N = string(record_no)").count() == 12_001


def test_single_nonconforming_value_widens_inferred_type(spark, store):
    first_body = 'n,wide,N,text,empty\n 1 ,1,1.5,1,\n"-2",9223372036854775808,2,1d, \n'
    types_df = bulk.load_inferred_csv(
        store, "typed", make_file_bodies(spark, first_body, "n,text\n+3", "unused\n")
    )
    assert_same_rows(
        types_df,
        [
            ("n", "bigint", 3, 3, -2.0, 3.0),
            ("wide", "double", 2, 2, 1.0, 2.0**63),
            ("N", "double", 2, 2, 1.5, 2.0),
            ("text", "string", 3, 2, None, None),
            ("empty", "string", 2, 0, None, None),
            ("unused", "string", 0, 0, None, None),
        ],
    )
    typed_df = store.read("typed").select("N", "n_2", "text")
    assert_same_rows(typed_df, [(1.5, 1, "1"), (2.0, -2, "1d"), (None, 3, None)])


def test_json_cells_preserve_source_text(spark):
    body = r"""{"meta": {"data": [[0]]},
        "data": [[1.10, 1E3, -0, true, null, "", "é🚗\ud800", {"a": [2.50, "\""]}], []]}"""
    cells = ["1.10", "1E3", "-0", "true", None, "", "é🚗�", r'{"a":[2.50,"\""]}']
    assert rows_of(json_files.envelope_entries(make_file_bodies(spark, body))) == [
        (0, 0, cells),
        (0, 1, []),
    ]


def test_malformed_envelope_yields_no_partial_entries(spark):
    malformed = [
        "",
        "<html>503</html>",
        '{"data": [[1], [2',
        '{"data": [[1]]} junk',
        '{"error": true}',
    ]
    malformed += [
        '{"data": [[1], null]}',
        '{"data": {}}',
        '[{"data": [[1]]}]',
        '{"data": [[NaN]]}',
    ]
    malformed += ["{'data': [[1]]}", "null", "[" * 100_000]
    entries_df = json_files.envelope_entries(
        make_file_bodies(spark, *malformed, '{"data": []}')
    )
    assert_same_rows(entries_df, [(i, None, None) for i in range(len(malformed))])


def test_read_crash_json_maps_fields_by_key_and_records_unreadable_files(spark, store):
    valid_json = (
        '[{"NUM_UNITS": 2, "OTHER": 1, "CRASH_RECORD_ID": ""}, {"num_units": 3}]'
    )
    files_df = text_files(
        spark, [valid_json, valid_json[:-5], '{"NUM_UNITS": 2}', "[{}, 1]", "[]"]
    )
    records_df = bulk.read_crash_json(store, files_df)
    actual_df = records_df.select(
        "file_id", "record_no", "crash_record_id", "num_units"
    )
    assert_same_rows(actual_df, [(0, 0, "", "2"), (0, 1, None, None)])
    assert_same_rows(
        store.read("unreadable_files"), [(i, f"file-{i}") for i in (1, 2, 3)]
    )


def test_staged_documents_keep_every_key(spark, store):
    first_body = '[{"a": "", "A": null, "x.`y": {"z": 1}}, {}]'
    files_df = make_file_bodies(spark, first_body, '[{"a": 1, "file_id": 2}]')
    bulk.stage_documents(store, "documents", files_df)
    documents_df = store.read("documents")
    assert json_files.flatten_documents(documents_df).columns == [
        "A",
        "a",
        "file_id",
        "x.`y",
    ]
    expected = [("A", 0, 3, 0), ("a", 2, 1, 2), ("file_id", 1, 2, 1), ("x.`y", 1, 2, 1)]
    assert_same_rows(bulk.profile_document_completeness(documents_df), expected)


def test_bulk_load_preserves_all_fields_and_parses_valid_dates(spark, store):
    long_entry = [None] * 10 + ["2023-03-04T00:00:00"] + [None] * 6 + ["extra"]
    checks_df = bulk.bulk_load_and_reconcile(
        store,
        text_files(
            spark, ['[{"CRASH_DATE": "1/2/2023 1:00:00 AM", "X": 1}, {}]', "[{}"]
        ),
        text_files(spark, ["VIOLATION_DATE\nnever,extra\n\n", ""]),
        text_files(spark, [json.dumps({"data": [long_entry, []]}), '{"data": []}']),
    )
    expected_counts = [
        (True, 2),
        (False, 0),
        (True, 1),
        (True, 0),
        (True, 2),
        (True, 0),
    ]
    actual = rows_of(
        checks_df.orderBy("feed", "file_id").drop("feed", "file_id", "file_name")
    )
    assert actual == [
        (is_readable, num_rows, num_rows) for is_readable, num_rows in expected_counts
    ]
    crashes_df = store.read("crash_json_files").selectExpr("event_day", "document['X']")
    assert_same_rows(crashes_df, [(day("2023-01-02"), "1"), (None, None)])
    csv_df = store.read("violation_csv_files").select("event_day", "surplus_fields")
    assert rows_of(csv_df) == [(None, ["extra"])]
    entries_df = store.read("violation_json_files").select("event_day", "surplus_cells")
    assert_same_rows(entries_df, [(day("2023-03-04"), ["extra"]), (None, None)])


def test_corrupt_layers_are_rejected_with_a_reason(spark, store):
    shp, dbf, cpg = shapefile("x", [("SÜD", [box(1, 1, 2, 2)])] * 2).values()
    single_record_layer = shapefile("x", TOWN_POLYGONS[:1])
    corrupt_layers = {
        "shp file is missing": (None, dbf, cpg),
        "dbf file is missing": (shp, None, cpg),
        "shp file is cut off": (shp[:236], dbf, cpg),
        "dbf file is cut off": (shp, dbf[:-1], cpg),
        "not a shapefile": (b"<html>" * 50, dbf, cpg),
        "shape type 1 ": (shp[:32] + struct.pack("<i", 1) + shp[36:], dbf, cpg),
        "2 shapes but 1 ": (shp, single_record_layer["x.dbf"], cpg),
        "no field community": (shp, dbf.replace(b"community", b"somewhere"), cpg),
        "decode byte": (shp, dbf.replace("Ü".encode(), b"\xff\xff"), cpg),
        "unknown encoding": (shp, dbf, b"runes"),
        "buffer": (shp[:148] + struct.pack("<i", 10**9) + shp[152:], dbf, cpg),
    }
    files = {
        f"{name}.{extension}": content
        for name, contents in corrupt_layers.items()
        for extension, content in zip(("shp", "dbf", "cpg"), contents)
        if content is not None
    }
    valid_df = bulk.load_boundaries(
        store, binary_files(spark, files | single_record_layer)
    )
    assert rows_of(valid_df.select("layer")) == [("x",)]
    reasons = dict(rows_of(store.read("rejected_layers")))
    assert reasons.keys() == corrupt_layers.keys()
    assert [reason for name, reason in reasons.items() if name not in reason] == []
