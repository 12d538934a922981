"""End-to-end tests of the ETL and report jobs on files, with hand-computed expected results.

All input files, both valid and malformed, are synthetic.
"""

from __future__ import annotations

import json
import os
import uuid

import pytest

from kerbline import cli, schemas
from kerbline.operators.columns import MissingColumnsError
from kerbline.operators.containment import PolygonIndex
from kerbline.plans import datatable, ingest, reports, screening
from kerbline.plans.audit import audit_datatable
from kerbline.plans.etl import build_layer_index
from kerbline.plans.serving import scan_sql
from kerbline.session import PART_BYTES, TASK_ROWS
from kerbline.sinks.layout import build_time_layout
from kerbline.sinks.store import Store
from kerbline.sources.files import read_text_files
from tests import builders as build
from tests.builders import (
    TOWN_POLYGONS,
    csv_body,
    day,
    write_files,
    envelope,
    text_files,
)
from tests.compare import assert_same_rows, damaged_except, rows_of
from tests.conftest import configured

CRASH_HEADER = """crash_record_id crash_date posted_speed_limit traffic_control_device
    weather_condition road_defect injuries_total longitude latitude""".split()
CRASHES = [
    dict(zip(CRASH_HEADER, line.split("|")))
    for line in (
        "c0|12/31/2022 11:59:59 PM|30|NO CONTROLS|RAIN|RUT|0|1.5|1.5",
        "c1|01/01/2023 12:00:00 AM|30|NO CONTROLS|RAIN|WORN SURFACE|1|1.5|1.5",
        "c2|01/02/2023 05:00:00 PM|40|NO CONTROLS|SNOW|WORN SURFACE|||",
        "c3|01/02/2023 08:00:00 AM|20|TRAFFIC SIGNAL|RAIN|RUT, HOLES|2.7|7|3",
        "c4|1/2/2023 12:05:00 pm|45|NO CONTROLS||WORN SURFACE|abc|5|3",
        "c5|03/12/2023 02:30:00 AM|25|TRAFFIC SIGNAL|RAIN|HOLES|0|4.5|4.5",
    )
]
VIOLATIONS = [
    {"row_id": key, "violation_date": f"{date}T00:00:00", "violations": count}
    | build.coordinates(x, y)
    for key, date, count, x, y in (
        ("v0", "2022-12-31", "9", 1.5, 1.5),
        ("v1", "2023-01-01", "5", 7, 3),
        ("v2", "2023-01-01", "7", 1.5, 1.5),
        ("v3", "2023-01-02", "3", 12.5, 1.5),
        ("v3", "2023-01-02", "99", 7, 3),
        ("v4", "2023-01-02", "x", None, None),
        ("v5", "2023-01-03", "4", 7, 3),
    )
]

SERVING_COLUMNS = (
    "crash_record_id date_r injuries_total crash_place violations violation_place"
)
EXPECTED_SERVING_ROWS = [
    ("c1", day("2023-01-01"), 1, "ALPHA", 5, "BETA"),
    ("c2", day("2023-01-02"), 0, None, 3, "DELTA"),
    ("c3", day("2023-01-02"), 2, "BETA", 0, None),
    ("c4", day("2023-01-02"), 0, None, None, None),
    ("c5", day("2023-03-12"), 0, "ALPHA", None, None),
]
ORDERED_REPORTS = {
    "top_crash_places": [(1, "ALPHA", 2), (2, "BETA", 1)],
    "top_violation_places": [(1, "BETA", 1), (2, "DELTA", 1)],
    "crashes_by_weekday": [(1, "Monday", 3), (7, "Sunday", 2)],
    "violations_by_weekday": [(1, "Monday", 2), (7, "Sunday", 1)],
    "weather_crash_places": [(1, "RAIN", "ALPHA", 2), (2, "RAIN", "BETA", 1)],
    "uncontrolled_crash_places": [(1, None, 2), (2, "ALPHA", 1)],
    "avg_speed_limit_by_weekday": [(1, "Monday", 35.0), (7, "Sunday", 27.5)],
}


def test_etl_and_reports_end_to_end(spark, tmp_path, capsys):
    files = {
        "crashes/1.csv": csv_body(CRASHES[:3]).encode(),
        "crashes/2.csv": csv_body(CRASHES[3:]).encode(),
        "crashes/3.csv": csv_body(
            [CRASHES[1], CRASHES[2] | {"posted_speed_limit": ""}]
        ).encode(),
        "violations/1.json": envelope(VIOLATIONS).encode(),
    } | build.shapefile("boundaries/town", TOWN_POLYGONS)
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)

    def path_args(*names: str) -> list[str]:
        return [f"--{name}={tmp_path / name}" for name in names]

    assert cli.main(["reports", *path_args("serving", "results")]) == 1
    assert "Run the ETL job first" in capsys.readouterr().err

    etl_args = [
        "etl",
        "--layer=town",
        *path_args("crashes", "violations", "boundaries"),
    ]
    etl_args += path_args("staging", "serving")
    assert cli.main(etl_args) == 0
    summary = "crashes: 2 files loaded, 1 rejected; 6 rows staged, 5 extracted"
    assert summary in capsys.readouterr().out
    serving = Store(spark, str(tmp_path / "serving"))
    serving_df = datatable.read_datatable(serving)
    assert_same_rows(serving_df.select(SERVING_COLUMNS.split()), EXPECTED_SERVING_ROWS)

    assert cli.main(["reports", *path_args("serving", "results")]) == 0
    results = Store(spark, str(tmp_path / "results"))
    for name, expected in ORDERED_REPORTS.items():
        assert_same_rows(results.read(name), expected)
        assert rows_of(reports.REPORTS[name].run(serving_df)) == expected
    assert_same_rows(
        results.read("road_defect_hotspots"),
        [
            ("HOLES", "ALPHA", 1, 1),
            ("WORN SURFACE", None, 2, 1),
            ("WORN SURFACE", "ALPHA", 1, 2),
        ],
    )

    # A late-arriving file is staged once, after the existing files, even if its name sorts first.
    late_record = CRASHES[1] | {"crash_record_id": "c6"}
    (tmp_path / "crashes/0.csv").write_text(csv_body([late_record]))
    assert cli.main([*etl_args, "--incremental"]) == 0
    assert_same_rows(
        datatable.read_datatable(serving).select(SERVING_COLUMNS.split()),
        [*EXPECTED_SERVING_ROWS, ("c6", day("2023-01-01"), 1, "ALPHA", 7, "ALPHA")],
    )
    latest_df = datatable.read_datatable(serving).filter("crash_record_id = 'c6'")
    assert rows_of(latest_df.select("file_id", "crash_seq")) == [(3, 6)]
    assert (
        cli.main(
            ["sql", "SELECT count(*) n FROM datatable", *path_args("serving", "output")]
        )
        == 0
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "output"))) == [(6,)]

    catalog_args = [
        "catalog",
        *path_args("serving", "staging"),
        f"--output={tmp_path / 'by-day'}",
    ]
    assert cli.main([*catalog_args, "--prefix=default.town_"]) == 0
    join_query = "FROM town_datatable JOIN town_crashes USING (date_r, crash_seq) SELECT count(*)"
    assert rows_of(spark.sql(join_query)) == [(6,)]

    input_args = ["--layer=town", *path_args("boundaries", "staging", "serving")]
    serving.append("datatable", latest_df)
    assert cli.main(["audit", *input_args, f"--output={tmp_path / 'audit'}"]) == 0
    audit_df = spark.read.parquet(str(tmp_path / "audit"))
    assert rows_of(audit_df.select("date_r", "surplus_rows")) == [
        (day("2023-01-01"), 1)
    ]
    assert (
        cli.main(["backfill", *input_args, "--start=2023-01-01", "--end=2023-01-02"])
        == 0
    )
    assert datatable.read_datatable(serving).count() == 6

    # Use an embedded Derby database running in the Spark JVM.
    url_arg = f"--url=jdbc:derby:memory:t{uuid.uuid4().hex};create=true"
    jdbc_results = Store(spark, str(tmp_path / "from-database"))
    assert cli.main(["reports", url_arg, f"--results={jdbc_results.folder}"]) == 1
    assert cli.main([*etl_args, "--incremental", url_arg]) == 0
    assert cli.main(["reports", url_arg, f"--results={jdbc_results.folder}"]) == 0
    for name, report in reports.REPORTS.items():
        assert_same_rows(
            jdbc_results.read(name), report.run(datatable.read_datatable(serving))
        )


def test_cli_lists_and_runs_builtin_jobs(spark, data_dir, capsys):
    assert (
        cli.main(["jobs"])
        == cli.main(["run", "crashes_by_weekday", "--data", data_dir])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "top_crash_places: The five" in stdout and "Wednesday" in stdout


def test_reingest_duplicates_crashes_but_deduplicates_violations(spark, store):
    for _ in range(2):
        ingest.ingest_crashes(store, text_files(spark, [csv_body(CRASHES)]))
        report = ingest.ingest_violations(
            store, text_files(spark, [envelope(VIOLATIONS)])
        )
    staged_df = store.read("crashes").select("crash_seq", "crash_record_id")
    assert_same_rows(staged_df, [(i, f"c{i % 6}") for i in range(12)])
    assert store.read("violations").count() == 6
    assert (report.staged_rows, report.skipped_rows) == (0, 7)


def test_invalid_record_rejects_entire_file(spark, store, either_scale):
    bodies = [
        "Posted_Speed_Limit,DAMAGE,Odd.${x},FILE_ID\n +5 ,,x,y\n6",
        "DAMAGE\nz",
        "",
        "<html>",
    ]
    bodies += ["DAMAGE,CRASH_DATE\n,1/1/2023 1:00:00 AM\nz", "DAMAGE\nz\nz,"]
    ingest.ingest_crashes(store, text_files(spark, bodies))
    assert_same_rows(
        ingest.read_ledger(store).select("file_id", "reason", "staged_rows"),
        [
            *((i, None, row_count) for i, row_count in enumerate([2, 1, 0, 0])),
            (4, "crash_date in record 1", 0),
            (5, "surplus_fields in record 1", 0),
        ],
    )
    staged_df = store.read("crashes")
    extra_fields = (
        staged_df["other_fields"]["odd.${x}"],
        staged_df["other_fields"]["file_id"],
    )
    assert_same_rows(
        staged_df.select("crash_seq", "posted_speed_limit", "damage", *extra_fields),
        [(0, 5, "", "x", "y"), (1, 6, None, None, None), (2, None, "z", None, None)],
    )
    assert "<html>" not in staged_df.columns


def load_folders(store: Store, base_dir) -> tuple[ingest.LoadReport, ingest.LoadReport]:
    feeds = (
        read_text_files(store.spark, f"{base_dir}/{name}") for name in ("csv", "json")
    )
    return ingest.ingest_new_files(store, *feeds)


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {
            PART_BYTES: "100",
            TASK_ROWS: "20",
            "spark.sql.files.maxPartitionBytes": "6000",
        },
        {PART_BYTES: "300", TASK_ROWS: "5000"},
    ],
    ids=["whole", "small parts", "larger parts"],
)
def test_ingest_results_are_independent_of_split_size(spark, store, tmp_path, settings):
    texts = ["plain", 'a "b",', "two\r\n\r\nlines\n", "", '"\n"', "é", '],["\\]']
    damage = [*texts * 30, "long\n" * 700]
    body = csv_body([{"crash_record_id": "r", "damage": text} for text in damage])
    crash_files = {
        "0 [marked].csv": (
            "\N{BYTE ORDER MARK}\r\n" + body.replace("é\r\n", "é\n\n"),
            damage,
        ),
        "1 old line ends.csv": ("DAMAGE\r" + 'x\r"y\rz"\r' * 200, ["x", "y\rz"] * 200),
        "2 stray quotes.csv": ("DAMAGE\n" + 'a 5" dent\n' * 301, ['a 5" dent'] * 301),
        "3 faulty.csv": (
            body + "one,too,many",
            f"surplus_fields in record {len(damage)}",
        ),
        "4 unclosed.csv": ('DAMAGE\nx\n"dent\n' + "scratch\n" * 300, "broken_quoting"),
        "5 blank.csv": ("\n" * 2000, []),
    }
    entries = [
        {"row_id": str(i), "address": t, "location": [[1]]}
        for i, t in enumerate(damage)
    ]
    data = json.loads(envelope(entries[-40:]))["data"]
    ignored_rows = [["not", "data"]] * 60
    valid_json = json.dumps(
        {"before": ignored_rows, "data": data, "after": ignored_rows}
    )
    violation_files = {
        "0 sound.json": (valid_json, None),
        "1 faulty.json": (envelope([*entries[:30], {}]), "row_id in record 30"),
        "2 cut off.json": (valid_json[:-9], "unreadable"),
        "3 overlong.json": (valid_json + "]", "unreadable"),
        "4 no data.json": (json.dumps({"before": ignored_rows * 3}), "unreadable"),
    }
    write_files(
        tmp_path / "csv", {name: text for name, (text, _) in crash_files.items()}
    )
    write_files(
        tmp_path / "json", {name: text for name, (text, _) in violation_files.items()}
    )
    with configured(spark, settings):
        load_folders(store, tmp_path)

    outcomes = [
        outcome for _, outcome in [*crash_files.values(), *violation_files.values()]
    ]
    records = [
        record
        for rows in outcomes
        if isinstance(rows, list)
        for record in enumerate(rows)
    ]
    staged_df = store.read("crashes").select("crash_seq", "record_no", "damage")
    assert_same_rows(staged_df, [(seq, *record) for seq, record in enumerate(records)])
    staged_df = store.read("violations").select("entry_no", "address")
    assert_same_rows(staged_df, enumerate(damage[-40:]))
    reasons_df = ingest.read_ledger(store).orderBy("feed", "file_id").select("reason")
    assert rows_of(reasons_df) == [
        (outcome if isinstance(outcome, str) else None,) for outcome in outcomes
    ]


def test_each_file_version_is_loaded_once(store, tmp_path):
    def write_and_load(bodies: dict[str, str]) -> list[tuple]:
        write_files(tmp_path, bodies)
        load_reports = load_folders(store, tmp_path)
        return [
            (report.loaded_files, report.rejected_files, report.staged_rows)
            for report in load_reports
        ]

    initial_files = {"csv/1/crashes.csv": "DAMAGE\na", "csv/2/crashes.csv": "DAMAGE\na"}
    initial_files |= {
        "json/1/v.json": envelope(VIOLATIONS[:1]),
        "json/2/v.json": "[" * 50_000,
    }
    assert write_and_load(initial_files) == [(2, 0, 2), (1, 1, 1)]
    assert write_and_load({}) == [(0, 0, 0)] * 2
    os.utime(tmp_path / "csv/2/crashes.csv", (2e9, 2e9))
    updated_files = {
        "csv/1/crashes.csv": "DAMAGE\nb",
        "json/2/v.json": envelope(VIOLATIONS[:3]),
    }
    assert write_and_load(updated_files) == [(1, 0, 1), (1, 0, 2)]
    assert_same_rows(
        store.read("crashes").select("crash_seq", "damage"), enumerate("aab")
    )
    assert ingest.read_ledger(store).filter("outcome = 'unchanged'").count() == 1


def test_quarantine_preserves_full_invalid_records(spark, store):
    files_df = text_files(spark, ["DAMAGE,POSTED_SPEED_LIMIT,CRASH_DATE\nz,3.5"])
    records_df = screening.quarantine_crash_records(store, files_df)
    ((damage, errors),) = rows_of(records_df.select("damage", "faults"))
    assert damage == "z"
    raw_text_by_error = {error["fault"]: error["raw_text"] for error in errors}
    assert raw_text_by_error == {"crash_date": "", "posted_speed_limit": "3.5"}

    files_df = text_files(spark, ['{"data": [[null, "g"]]}', "{"])
    entries_df = screening.quarantine_violation_entries(store, files_df)
    assert_same_rows(
        entries_df.select("file_name", "cells", "faults.fault"),
        [
            ("file-0", [None, "g"], ["row_id", "violation_date"]),
            ("file-1", None, ["unreadable"]),
        ],
    )


def test_ingest_resumes_after_failure_before_ledger_update(spark, store, monkeypatch):
    feeds = text_files(spark, [csv_body(CRASHES)] * 2), text_files(
        spark, [envelope(VIOLATIONS)]
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "record_in_ledger", raise_interrupted)
        ingest.ingest_new_files(store, *feeds)
    assert not store.has_table("crashes") and not store.has_table("violations")
    for expected in ([12, 6], [0, 0]):
        assert [
            report.staged_rows for report in ingest.ingest_new_files(store, *feeds)
        ] == expected
    assert store.read("crashes").count() == 12


@pytest.fixture(scope="module")
def town(spark) -> PolygonIndex:
    return PolygonIndex(build.polygons(spark, TOWN_POLYGONS))


def test_crash_schema_allows_drift_but_enforces_required_columns(spark, town):
    crashes_df = build.crashes(spark, [{"crash_date": "2020-05-05"}]).drop(
        "lane_cnt", "location"
    )
    violations_df = build.violations(
        spark, [{"violation_date": "2020-05-05", "address": "pole"}]
    )
    extended_df = crashes_df.selectExpr("*", "'Y' AS `new.flag`", "'kerb' AS address")
    extended_df = extended_df.selectExpr("*", "'DRIVER' AS position", "'x' AS date_r")
    serving_df = datatable.build_datatable(
        extended_df, violations_df, town, since="2020-01-01"
    )
    passthrough_df = serving_df.select("`new.flag`", "crash_address", "address")
    assert rows_of(passthrough_df) == [("Y", "kerb", "pole")]
    assert rows_of(serving_df.select("position", "source_date_r")) == [("DRIVER", "x")]
    with pytest.raises(MissingColumnsError, match="road_defect"):
        datatable.build_datatable(crashes_df.drop("road_defect"), violations_df, town)


def test_schema_evolution_only_adds_fields_from_serving_rows(
    spark, store, tmp_path, town
):
    def load_and_get_extra_columns(*bodies: str, first_id: int) -> set[str]:
        ingest.ingest_new_files(
            staging, text_files(spark, bodies, first_id), text_files(spark, [])
        )
        datatable.refresh_datatable(store, staging, town)
        base_columns = {"crash_seq", "file_id", "record_no", *schemas.DATATABLE_COLUMNS}
        return set(datatable.read_datatable(store).columns) - base_columns

    staging = Store(spark, str(tmp_path / "staging"))
    before_cutoff, may, june = (
        f"{date} 1:00:00 AM" for date in ("1/1/2020", "5/5/2023", "6/6/2023")
    )
    excluded_bodies = [
        f"CRASH_DATE,Old\n{before_cutoff},x",
        "CRASH_DATE,Rejected\nnever,x",
        "CRASH_DATE,Empty",
    ]
    assert (
        load_and_get_extra_columns(f"CRASH_DATE\n{may}", *excluded_bodies, first_id=0)
        == set()
    )
    header = "CRASH_DATE,New Flag,FILE_ID,ADDRESS,_ID,ENTRY_SEQ,a.`b"
    added_columns = load_and_get_extra_columns(
        f"{header}\n{june},,7,kerb\n{june}", first_id=9
    )
    assert added_columns == {
        "new flag",
        "source_file_id",
        "crash_address",
        "_id",
        "entry_seq",
        "a.`b",
    }
    query = "SELECT `new flag`, source_file_id FROM datatable ORDER BY crash_seq"
    assert rows_of(scan_sql(spark, store.folder, query)) == [
        (None, None),
        ("", "7"),
        (None, None),
    ]


def test_missing_layer_yields_null_places(spark):
    index = build_layer_index(
        build.binary_files(spark, build.shapefile("town", TOWN_POLYGONS)), "city"
    )
    points_df = build.table(spark, "longitude double, latitude double", [(1.5, 1.5)])
    assert rows_of(index.locate(points_df)) == [(1.5, 1.5, None)]


def test_incremental_refresh_only_processes_affected_months(
    spark, store, tmp_path, town
):
    def stage_batch(
        first_seq: int, load_date: str, crash_days: list, violation_days: list
    ) -> None:
        for feed, build_df, days in (
            (schemas.CRASHES, build.crashes, crash_days),
            (schemas.VIOLATIONS, build.violations, violation_days),
        ):
            records = [
                {
                    feed.seq: seq,
                    feed.time: time,
                    "load_date": day(load_date),
                    "violations": seq,
                }
                for seq, time in enumerate(days, first_seq)
            ]
            staging.append(
                feed.name, build_df(spark, records), build_time_layout(spark, feed.time)
            )

    staging = Store(spark, str(tmp_path / "staging"))
    crash_days = ["2023-01-01", "2023-02-02", "2023-02-03", "2023-02-04"]
    stage_batch(0, "2024-06-01", crash_days, ["2023-02-03"] * 2)
    assert datatable.refresh_datatable(store, staging, town) is None
    stage_batch(10, "2024-07-01", ["2023-02-03"], ["2023-02-02"])
    with damaged_except(store, {20230200}), damaged_except(staging, {20230200}):
        refreshed_days = datatable.refresh_datatable(store, staging, town)
    assert refreshed_days == [day("2023-02-02"), day("2023-02-03")]

    stage_batch(20, "2024-07-09", [None, "2020-01-01"], [])
    assert datatable.refresh_datatable(store, staging, town) == []
    assert datatable.read_progress(store)["crashes"] == (7, 5, "2024-07-09", 21)
    rebuilt_df = datatable.build_datatable(
        staging.read("crashes"), staging.read("violations"), town
    )
    assert_same_rows(datatable.read_datatable(store), rebuilt_df)


def test_audit_detects_missing_extra_and_changed_rows(spark, town):
    crashes_df = build.crashes(
        spark, [{"crash_date": f"2023-01-0{d}"} for d in (1, 2, 2, 2)]
    )
    violations_df = build.violations(spark, [{"violation_date": "2023-01-02"}])
    valid_df = datatable.build_datatable(crashes_df, violations_df, town)
    corrupted_df = (
        valid_df.filter("crash_seq IN (1, 2)")
        .union(valid_df.filter("crash_seq IN (2, 3)").fillna("", ["damage"]))
        .union(valid_df.filter("crash_seq = 1").replace(1, 9, "crash_seq"))
    )
    assert_same_rows(
        audit_datatable(corrupted_df, crashes_df, violations_df, town),
        [
            (day("2023-01-01"), 1, 0, 0, 0, 1, 0, 0),
            (day("2023-01-02"), 3, 5, 1, 2, 0, 2, 1),
        ],
    )
