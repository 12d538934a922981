"""Whole-file and split reads produce the same rows, validation results and digests.

All test files, valid and corrupt, are synthetic.
"""

from __future__ import annotations

import json
import os
import random
import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor

from kerbline import cli
from kerbline.functions.digest import digest_contribution, text_digest
from kerbline.plans import bulk, ingest
from kerbline.queries.data import create_temp_store
from kerbline.session import PART_BYTES
from kerbline.sinks.store import Store
from kerbline.sources import csv_files, json_files
from kerbline.sources.files import distribute_file_contents, read_text_files
from kerbline.sources.json_parts import JsonArrayFormat, JsonEnvelopeFormat
from kerbline.sources.large_files import split_large_files
from tests.builders import csv_body, write_files, envelope, table
from tests.compare import assert_same_rows, rows_of
from tests.conftest import configured

TEXTS = [
    "plain",
    'a "b",',
    "two\r\n\r\nlines\n",
    "",
    '"\n"',
    "é🚗",
    '],["\\]',
    '},{"\\',
    "\\\\",
]
JSON_FORMAT_OPTIONS = [{"separators": (",", ":")}, {}, {"indent": 2}]


def parts_of(size: int) -> dict[str, str]:
    return {PART_BYTES: str(size), "spark.sql.files.openCostInBytes": "1"}


def make_corrupted_copies(valid_texts: list[str], num_copies: int) -> dict[str, str]:
    """Return the valid texts plus randomly mutated or truncated copies, keyed by file name."""
    rng, texts = random.Random(0), list(valid_texts)
    for _ in range(num_copies):
        text = rng.choice(valid_texts)
        offset = rng.randrange(len(text) + 1)
        inserted = rng.choice([*'[]{}",:\\ \n', "", ""])
        texts.append(
            text[:offset] + inserted + text[offset + rng.choice([0, 1, 1, 2, 10**6]) :]
        )
    return {f"{i:04}": text for i, text in enumerate(texts)}


def make_json_objects() -> list[dict]:
    nested = {"LOCATION": {"at": [{"x": 1.5}, {"y": [2]}]}}
    return [
        {"DAMAGE": text, "NUM_UNITS": i} | (nested if i % 2 else {})
        for i, text in enumerate(TEXTS)
    ]


def make_json_envelopes() -> list[dict]:
    data = [[text, [[1], [2]], {"a": []}] for text in TEXTS]
    non_data = [["not", "data"]] * 5
    return [
        {"data": data},
        {
            "meta": {"data": non_data},
            "before": non_data,
            "data": data,
            "after": non_data,
        },
    ]


def make_csv_texts() -> list[str]:
    body = csv_body(
        [{"id": i, "damage": text} for i, text in enumerate([*TEXTS, "long\n" * 30])]
    )
    return [
        body,
        "\N{BYTE ORDER MARK}" + "\n" * 50 + body.rstrip(),
        '"A\n' * 40 + "\r" * 90,
    ]


@pytest.mark.parametrize(
    "read, sound",
    [
        (
            json_files.json_documents,
            [
                json.dumps(make_json_objects(), **options)
                for options in JSON_FORMAT_OPTIONS
            ],
        ),
        (
            json_files.envelope_entries,
            [
                json.dumps(doc, **options)
                for doc in make_json_envelopes()
                for options in JSON_FORMAT_OPTIONS
            ],
        ),
        (
            lambda files_df: csv_files.parse_csv_records(
                files_df, {"ID": "id"}, keep_empty=True
            ),
            make_csv_texts(),
        ),
    ],
    ids=["objects", "envelopes", "csv"],
)
def test_split_read_matches_whole_file_read_for_corrupt_files(
    spark, tmp_path, read, sound
):
    def read_rows() -> list[tuple]:
        files_df = read_text_files(spark, str(tmp_path)).withColumn(
            "digest", text_digest("body")
        )
        return rows_of(read(files_df))

    write_files(tmp_path, make_corrupted_copies(sound, 300))
    (tmp_path / "not utf-8").write_bytes(
        sound[0].encode().replace(b"plain", b"\xf0\x9f")
    )
    whole_file_rows = read_rows()
    with configured(spark, parts_of(25)):
        assert_same_rows(read_rows(), whole_file_rows)


@pytest.fixture
def exports(tmp_path):
    """Create one directory per export, each with a valid file and a truncated file."""
    records = [
        {"camera_id": i, "violation_date": "1/2/2023", "text": t}
        for i, t in enumerate(TEXTS)
    ]
    valid_bodies = {
        "crash-json": json.dumps(make_json_objects() * 30, indent=1),
        "violation-csv": csv_body(records * 30),
        "violation-json": envelope([{"row_id": text} for text in TEXTS * 30]),
    }
    for name, body in valid_bodies.items():
        write_files(tmp_path / name, {"a whole": body, "b cut off": body[:-40]})
    return [tmp_path / name for name in valid_bodies]


def test_all_readers_support_large_files(spark, exports):
    def stage_and_profile(files_df):
        bulk.stage_documents(store := create_temp_store(spark), "documents", files_df)
        return bulk.profile_document_completeness(store.read("documents"))

    def run_readers() -> list[list[tuple]]:
        arrays_df, csv_df, envelopes_df = (
            read_text_files(spark, str(folder)) for folder in exports
        )
        readers = [
            lambda: bulk.bulk_load_and_reconcile(
                create_temp_store(spark), arrays_df, csv_df, envelopes_df
            ),
            lambda: csv_files.scan_csv_strings(distribute_file_contents(csv_df)),
            lambda: csv_files.scan_csv_inferred(distribute_file_contents(csv_df))[0],
            lambda: json_files.envelope_entries(distribute_file_contents(envelopes_df)),
            lambda: bulk.read_crash_json(create_temp_store(spark), arrays_df),
            lambda: stage_and_profile(arrays_df),
        ]
        with ThreadPoolExecutor() as pool:
            return list(pool.map(lambda read: rows_of(read()), readers))

    whole_file_results = run_readers()
    assert [len(rows) for rows in whole_file_results] == [6, 538, 538, 271, 270, 3]
    with configured(
        spark, parts_of(500) | {"spark.sql.files.maxPartitionBytes": "3000"}
    ):
        for actual, expected in zip(run_readers(), whole_file_results):
            assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "kind, folder", [(JsonArrayFormat(), 0), (JsonEnvelopeFormat("data"), 2)]
)
def test_part_size_is_bounded_for_malformed_files(
    spark, exports, either_scale, kind, folder
):
    valid_text = (exports[folder] / "a whole").read_text()
    wrong_format_text = (exports[2 - folder] / "a whole").read_text()
    write_files(
        exports[folder],
        {
            "stray quote": valid_text.replace("plain", '"', 1),
            "other": wrong_format_text,
        },
    )
    with configured(spark, parts_of(500)):
        parts_df = split_large_files(read_text_files(spark, str(exports[folder])), kind)
        num_parts, max_length = parts_df.selectExpr(
            "count(*)", "max(length(body))"
        ).first()
    assert num_parts >= len(valid_text) // 500 and max_length < 1000


def test_large_file_without_unread_column_raises(spark, exports):
    with configured(spark, parts_of(500)):
        files_df = read_text_files(spark, str(exports[0])).drop("unread")
    with pytest.raises(SparkRuntimeException, match="Keep the column `unread`"):
        json_files.json_documents(files_df).collect()


def test_load_command_loads_exports_and_reconciles_counts(
    spark, exports, tmp_path, capsys
):
    output_arg = f"--output={tmp_path / 'loaded'}"
    assert (
        cli.main(
            ["load", output_arg, *(f"--{path.name}={path}/a whole" for path in exports)]
        )
        == 0
    )
    assert (
        "crash_json_files: 270 records in the files, 270 rows loaded"
        in capsys.readouterr().out
    )
    write_files(exports[0], {"c empty 100%": ""})
    assert (
        cli.main(["load", output_arg, *(f"--{path.name}={path}" for path in exports)])
        == 1
    )
    store = Store(spark, str(tmp_path / "loaded"))
    failed_df = store.read(bulk.LOAD_CHECKS_TABLE).filter(bulk.FAILED_CHECK_SQL)
    names = [
        f"{exports[0]}/b cut off",
        f"{exports[0]}/c empty 100%",
        f"{exports[2]}/b cut off",
    ]
    assert_same_rows(
        failed_df.select("file_name", "readable"), [(f"file:{n}", False) for n in names]
    )
    assert store.read("violation_json_files").count() == 540


def test_part_digests_combine_into_full_digest_for_any_split(spark):
    rng = random.Random(0)
    text = "".join(TEXTS) * 3000
    parts = []
    for trial in range(5):
        offsets = [0, *sorted(rng.choices(range(len(text)), k=trial**2)), len(text)]
        parts += [
            (trial, text[start:end], len(text[end:].encode()))
            for start, end in zip(offsets, offsets[1:])
        ]
    df = table(spark, "trial int, piece string, after long", parts)
    df = df.withColumn("digest", text_digest("piece"))
    combined_df = df.groupBy("trial").agg(
        F.hex(bit_xor(digest_contribution("digest", "after")))
    )
    expected = zlib.crc32(text.encode()) << 32 | zlib.crc32(
        text.encode().hex().upper().encode()
    )
    assert_same_rows(combined_df, [(trial, f"{expected:X}") for trial in range(5)])


def test_identical_download_is_marked_unchanged_for_any_part_size(
    spark, store, tmp_path
):
    bodies = {
        "csv/crashes.csv": csv_body([{"damage": text} for text in TEXTS * 40]),
        "json/violations.json": envelope({"row_id": str(i)} for i in range(40)),
    }

    def load(mtime: int, conf: dict[str, str]) -> None:
        write_files(tmp_path, bodies)
        for name in bodies:
            os.utime(tmp_path / name, (mtime, mtime))
        with configured(spark, conf):
            feeds = (
                read_text_files(spark, f"{tmp_path}/{name}") for name in ("csv", "json")
            )
            ingest.ingest_new_files(store, *feeds)

    for mtime, conf in enumerate([parts_of(200), {}, parts_of(700)], start=2 * 10**9):
        load(mtime, conf)
    bodies["csv/crashes.csv"] = bodies["csv/crashes.csv"].replace("plain", "plane", 1)
    load(2 * 10**9 + 9, parts_of(700))
    outcomes_df = (
        ingest.read_ledger(store)
        .orderBy("feed", "file_id")
        .select("outcome", "staged_rows")
    )
    unchanged = ("unchanged", 0)
    assert rows_of(outcomes_df) == [
        ("loaded", 360),
        unchanged,
        unchanged,
        ("loaded", 360),
        ("loaded", 40),
        *[unchanged] * 3,
    ]
