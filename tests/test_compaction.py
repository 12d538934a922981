"""Tests for small-file compaction."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from kerbline import cli
from kerbline.queries.storage import compact_staged_loads
from kerbline.schemas import CRASHES, VIOLATIONS
from kerbline.sinks.compaction import (
    COMPACT_EVERY,
    compact_table,
    compact_when_due,
    get_partition_sizes,
)
from kerbline.sinks.key_tables import add_entries, lookup_entries
from kerbline.sinks.layout import build_time_layout, build_partition_filter
from kerbline.sinks.store import Store
from tests import brute_force as brute
from tests.compare import assert_same_rows, measure_shuffle_bytes, rows_of
from tests.conftest import LOW_THRESHOLD_CONF, configured

JANUARY, MAY = 20230100, 20230500


@pytest.fixture
def loaded(spark, store) -> Store:
    """Return a store with 24 files each for January and null dates, and one file for May.

    January is skewed: a third of its rows fall on one day.
    """
    day_offset = (
        "CASE WHEN id % 50 = 0 THEN NULL WHEN id % 3 = 0 THEN 9 ELSE int(id % 31) END"
    )
    df = spark.range(0, 24_000, 1, 12).selectExpr(
        "id",
        f"DATE '2023-01-01' + {day_offset} AS day",
        "map('hash', md5(string(id))) AS fields",
    )
    layout = build_time_layout(spark, "day")
    for _ in range(2):
        store.append("t", layout.mark(df), layout)
    store.append("t", spark.range(1).selectExpr("id", "DATE '2023-05-05' AS day"))
    return store


def test_compacts_fragmented_partitions_into_balanced_date_sorted_files(loaded):
    rows = rows_of(loaded.read("t"))
    may_files = rows_of(loaded.files("t").filter(build_partition_filter([MAY])))
    january_bytes = (
        get_partition_sizes(loaded, "t")
        .filter(build_partition_filter([JANUARY]))
        .first()
        .bytes
    )
    assert compact_table(loaded, "t", january_bytes // 4 + 1) == [0, JANUARY]
    assert_same_rows(loaded.read("t"), rows)
    assert rows_of(loaded.files("t").filter(build_partition_filter([MAY]))) == may_files

    paths = sorted(
        path
        for path, *_ in rows_of(
            loaded.files("t").filter(build_partition_filter([JANUARY]))
        )
    )
    days_by_file = [
        pq.ParquetFile(path.removeprefix("file:")).read()["day"].to_pylist()
        for path in paths
    ]
    assert len(days_by_file) == 4 and max(map(len, days_by_file)) < 1.1 * min(
        map(len, days_by_file)
    )
    assert sum(days_by_file, []) == sorted(sum(days_by_file, []))
    version = loaded.version()
    assert (
        compact_table(loaded, "t", january_bytes // 4 + 1) == []
        and loaded.version() == version
    )


def test_compacts_small_partitions_in_separate_tasks_without_shuffle(spark, loaded):
    rows = rows_of(loaded.read("t"))
    january_bytes = (
        get_partition_sizes(loaded, "t")
        .filter(build_partition_filter([JANUARY]))
        .first()
        .bytes
    )
    assert (
        measure_shuffle_bytes(spark, lambda: compact_table(loaded, "t"))
        < january_bytes / 100
    )
    assert_same_rows(loaded.read("t"), rows)

    undated_file, january_file = (
        loaded.files("t")
        .filter(build_partition_filter([0, JANUARY]))
        .orderBy("length")
        .collect()
    )
    assert (
        len(
            {
                file.path.rpartition("/part-")[2][:5]
                for file in (undated_file, january_file)
            }
        )
        == 2
    )
    days = (
        pq.ParquetFile(january_file.path.removeprefix("file:"))
        .read()["day"]
        .to_pylist()
    )
    assert days == sorted(days)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, loaded, monkeypatch, capsys
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "_put", raise_interrupted)
        compact_table(loaded, "t")
    assert (loaded.read("t").count(), loaded.files("t").count()) == (48_001, 49)
    assert (
        cli.main(["compact", loaded.folder])
        == cli.main(["unused", loaded.folder, "t"])
        == 0
    )
    assert (loaded.read("t").count(), loaded.files("t").count()) == (48_001, 3)
    summary, *unused = capsys.readouterr().out.splitlines()
    assert summary == "t: 2 parts rewritten" and len(unused) == 6


def test_compacts_recent_keys_without_rewriting_base_files(spark, store):
    def add_keys(start: int, end: int) -> None:
        with store.transaction() as txn:
            add_entries(txn, "keys", spark.range(start, end), "id", end - start)

    add_keys(0, 200_000)
    base_files = set(store.read("keys").inputFiles())
    for start in (200_000, 200_010):
        add_keys(start, start + 10)
    for interval, expected_writes in (
        ("0", [1, 2, 3]),
        ("2", [1, 2, 3]),
        ("3", [1, 4]),
    ):
        with configured(spark, {COMPACT_EVERY: interval}):
            compact_when_due(store, "keys", "absent")
        assert store.entry("keys").writes == expected_writes
    assert base_files < set(store.read("keys").inputFiles())
    with configured(spark, LOW_THRESHOLD_CONF):
        matched_df = lookup_entries(store, "keys", spark.range(199_990, 200_030), 40)
    assert_same_rows(matched_df, [(key,) for key in range(199_990, 200_020)])


def test_staging_preserves_all_rows_across_loads_and_compactions(spark, data_dir):
    rows_by_feed_month = defaultdict(list)
    for feed in (CRASHES, VIOLATIONS):
        for row in brute.read_rows(data_dir, f"staged_{feed.name}"):
            month = row[feed.time] and row[feed.time].date().replace(day=1)
            rows_by_feed_month[feed.name, month].append(
                (row[feed.seq], row[feed.record_id])
            )
    expected = [
        (
            *key,
            len(rows),
            len({key for _, key in rows} - {None}),
            min(rows)[0],
            max(rows)[0],
            1,
        )
        for key, rows in rows_by_feed_month.items()
    ]
    result = compact_staged_loads(spark, data_dir).toArrow()
    assert_same_rows(result.drop_columns(["files_before", "stored_bytes"]), expected)
    assert set(result["files_before"].to_pylist()) == {1, 2}
