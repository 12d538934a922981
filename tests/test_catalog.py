"""Tests that catalog tables stay in sync with the store and SQL queries prune day partitions."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial

import pytest

from kerbline.sinks import catalog
from kerbline.sinks.catalog import NameTakenError, publish_by_day
from kerbline.sinks.layout import TimeLayout
from tests.builders import parse_timestamp, table
from tests.compare import (
    assert_same_rows,
    damaged_except,
    rows_of,
    collect_scan_metrics,
)

MONTHLY_LAYOUT = TimeLayout("time", is_daily=False)
TIMES = [
    "2023-01-01",
    "2023-01-31 23:59:59.999999",
    "2023-03-12 02:30",
    "2023-03-12 02:30",
    None,
]


def events(spark, timestamps):
    return table(
        spark,
        "time timestamp_ntz, `a.note` string",
        [(t and parse_timestamp(t), t) for t in timestamps],
    )


def days(*iso_dates):
    return {iso_date and dt.date.fromisoformat(iso_date) for iso_date in iso_dates}


@pytest.fixture
def name():
    return f"events_{uuid.uuid4().hex}"


@pytest.fixture
def publish(spark, store, name, tmp_path):
    store.replace("events", events(spark, TIMES), MONTHLY_LAYOUT)
    return partial(
        publish_by_day, store, "events", name, str(tmp_path / "by day"), "day"
    )


def assert_catalog_matches_store(store, name):
    expected_df = store.read("events").selectExpr("*", "date(time) AS day")
    assert_same_rows(store.spark.newSession().table(name), rows_of(expected_df))


def test_day_filter_prunes_to_one_partition_in_new_session(spark, store, name, publish):
    assert publish() == days("2023-01-01", "2023-01-31", "2023-03-12", None)
    assert_catalog_matches_store(store, name)
    result_df = spark.newSession().sql(
        f"SELECT time FROM {name} WHERE day = '2023-03-12'"
    )
    assert rows_of(result_df) == [(parse_timestamp("2023-03-12 02:30"),)] * 2
    assert collect_scan_metrics(result_df)[0]["numPartitions"] == 1


def test_publish_reads_and_rewrites_only_changed_partitions(
    spark, store, name, publish
):
    publish()
    assert publish() == set()
    store.append("events", events(spark, ["2023-03-13", None]))
    with damaged_except(store, {20230300, 0}):
        assert publish() == days("2023-03-12", "2023-03-13", None)
    assert_catalog_matches_store(store, name)


def test_drops_empty_partitions_without_deleting_files(
    spark, store, name, publish, tmp_path
):
    publish()
    files = list(tmp_path.rglob("*.parquet"))
    with store.transaction() as txn:
        txn.replace_parts(
            "events", events(spark, ["2023-01-31"]), {20230100, 20230300, 0}
        )
    assert publish() == days("2023-01-31")
    assert_catalog_matches_store(store, name)
    assert all(file.exists() for file in files)


def test_new_column_republishes_all_partitions(spark, store, name, publish, tmp_path):
    publish()
    files = list(tmp_path.rglob("*.parquet"))
    store.append("events", events(spark, ["2023-05-01"]).selectExpr("*", "7 AS lanes"))
    assert len(publish()) == 5
    assert_catalog_matches_store(store, name)
    assert all(file.exists() for file in files)


def test_interrupted_publish_completes_on_retry(
    spark, store, name, publish, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    publish()
    store.append("events", events(spark, ["2023-01-01 12:00", "2023-01-02"]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog._DailyTable, "move", raise_interrupted)
        publish()
    publish()
    assert_catalog_matches_store(store, name)


def test_publishes_empty_table_and_later_appends(spark, store, name, publish):
    store.replace("events", events(spark, []), MONTHLY_LAYOUT)
    assert publish() == set()
    assert spark.table(name).isEmpty()
    store.append("events", events(spark, TIMES))
    publish()
    assert_catalog_matches_store(store, name)


def test_name_conflict_raises_without_overwriting_existing_table(
    spark, name, publish, tmp_path
):
    spark.range(3).write.saveAsTable(name, path=str(tmp_path / "theirs"))
    with pytest.raises(NameTakenError):
        publish()
    assert spark.table(name).count() == 3
