"""Tests for the Parquet store, upserts, date clustering and JDBC publishing."""

from __future__ import annotations

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException

from kerbline.plans import versions
from kerbline.plans.datatable import DATATABLE
from kerbline.plans.serving import NotReadOnlyError, publish_datatable, scan_sql
from kerbline.sinks.clustered import append_date_clustered, read_date_range
from kerbline.sinks.compaction import list_unreferenced_folders
from kerbline.sinks.database import replace_database_table
from kerbline.sinks.keyed import upsert
from kerbline.sinks.layout import TIME_GRAIN, build_time_layout, build_partition_filter
from kerbline.sinks.store import (
    ConcurrentWriteError,
    MissingTableError,
    SchemaMismatchError,
    Store,
)
from kerbline.sources.database import Database
from tests.builders import (
    parse_timestamp,
    crashes,
    day,
    envelope,
    table,
    text_files,
    violations,
)
from tests.compare import (
    assert_same_rows,
    damaged_except,
    rows_of,
    collect_scan_metrics,
)
from tests.conftest import configured


def test_append_keeps_duplicates_and_merges_schemas(spark, store):
    for _ in range(2):
        store.append("t", table(spark, "a int", [(1,)]))
    store.append("t", table(spark, "`b c.d` string", [("x",)]))
    assert_same_rows(
        Store(spark, store.folder).read("t"), [(1, None), (1, None), (None, "x")]
    )


def test_replace_can_read_from_same_table_and_retains_old_files(spark, store):
    store.append("t", spark.range(3))
    original_df = store.read("t")
    store.replace("t", original_df.selectExpr("string(id + 1) AS n"))
    assert_same_rows(store.read("t"), [("1",), ("2",), ("3",)])
    assert original_df.count() == 3
    assert not set(original_df.inputFiles()) & set(store.read("t").inputFiles())


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, store):
    for _ in range(2):
        store.replace("t", spark.range(3))
    for folder in ("", "t"):
        with pytest.raises(AnalysisException):
            spark.read.parquet(f"{store.folder}/{folder}")


def test_failed_write_preserves_existing_rows_and_schema(spark, store):
    store.append("t", spark.range(2))
    failing_df = spark.range(9).selectExpr(
        "id", "if(id < 8, 1, raise_error('stop')) AS new"
    )
    for write in (store.replace, store.append):
        with pytest.raises((SparkRuntimeException, Py4JJavaError), match="stop"):
            write("t", failing_df)
    store.append("t", spark.range(2, 3))
    assert_same_rows(Store(spark, store.folder).read("t"), [(0,), (1,), (2,)])


def test_replaced_and_uncommitted_folders_are_listed_but_not_deleted(spark, store):
    store.replace("t", spark.range(1))
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.append("t", spark.range(2))
        raise InterruptedError
    store.replace("t", spark.range(3))
    unreferenced = [
        Path(folder.removeprefix("file:"))
        for folder in list_unreferenced_folders(store, "t")
    ]
    assert [pq.read_table(folder).num_rows for folder in unreferenced] == [1, 2]
    assert store.read("t").count() == 3


def test_concurrent_write_to_same_table_is_rejected(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as txn:
        txn.append("t", spark.range(5))
        Store(spark, store.folder).append("t", spark.range(1))
    assert rows_of(store.read("t")) == [(0,)]


def test_append_rejects_column_type_mismatch(spark, store):
    store.append("t", spark.range(1))
    with pytest.raises(
        SchemaMismatchError, match="another type for one of .*ID:string"
    ):
        store.append("t", table(spark, "ID string", [("x",)]))
    assert rows_of(store.read("t")) == [(0,)]


def test_table_opens_from_one_small_commit_marker_after_many_appends(spark, store):
    for i in range(200):
        with store.transaction({"number": i}) as txn:
            txn.append("t", spark.range(0, 1, 1, 1))
    *older_markers, latest_marker = sorted(
        Path(store.folder, "_markers").glob("*.json")
    )
    for marker in older_markers:
        marker.write_text("damaged on purpose, so that reading it would fail")
    reopened = Store(spark, store.folder)
    assert (reopened.note("number"), reopened.read("t").count()) == (199, 200)
    assert latest_marker.stat().st_size < 2000


def test_read_after_many_upserts_scans_only_current_rows(spark, store):
    for i in range(20):
        with store.transaction() as txn:
            updates_df = table(spark, "key int, n int", [(i % 3, i)])
            upsert(txn, "t", updates_df, "key", 1)
    assert_same_rows(store.read("t"), [(0, 18), (1, 19), (2, 17)])
    assert (
        sum(pq.read_metadata(f[7:]).num_rows for f in store.read("t").inputFiles()) == 3
    )


@pytest.mark.parametrize("grain", ["month", "day"])
def test_upsert_rewrites_only_old_and_new_partitions_of_key(spark, store, grain):
    def upsert_rows(*rows):
        with store.transaction() as txn:
            upsert(txn, "t", table(spark, "key int, day date", rows), "key", len(rows))

    january, march, may = (day(f"2023-0{month}-09") for month in (1, 3, 5))
    with configured(spark, {TIME_GRAIN: grain}):
        layout = build_time_layout(spark, "day")
    store.append(
        "t", table(spark, "key int, day date", [(1, january), (2, may)]), layout
    )
    upsert_rows((3, None))
    untouched_files = rows_of(
        store.files("t").filter(build_partition_filter([0, layout.part_on(may)]))
    )
    upsert_rows((1, march))
    assert_same_rows(store.read("t"), [(1, march), (2, may), (3, None)])
    assert len(untouched_files) == 2 and set(untouched_files) < set(
        rows_of(store.files("t"))
    )


def test_failed_transaction_commits_nothing(spark, store):
    store.append("kept", spark.range(1))
    with pytest.raises(KeyboardInterrupt), store.transaction({"load": 1}) as txn:
        txn.replace("kept", spark.range(5))
        txn.append("new", spark.range(5))
        raise KeyboardInterrupt
    assert store.read("kept").count() == 1
    assert store.note("load") is None
    with pytest.raises(MissingTableError):
        store.read("new")


def test_read_date_range_prunes_month_partitions(spark, store):
    times = [
        "2024-02-10",
        "2024-01-10",
        "2024-01-09 23:59:59",
        "2023-03-12 02:30",
        "2024-02-09",
    ]
    df = table(
        spark,
        "seq int, time timestamp_ntz",
        enumerate([*map(parse_timestamp, times), None]),
    )
    append_date_clustered(store, "t", df, "time", ["seq"])
    assert_same_rows(store.read("t").select("seq", "time"), df)

    for path in Path(store.folder).rglob("*.parquet"):
        stored_times = pq.ParquetFile(path).read()["time"].to_pylist()
        assert stored_times == sorted(stored_times)
    with damaged_except(store, {20240100, 20240200}):
        in_range_df = read_date_range(store, "t", "time", "2024-01-10", "2024-02-10")
        assert_same_rows(in_range_df.select("seq"), [(1,), (4,)])
    (scan,) = collect_scan_metrics(
        read_date_range(store, "t", "time", "2024-01-31 23:59", "2024-02-01")
    )
    assert "2024-01-31" in scan["PartitionFilters"] and scan["numPartitions"] == 1


@pytest.fixture
def report_batches(spark):
    def build_batch(*rows):
        columns = ["crash_seq", "crash_record_id", "damage"]
        return crashes(spark, [dict(zip(columns, row)) for row in rows])

    first_df = build_batch((5, "a", "5"), (6, "a", None), (7, "A", "7"), (8, "", "8"))
    second_df = build_batch(
        (1, "a", "1"), (7, "A", "7"), (9, "A", "9"), (10, "b", "10"), (11, None, "11")
    )
    return [first_df, second_df, first_df]


def test_insert_new_reports_never_updates_existing_rows(
    store, report_batches, either_scale
):
    for batch_df in report_batches:
        versions.insert_new_reports(store, batch_df)
    stored_df = store.read(versions.FIRST_REPORTS_TABLE).select(
        "crash_record_id", "damage"
    )
    assert_same_rows(stored_df, [("a", "5"), ("A", "7"), ("b", "10")])
    assert_same_rows(
        store.read(versions.KEYLESS_CRASHES_TABLE).select("crash_seq"), [(8,), (11,)]
    )


def test_upsert_keeps_latest_version_regardless_of_batch_order(store, report_batches):
    for batch_df in report_batches:
        versions.upsert_current_reports(store, batch_df)
    stored_df = store.read(versions.CURRENT_REPORTS_TABLE)
    assert_same_rows(
        stored_df.select("crash_record_id", "damage", "first_seq", "versions"),
        [("a", None, 1, 3), ("A", "9", 7, 2), ("b", "10", 10, 1)],
    )


def test_corrections_require_newer_updated_at(spark, store):
    existing_rows = [
        {"row_id": key, "updated_at": 9, "violations": "old"} for key in "abc"
    ]
    store.append("violations", violations(spark, existing_rows))
    corrections = [
        ("a", 10, "won"),
        ("a", "1e1", "tied"),
        ("b", 9, "tied"),
        ("c", "x", "junk"),
    ]
    corrections += [("d", None, "first"), ("d", 1, "won")]
    entries = [
        dict(zip(["row_id", "updated_at", "violations"], entry))
        for entry in corrections
    ]
    files_df = text_files(spark, [envelope(entries)])
    assert [
        versions.merge_corrected_violations(store, files_df).staged_rows for _ in "12"
    ] == [2, 0]
    assert_same_rows(
        store.read("violations").select(
            "entry_seq", "row_id", "violations", "last_change"
        ),
        [
            (0, "a", "won", "updated"),
            (1, "b", "old", None),
            (2, "c", "old", None),
            (8, "d", "won", "inserted"),
        ],
    )


@pytest.fixture
def serving(spark, store) -> Store:
    rows = [
        (1, "", parse_timestamp("2023-03-12 02:30"), day("2023-03-12"), None, 0.1),
        (2, "SÜD 🚗\n" * 9000 + " ", None, None, 2**62, None),
        (2**40, None, parse_timestamp("2023-11-05 01:30"), day("2023-11-05"), 0, -64.5),
    ]
    schema = "crash_seq long, text string, moment timestamp_ntz, date_r date, n long, x double"
    store.replace(DATATABLE, table(spark, schema, rows))
    return store


def test_scan_sql_preserves_order_and_rejects_mutating_statements(spark, serving):
    query = "WITH t AS (SELECT * FROM datatable) SELECT n FROM t ORDER BY n DESC -- by size\n;"
    assert rows_of(scan_sql(spark, serving.folder, query)) == [(2**62,), (0,), (None,)]
    for statement in (
        "DROP VIEW datatable",
        "INSERT INTO datatable SELECT * FROM datatable",
        "WITH t AS (SELECT 1) INSERT INTO datatable SELECT * FROM t",
        "FROM datatable INSERT INTO datatable SELECT *",
        "EXECUTE IMMEDIATE 'DROP VIEW datatable'",
        "SET spark.sql.ansi.enabled = false",
    ):
        with pytest.raises(NotReadOnlyError):
            scan_sql(spark, serving.folder, statement)


def test_scan_sql_accepts_read_only_statements(spark, serving):
    expected_counts = {"DESCRIBE datatable": 6, "SHOW COLUMNS IN datatable": 6}
    expected_counts |= {
        "EXPLAIN SELECT n FROM datatable": 1,
        "SELECT count(*) FROM datatable; -- total": 1,
    }
    assert {
        sql: scan_sql(spark, serving.folder, sql).count() for sql in expected_counts
    } == expected_counts


def test_publish_replaces_table_and_preserves_values(spark, serving):
    # Use an embedded Derby database in Spark's JVM, with dummy credentials.
    database = Database(
        f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true", "app", "made-up"
    )
    assert "made-up" not in repr(database)
    replace_database_table(spark.range(9), database, DATATABLE)
    for _ in range(2):
        published_df = publish_datatable(serving, database)
        assert published_df.dtypes == serving.read(DATATABLE).dtypes
        assert_same_rows(published_df, serving.read(DATATABLE))
    assert published_df.filter("text = ''").count() == 1
    max_df = scan_sql(spark, database, 'SELECT MAX("n") AS n FROM datatable; -- of all')
    assert rows_of(max_df) == [(2**62,)]


def test_publish_raises_when_database_is_missing(serving):
    with pytest.raises(Py4JJavaError, match="not found"):
        publish_datatable(serving, Database("jdbc:derby:memory:absent"))
