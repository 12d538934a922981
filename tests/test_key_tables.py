"""Key lookups avoid needless I/O: Bloom filters for small batches, bucketing for large ones."""

from __future__ import annotations

import re

import pytest

from kerbline.plans import ingest
from kerbline.session import BROADCAST_ROWS, LOOKUP_KEYS
from kerbline.sinks.compaction import compact_table
from kerbline.sinks.key_tables import add_entries, lookup_entries
from kerbline.sinks.keyed import insert_if_absent, key_table, upsert
from kerbline.sinks.layout import KEY_BUCKETS, build_time_layout
from tests.builders import day, envelope, table, text_files
from tests.compare import (
    assert_same_rows,
    damaged_except,
    capture_physical_plans,
    rows_of,
    collect_scan_metrics,
)
from tests.conftest import configured

LOOKUP_STRATEGY_CONFS = {
    "filter": {},
    "broadcast": {LOOKUP_KEYS: "0"},
    "buckets": {BROADCAST_ROWS: "0"},
}
EDGE_CASE_KEYS = ["", " ", "it's", "back\\slash", "${spark.master}", "é🚗", "a", "A"]


def insert(store, keys: list[str]) -> list[tuple]:
    batch_df = table(store.spark, "seq int, key string", enumerate(keys))
    with store.transaction() as txn:
        return rows_of(
            insert_if_absent(txn, "t", batch_df, "key", "seq", len(keys)).select("key")
        )


@pytest.mark.parametrize("plan", LOOKUP_STRATEGY_CONFS)
def test_all_lookup_strategies_find_the_same_keys(spark, store, plan):
    with configured(spark, LOOKUP_STRATEGY_CONFS[plan]):
        assert len(insert(store, EDGE_CASE_KEYS[:-1] * 2)) == len(EDGE_CASE_KEYS) - 1
        assert insert(store, EDGE_CASE_KEYS) == [("A",)]
        assert insert(store, []) == insert(store, EDGE_CASE_KEYS) == []


def test_next_load_reindexes_keys_after_direct_writes(spark, store):
    insert(store, ["a"])
    store.append("t", table(spark, "seq int, key string", [(0, "b")]))
    assert insert(store, ["a", "b", "c"]) == [("c",)]
    store.replace("t", store.read("t").filter("key != 'a'"))
    assert insert(store, ["a", "b", "c"]) == [("a",)]


def test_bucketed_join_does_not_shuffle_stored_keys(spark, store):
    with configured(spark, {KEY_BUCKETS: "3"}):
        insert(store, ["a", "b"])
    insert(store, ["c"])
    with configured(
        spark,
        LOOKUP_STRATEGY_CONFS["buckets"] | {"spark.sql.adaptive.enabled": "false"},
    ):
        plans = capture_physical_plans(spark, lambda: insert(store, ["b", "c", "d"]))
    (plan,) = [plan for plan in plans if re.search(r"Location: .*t_keys/_rows", plan)]
    plan_nodes = re.findall(r"([A-Z][\w .]*) \(\d+\)", plan.split("\n\n")[0])
    stored_side = plan_nodes[plan_nodes.index("SortMergeJoin LeftSemi") :]
    stored_side = stored_side[
        : [node.startswith("Scan") for node in stored_side].index(True)
    ]
    assert "Bucketed: true" in plan and "Exchange" not in stored_side
    assert_same_rows(store.read("t").select("key"), [(key,) for key in "abcd"])


def test_small_lookup_skips_most_row_groups(spark, store):
    entries_df = spark.range(400_000).selectExpr("md5(string(id)) AS key", "id")
    with configured(spark, {KEY_BUCKETS: "20"}), store.transaction() as txn:
        add_entries(txn, "keys", entries_df, "key", 400_000)
    batch_df = spark.range(399_999, 401_999).selectExpr("md5(string(id)) AS key")
    matched_df = lookup_entries(store, "keys", batch_df, 2000)
    assert rows_of(matched_df.select("id")) == [(399_999,)]
    (scan,) = collect_scan_metrics(matched_df)
    assert scan["numOutputRows"] <= 400_000 / 5


def test_violation_load_deduplicates_across_dates_without_reading_staged_rows(
    spark, store
):
    def load(first_id: int, month: int, *keys: str) -> ingest.LoadReport:
        entries = (
            {"row_id": key, "violation_date": f"2023-{month}-1T0:0:0"} for key in keys
        )
        return ingest.ingest_violations(
            store, text_files(spark, [envelope(entries)], first_id)
        )

    load(0, 1, "a", "b")
    load(1, 1, "c")
    for table_name in ("violations", key_table("violations")):
        assert compact_table(store, table_name) and not compact_table(store, table_name)
    with damaged_except(store, {0}):
        assert load(2, 9, "b", "d") == ingest.LoadReport(1, 0, 1, 1)
    staged_df = store.read("violations").select("entry_seq", "row_id")
    assert_same_rows(staged_df, [(0, "a"), (1, "b"), (2, "c"), (4, "d")])


def test_upsert_reads_only_partitions_currently_containing_its_keys(spark, store):
    def upsert_batch(**month_by_key: int) -> None:
        rows = [(key, day(f"2023-0{month}-01")) for key, month in month_by_key.items()]
        with store.transaction() as txn:
            batch_df = table(spark, "key string, day date", rows)
            upsert(
                txn, "t", batch_df, "key", len(rows), build_time_layout(spark, "day")
            )

    upsert_batch(a=1, b=1, c=2)
    upsert_batch(a=3)
    with damaged_except(store, {0, 20230300}):
        upsert_batch(a=4)
    assert_same_rows(
        store.read("t").selectExpr("key", "month(day)"), [("a", 4), ("b", 1), ("c", 2)]
    )
