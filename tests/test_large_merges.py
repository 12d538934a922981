"""Tests for merging batches that are too large to broadcast."""

from __future__ import annotations

import pytest

from kerbline.operators.membership import split_by_keys
from kerbline.plans.versions import CURRENT_REPORTS_TABLE, upsert_current_reports
from kerbline.session import BROADCAST_ROWS, TASK_ROWS
from kerbline.sinks.keyed import upsert
from kerbline.sinks.layout import build_time_layout
from tests.builders import table
from tests.compare import assert_same_rows, measure_shuffle_bytes, rows_of
from tests.conftest import configured


@pytest.mark.parametrize("limit", ["0", "8", "1000"])
def test_split_by_keys_is_exact_for_any_broadcast_threshold(spark, limit):
    rows = list(enumerate([None, "", "a", "A", *map(str, range(200))] * 2))
    keys = [None, "", "a", "a", "absent", *map(str, range(0, 200, 3))]
    with configured(spark, {BROADCAST_ROWS: limit}):
        matched_df, unmatched_df = split_by_keys(
            table(spark, "seq int, key string", rows),
            table(spark, "key string", [(key,) for key in keys]),
            "key",
            len(keys),
        )
    expected = [(seq, key) for seq, key in rows if key is not None and key in keys]
    assert_same_rows(matched_df, expected)
    assert_same_rows(unmatched_df, set(rows) - set(expected))


@pytest.mark.parametrize("limit", ["50", "500"])
def test_upsert_shuffles_unamended_reports_only_once(spark, store, limit):
    # Synthetic reports, each with 4 kB of hash data. Every 20th in the later batch amends an earlier one.
    payload_sql = (
        "array_join(transform(sequence(1, 32), n -> sha2(concat(id, '/', n), 512)), '')"
    )
    crashes_df = spark.range(0, 4000, 1, 4).selectExpr(
        "id AS crash_seq",
        "string(if(id % 20 = 0, id % 2000, id)) AS crash_record_id",
        "make_timestamp_ntz(2023, 1 + id % 3, 1, 0, 0, 0) AS crash_date",
        f"{payload_sql} AS narrative",
    )
    earlier_df = crashes_df.filter("crash_seq < 2000")
    later_df = crashes_df.filter("crash_seq >= 2000")
    baseline_bytes = measure_shuffle_bytes(
        spark, earlier_df.repartition("crash_date").toArrow
    )
    with configured(
        spark, {BROADCAST_ROWS: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        first_bytes = measure_shuffle_bytes(
            spark, lambda: upsert_current_reports(store, earlier_df)
        )
        second_bytes = measure_shuffle_bytes(
            spark, lambda: upsert_current_reports(store, later_df)
        )
        upsert_current_reports(
            store, crashes_df.filter("crash_seq BETWEEN 1900 AND 2100")
        )
    assert (
        0.9 < first_bytes / baseline_bytes < 1.3
        and 1.8 < second_bytes / baseline_bytes < 2.6
    )

    amended = [(str(seq), seq + 2000, seq, 2) for seq in range(0, 2000, 20)]
    unamended = [(str(seq), seq, seq, 1) for seq in range(4000) if seq % 20]
    columns = "crash_record_id", "crash_seq", "first_seq", "versions"
    assert_same_rows(
        store.read(CURRENT_REPORTS_TABLE).select(*columns), amended + unamended
    )


def test_upsert_distributes_skewed_day_across_tasks(spark, store):
    conf = {TASK_ROWS: "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for end in (1000, 1900):
        batch_df = spark.range(end - 1000, end, 1, 1).selectExpr(
            "id", "DATE '2023-01-09' AS day"
        )
        with configured(spark, conf), store.transaction() as txn:
            upsert(txn, "t", batch_df, "id", 1000, build_time_layout(spark, "day"))
        rows_per_file = [
            n
            for _, n in rows_of(store.scan("t").groupBy("_metadata.file_path").count())
        ]
        assert sum(rows_per_file) == end and max(rows_per_file) < end / 2
