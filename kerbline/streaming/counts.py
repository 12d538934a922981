"""Streaming crash counts by place. No watermark is used, because late rows must never be dropped.

State is stored in tables. Each micro-batch overwrites only the affected month partitions, and the
per-report state is append-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, when
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.numbers import coerce_int
from kerbline.functions.text import is_filled
from kerbline.functions.times import DateTimeLike, day_of, timestamp_ntz_literal
from kerbline.operators.containment import PolygonIndex
from kerbline.operators.ordering import first_per_key
from kerbline.operators.summaries import top_k
from kerbline.plans.cleaning import with_place
from kerbline.plans.reports import DEFAULT_TOP_K
from kerbline.schemas import LATE_AFTER_DAYS, SERVING_SINCE
from kerbline.session import materialize, materialize_with_metrics
from kerbline.sinks.compaction import compact_when_due
from kerbline.sinks.key_tables import add_entries, lookup_entries
from kerbline.sinks.layout import build_time_layout, build_partition_filter
from kerbline.sinks.store import Store
from kerbline.streaming.commits import Trigger, start_stream

PLACE_DAY_COUNTS_TABLE = "place_day_counts"
TOP_PLACES_TABLE = "top_places"
_PLACE_TOTALS_TABLE = "place_totals"
_REPORT_PLACES_TABLE = "report_places"

_REPORT_KEY = "crash_record_id"


def keep_place_day_counts(
    crashes: DataFrame, store: Store, areas: PolygonIndex, trigger: Trigger = None
) -> StreamingQuery:
    """Start a stream that maintains crash and injury counts per place and day."""
    layout = store.layout(
        PLACE_DAY_COUNTS_TABLE, build_time_layout(store.spark, "date_r")
    )
    group_cols = ["place", "date_r"]

    def commit_batch(batch_df: DataFrame, commit_metadata: dict) -> None:
        batch_counts_df, metrics = materialize_with_metrics(
            with_place(
                batch_df, areas, "crash_seq", "date_r", "load_date", "injuries_total"
            )
            .groupBy(group_cols)
            .agg(
                expr("count(*) AS crashes"),
                F.sum(coerce_int("injuries_total")).alias("injuries"),
                expr(
                    f"count_if(datediff(load_date, date_r) > {LATE_AFTER_DAYS}) late_crashes"
                ),
            ),
            parts=f"collect_set({layout.part})",
        )
        combined_df = batch_counts_df.union(
            store.read_or_empty(
                PLACE_DAY_COUNTS_TABLE,
                batch_counts_df,
                build_partition_filter(metrics["parts"]),
            )
        )
        counts_df = combined_df.groupBy(group_cols).sum().toDF(*batch_counts_df.columns)
        with store.transaction(commit_metadata) as txn:
            txn.replace_parts(
                PLACE_DAY_COUNTS_TABLE, counts_df, metrics["parts"], layout
            )

    dated_df = crashes.filter("crash_date IS NOT NULL").withColumn(
        "date_r", day_of("crash_date")
    )
    return start_stream(dated_df, store, PLACE_DAY_COUNTS_TABLE, commit_batch, trigger)


def keep_top_crash_places(
    crashes: DataFrame,
    store: Store,
    areas: PolygonIndex,
    since: DateTimeLike = SERVING_SINCE,
    k: int = DEFAULT_TOP_K,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Maintain the top `k` places by crash count, using only the latest version of each report.

    A newer version decrements the report's previous place and increments its current one, so each
    micro-batch updates the stored totals incrementally instead of recounting all reports.
    """

    def commit_batch(batch_df: DataFrame, commit_metadata: dict) -> None:
        compact_when_due(store, _REPORT_PLACES_TABLE)
        latest_df = first_per_key(
            batch_df.filter(is_filled(_REPORT_KEY)), [_REPORT_KEY], desc("crash_seq")
        )
        counted_place = when(
            col("crash_date") >= timestamp_ntz_literal(since), col("place")
        )
        incoming_df, metrics = materialize_with_metrics(
            with_place(latest_df, areas, _REPORT_KEY, "crash_seq", "crash_date").select(
                _REPORT_KEY, "crash_seq", counted_place.alias("place")
            ),
            reports="count(*)",
        )
        updates_df = _filter_newer_versions(store, incoming_df, metrics["reports"])
        report_count = metrics["reports"]
        deltas_df = updates_df.selectExpr(
            "stack(2, place, 1L, old_place, -1L) AS (place, total_crashes)"
        )
        totals_df = (
            deltas_df.union(store.read_or_empty(_PLACE_TOTALS_TABLE, deltas_df))
            .groupBy("place")
            .agg(expr("sum(total_crashes) AS total_crashes"))
            .filter("place IS NOT NULL AND total_crashes > 0")
        )
        with store.transaction(commit_metadata) as txn:
            versions_df = updates_df.select(incoming_df.columns)
            txn.meanwhile(
                lambda: add_entries(
                    txn, _REPORT_PLACES_TABLE, versions_df, _REPORT_KEY, report_count
                )
            )
            txn.meanwhile(lambda: txn.replace(_PLACE_TOTALS_TABLE, totals_df))
            txn.replace(
                TOP_PLACES_TABLE, top_k(totals_df, "total_crashes", k, ["place"])
            )

    return start_stream(crashes, store, TOP_PLACES_TABLE, commit_batch, trigger)


def _filter_newer_versions(
    store: Store, incoming_df: DataFrame, report_count: int
) -> DataFrame:
    """Return new reports and newer versions of stored ones, with the prior place as `old_place`."""
    if not store.has_table(_REPORT_PLACES_TABLE):
        return incoming_df.selectExpr("*", "string(NULL) AS old_place")
    existing_df = lookup_entries(store, _REPORT_PLACES_TABLE, incoming_df, report_count)
    existing_df = first_per_key(existing_df, [_REPORT_KEY], desc("crash_seq")).toDF(
        _REPORT_KEY, "old_seq", "old_place"
    )
    newer_df = incoming_df.join(existing_df, _REPORT_KEY, "left").filter(
        "old_seq IS NULL OR crash_seq > old_seq"
    )
    return materialize(newer_df)
