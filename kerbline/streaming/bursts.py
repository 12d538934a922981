"""Incrementally maintain bursts of crashes per street, including arbitrarily late data.

Spark's session windows need a watermark or a full rewrite of the result, and they merge each street
in a single task. Here every stored crash event carries the time range of its burst. Each micro-batch
recomputes only the bursts adjacent to its rows, so it reads and writes only the affected table
partitions, and a skewed street is distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.text import is_filled
from kerbline.operators.ordering import with_previous_value, with_preceding_sum
from kerbline.operators.skew import salted_join
from kerbline.session import broadcast_if_small, materialize, materialize_with_metrics
from kerbline.sinks.layout import build_time_layout, build_partition_filter
from kerbline.sinks.store import Store
from kerbline.streaming.commits import Trigger, start_stream

_SIGHTINGS_TABLE = "burst_sightings"

_STREET_KEYS = ["street_name"]
_ORDER_COLUMNS = ["crash_date", "crash_record_id"]
_BURST_KEYS = [*_STREET_KEYS, "first_crash", "last_crash"]


def keep_crash_bursts(
    crashes: DataFrame, store: Store, gap_minutes: int = 30, trigger: Trigger = None
) -> StreamingQuery:
    """Start a stream that sessionizes crashes by street with a maximum gap of `gap_minutes`."""
    layout = store.layout(
        _SIGHTINGS_TABLE, build_time_layout(store.spark, "crash_date")
    )
    gap_interval = f"INTERVAL {gap_minutes} MINUTES"
    # Time slots are one gap wide, so a row can only join bursts in the same or an adjacent slot.
    epoch_minute_expr = "1440L * unix_date(date(crash_date)) + 60 * hour(crash_date) + minute(crash_date)"
    slot_expr = f"floor(({epoch_minute_expr}) / {gap_minutes})"

    def get_partitions_in_range(
        start_expr: str, end_expr: str, df: DataFrame
    ) -> set[int]:
        dates_expr = (
            f"explode(sequence(date({start_expr}), date({end_expr}))) AS crash_date"
        )
        return layout.parts_of(df.selectExpr(dates_expr))

    def commit_batch(batch_df: DataFrame, commit_metadata: dict) -> None:
        events_df, metrics = materialize_with_metrics(
            batch_df.distinct(), size="count(*)"
        )
        with store.transaction(commit_metadata) as txn:
            if not store.has_table(_SIGHTINGS_TABLE):
                txn.append(
                    _SIGHTINGS_TABLE,
                    _assign_bursts(events_df, metrics["size"], gap_interval),
                    layout,
                )
                return
            partitions = get_partitions_in_range(
                f"crash_date - {gap_interval}",
                f"crash_date + {gap_interval}",
                events_df,
            )
            nearby_slots_df = events_df.selectExpr(
                *_STREET_KEYS,
                f"explode(sequence({slot_expr} - 1, {slot_expr} + 1)) slot",
            )
            max_rows = 3 * metrics["size"]
            candidates_df = store.read(
                _SIGHTINGS_TABLE, build_partition_filter(partitions)
            )
            neighbours_df = candidates_df.withColumn("slot", expr(slot_expr)).join(
                broadcast_if_small(nearby_slots_df.distinct(), max_rows),
                nearby_slots_df.columns,
                "left_semi",
            )
            affected_bursts_df = materialize(
                neighbours_df.select(_BURST_KEYS).distinct()
            )
            partitions |= get_partitions_in_range(
                "first_crash", "last_crash", affected_bursts_df
            )

            stored_df = store.read(_SIGHTINGS_TABLE, build_partition_filter(partitions))
            affected_bursts_df = broadcast_if_small(affected_bursts_df, max_rows)
            affected_events_df = stored_df.join(
                affected_bursts_df, _BURST_KEYS, "left_semi"
            ).select(events_df.columns)
            combined_df = events_df.union(affected_events_df).distinct()
            combined_df, metrics = materialize_with_metrics(
                combined_df, size="count(*)"
            )
            recomputed_df = _assign_bursts(combined_df, metrics["size"], gap_interval)
            unchanged_df = stored_df.join(affected_bursts_df, _BURST_KEYS, "left_anti")
            txn.replace_parts(
                _SIGHTINGS_TABLE, recomputed_df.unionByName(unchanged_df), partitions
            )

    valid_df = crashes.filter(is_filled(*_STREET_KEYS, "crash_record_id")).filter(
        "crash_date IS NOT NULL"
    )
    stream_df = valid_df.select(*_STREET_KEYS, *_ORDER_COLUMNS)
    return start_stream(stream_df, store, _SIGHTINGS_TABLE, commit_batch, trigger)


def read_crash_bursts(store: Store, min_reports: int = 3) -> DataFrame:
    """Return the stored bursts that have at least `min_reports` distinct reports."""
    return (
        store.read(_SIGHTINGS_TABLE)
        .filter(col("reports") >= min_reports)
        .select(*_BURST_KEYS, "reports")
    )


def _assign_bursts(events_df: DataFrame, size: int, gap_interval: str) -> DataFrame:
    """Add the burst time range to each event, setting `reports` only on each burst's first event."""
    df = with_previous_value(
        events_df, _STREET_KEYS, _ORDER_COLUMNS, col("crash_date"), "before", size
    )
    df = df.selectExpr(
        "*", f"if(crash_date <= before + {gap_interval}, 0L, 1L) AS opens"
    )
    df = with_preceding_sum(df, _STREET_KEYS, _ORDER_COLUMNS, "opens", "opened", size)
    df = df.selectExpr("*", "opened + opens AS burst_no")
    bursts_df = df.groupBy(*_STREET_KEYS, "burst_no").agg(
        expr("min(crash_date) AS first_crash"),
        expr("max(crash_date) AS last_crash"),
        expr("count(DISTINCT crash_record_id) AS reports"),
    )
    return salted_join(
        df, bursts_df, [*_STREET_KEYS, "burst_no"], lookup_rows=size
    ).selectExpr(
        *events_df.columns,
        "first_crash",
        "last_crash",
        "if(opens = 1, reports, NULL) AS reports",
    )
