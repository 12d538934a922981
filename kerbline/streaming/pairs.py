"""Positional join of two streams within each day. Either stream may run ahead of the other.

Each row is assigned its position within the day on arrival: the day's stored count plus its
position in the micro-batch. A single state table holds a row for each position that either stream
has reached. A micro-batch reads and overwrites only the partitions containing its dates, and skewed
days are split across tasks as in the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.numbers import coerce_int
from kerbline.functions.times import DateTimeLike, day_of, is_on_dates
from kerbline.operators.columns import filter_since
from kerbline.operators.ordering import with_group_position
from kerbline.schemas import SERVING_SINCE
from kerbline.sinks.layout import build_time_layout, build_partition_filter
from kerbline.sinks.store import Store
from kerbline.streaming.commits import Trigger, start_stream

_POSITIONS_TABLE = "day_positions"


def keep_positional_pairs(
    crashes: DataFrame,
    violations: DataFrame,
    store: Store,
    since: DateTimeLike = SERVING_SINCE,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Maintain one row per crash with any matched violation. Streams must be in arrival order."""
    crashes_df = filter_since(crashes, "crash_date", since).select(
        lit(True).alias("is_crash"),
        day_of("crash_date").alias("date_r"),
        col("crash_seq").alias("seq"),
        expr("bigint(NULL) AS violations"),
    )
    violations_df = filter_since(violations, "violation_date", since).select(
        lit(False), day_of("violation_date"), "entry_seq", coerce_int("violations")
    )
    layout = store.layout(_POSITIONS_TABLE, build_time_layout(store.spark, "date_r"))

    def commit_batch(batch_df: DataFrame, commit_metadata: dict) -> None:
        counts_by_date = dict(
            batch_df.groupBy("date_r").count().collect()
        )  # One row per calendar day.
        partitions = set(map(layout.part_on, counts_by_date))
        is_affected_date = is_on_dates("date_r", counts_by_date)
        incoming_df = with_group_position(
            batch_df,
            ["date_r", "is_crash"],
            ["seq"],
            "day_position",
            max(counts_by_date.values(), default=0),
        ).selectExpr(
            "date_r",
            "day_position",
            "if(is_crash, seq, NULL) AS crash_seq",
            "if(is_crash, NULL, seq) AS entry_seq",
            "violations",
        )
        existing_df = store.read_or_empty(
            _POSITIONS_TABLE, incoming_df, build_partition_filter(partitions)
        )
        merged_df = _append_positions(
            existing_df.filter(is_affected_date), incoming_df
        ).union(existing_df.filter(~is_affected_date))
        with store.transaction(commit_metadata) as txn:
            txn.replace_parts(_POSITIONS_TABLE, merged_df, partitions, layout)

    return start_stream(
        crashes_df.union(violations_df), store, _POSITIONS_TABLE, commit_batch, trigger
    )


def read_pairs(store: Store) -> DataFrame:
    """Return every stored crash with its matched violation, if one has arrived."""
    crashes_df = store.read(_POSITIONS_TABLE).filter("crash_seq IS NOT NULL")
    return crashes_df.select(
        "crash_seq", "date_r", "day_position", "entry_seq", "violations"
    )


def _append_positions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge in the incoming rows, offsetting positions by each stream's existing daily count."""
    offsets_df = existing_df.groupBy("date_r").agg(
        expr("count(crash_seq) AS crashes"), expr("count(entry_seq) AS entries")
    )
    position = expr("day_position + coalesce(nvl2(crash_seq, crashes, entries), 0)")
    return (
        incoming_df.join(
            broadcast(offsets_df), "date_r", "left"
        )  # At most one row per calendar day.
        .withColumn("day_position", position)
        .select(existing_df.columns)
        .union(existing_df)
        .groupBy("date_r", "day_position")
        .max("crash_seq", "entry_seq", "violations")
        .toDF(*existing_df.columns)
    )
