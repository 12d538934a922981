"""Tables clustered by time, so range reads can prune partitions and skip row groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kerbline.functions.times import DateTimeLike, timestamp_ntz_literal
from kerbline.operators.ordering import repartition_by_range
from kerbline.sinks.layout import PARTITION_COLUMN, build_time_layout
from kerbline.sinks.store import Store, Transaction


def append_date_clustered(
    target: Store | Transaction,
    table: str,
    df: DataFrame,
    time_col: str,
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    """Append `df` partitioned and sorted by `time_col`; null timestamps get their own partition.

    `tiebreak_cols` order rows with equal timestamps, so a skewed timestamp can span several files.
    """
    layout = build_time_layout(df.sparkSession, time_col)
    partitioned_df = layout.mark(repartition_by_range(df, [time_col, *tiebreak_cols]))
    return target.append(
        table,
        partitioned_df.sortWithinPartitions(PARTITION_COLUMN, time_col, *tiebreak_cols),
        layout,
    )


def read_date_range(
    store: Store, table: str, time_col: str, start: DateTimeLike, end: DateTimeLike
) -> DataFrame:
    """Read rows with `time_col` between `start` (inclusive) and `end` (exclusive).

    If the table is partitioned by `time_col`, Spark prunes the partitions outside that range.
    """
    layout = store.layout(table)
    start = timestamp_ntz_literal(start)
    end = timestamp_ntz_literal(end)
    partition_filter = None
    if layout.is_by(time_col):
        first_day, last_day = map(expr, layout.span())
        partition_filter = (last_day >= start.cast("date")) & (
            first_day.cast("timestamp_ntz") < end
        )
    return store.read(table, partition_filter).filter(
        (col(time_col) >= start) & (col(time_col) < end)
    )
