"""Build the serving table: one row per crash since the cutoff, with its area and paired violation.

Each day's nth crash is joined to that day's nth violation row, both in arrival order. The join is
positional and implies no relationship in time or location. Violation rows in excess of a day's
crash count are dropped. Pairs never span days, so each day can be rebuilt independently.
"""

from __future__ import annotations

import datetime as dt
import logging
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, expr, lit

from kerbline.functions.text import quoted
from kerbline.functions.times import (
    DateTimeLike,
    as_datetime,
    day_of,
    is_on_dates,
    to_iso_string,
    timestamp_ntz_literal,
)
from kerbline.operators.columns import (
    OTHER_FIELDS,
    deduplicate_names,
    filter_since,
    map_to_columns,
    prefix_collisions,
)
from kerbline.operators.containment import PolygonIndex
from kerbline.operators.ordering import with_group_position
from kerbline.operators.pairing import join_positional
from kerbline.plans.cleaning import clean_crashes, clean_violations
from kerbline.schemas import CRASHES, SERVING_SINCE, VIOLATIONS
from kerbline.session import (
    get_max_broadcast_rows,
    materialize,
    run_concurrently,
    get_max_task_rows,
)
from kerbline.sinks.layout import (
    WRITE_COLUMN,
    build_time_layout,
    build_partition_filter,
)
from kerbline.sinks.store import MissingTableError, Store, Transaction

log = logging.getLogger(__name__)

DATATABLE = "datatable"

# Either the staging store, or the staged crashes and violations as DataFrames.
Staging = Store | Sequence[DataFrame]

_PROGRESS_TABLE = "datatable_progress"
_FEEDS = (CRASHES, VIOLATIONS)
# For broadcast sizing: a crash's area and paired violation are about this many narrow rows in size.
_FINDING_WIDTH = 4

# Columns added by the build. A staged column with a conflicting name is kept with a prefix.
_RESERVED_COLUMNS = """
    crash_latitude crash_longitude crash_location crash_place date_r violation_place store_part
    store_write _metadata
""".split()


class FeedProgress(NamedTuple):
    """The serving table's processed row counts and high-water marks for one staged feed.

    `last_load_date` is an ISO date string.
    """

    staged_rows: int = 0
    extracted_rows: int = 0
    last_load_date: str | None = None
    last_seq: int | None = None

    def plus(self, daily_counts: list[Row]) -> FeedProgress:
        """Return the progress after adding one feed's rows from `_collect_daily_counts`."""
        dates = [self.last_load_date, *(day.last_load_date for day in daily_counts)]
        seqs = [self.last_seq, *(day.last_seq for day in daily_counts)]
        return FeedProgress(
            self.staged_rows + sum(day.staged for day in daily_counts),
            self.extracted_rows + sum(day.extracted for day in daily_counts),
            *(
                max((v for v in values if v is not None), default=None)
                for values in (dates, seqs)
            ),
        )


def with_crash_place(cleaned_df: DataFrame, areas: PolygonIndex) -> DataFrame:
    """Add `crash_place` to cleaned crashes."""
    return areas.locate(cleaned_df, "crash_longitude", "crash_latitude", "crash_place")


def with_violation_place(cleaned_df: DataFrame, areas: PolygonIndex) -> DataFrame:
    """Add `violation_place` to cleaned violation rows."""
    return areas.locate(
        cleaned_df, "violation_longitude", "violation_latitude", "violation_place"
    )


def build_datatable(
    crashes: DataFrame,
    violations: DataFrame,
    areas: PolygonIndex,
    since: DateTimeLike = SERVING_SINCE,
) -> DataFrame:
    """Build the serving table from staged crashes and violations."""
    return _build_with_daily_counts((crashes, violations), areas, since)[0]


def _build_with_daily_counts(
    staged_dfs: Sequence[DataFrame], areas: PolygonIndex, since: DateTimeLike
) -> tuple[DataFrame, list[list[Row]]]:
    """Return the serving table and each feed's daily counts, which also select the join strategy.

    The positional join and area lookup use only four crash columns. The full rows are shuffled
    once: by date if the enrichment can be broadcast, otherwise in the final join. Areas are looked
    up after the positional join, so dropped violation rows need no point-in-polygon test.
    """
    spark = staged_dfs[0].sparkSession
    crashes, daily_counts, areas = run_concurrently(
        spark,
        lambda: clean_crashes(
            _rename_reserved_columns(_expand_extra_fields(staged_dfs[0], since)), since
        ),
        lambda: _collect_daily_counts(staged_dfs, since),
        areas.prepared,
    )
    left, right = prefix_collisions(
        crashes.drop("crash_location"),
        clean_violations(staged_dfs[1], since).drop("violation_location"),
        left_prefix="crash_",
        right_prefix="",
        keep=[VIOLATIONS.seq],
    )
    violation_cols = [name for name in right.columns if name != VIOLATIONS.seq]
    output_cols = [
        *left.columns,
        "crash_place",
        "date_r",
        *violation_cols,
        "violation_place",
    ]
    max_daily_rows = max(
        (day.extracted for counts in daily_counts for day in counts), default=0
    )

    left = left.withColumn("date_r", day_of(CRASHES.time))
    right = right.withColumn("date_r", day_of(VIOLATIONS.time))
    join_keys = ["date_r", CRASHES.seq]
    coordinate_cols = ["crash_longitude", "crash_latitude"]
    crash_keys = left.select(*join_keys, *coordinate_cols)
    if max_daily_rows > get_max_task_rows(spark):
        # Splitting a skewed day takes several passes; materialize to avoid rescanning staging.
        crash_keys, right = materialize(crash_keys), materialize(right)
    pairs = join_positional(
        crash_keys, right, "date_r", CRASHES.seq, VIOLATIONS.seq, largest=max_daily_rows
    )
    enrichment = with_violation_place(with_crash_place(pairs, areas), areas)
    enrichment = enrichment.drop("position", VIOLATIONS.seq, *coordinate_cols)
    if sum(
        day.extracted for day in daily_counts[0]
    ) * _FINDING_WIDTH <= get_max_broadcast_rows(spark):
        left = build_time_layout(spark, "date_r").gather(left)
        enrichment = broadcast(enrichment)
    return (
        left.join(enrichment, join_keys, "left").selectExpr(*map(quoted, output_cols)),
        daily_counts,
    )


def _expand_extra_fields(crashes: DataFrame, since: DateTimeLike) -> DataFrame:
    """Expand the `OTHER_FIELDS` map into one column per key found in crashes from `since` on."""
    if OTHER_FIELDS not in crashes.columns:
        return crashes
    base_cols = [name for name in crashes.columns if name != OTHER_FIELDS]
    crashes_with_extras = filter_since(crashes, CRASHES.time, since).filter(
        f"{OTHER_FIELDS} IS NOT NULL"
    )
    extra_cols = map_to_columns(crashes_with_extras, OTHER_FIELDS)
    extra_names = [
        f"source_{name}" if name in base_cols else name for name, _ in extra_cols
    ]
    expanded_df = crashes.select(
        *map(quoted, base_cols), *(column for _, column in extra_cols)
    )
    return expanded_df.toDF(*deduplicate_names([*base_cols, *extra_names]))


def _rename_reserved_columns(crashes: DataFrame) -> DataFrame:
    names = [
        f"source_{name}" if name.lower() in _RESERVED_COLUMNS else name
        for name in crashes.columns
    ]
    return crashes.toDF(*deduplicate_names(names))


def _collect_daily_counts(
    staged_dfs: Sequence[DataFrame], since: DateTimeLike
) -> list[list[Row]]:
    """Collect each feed's `staged` and `extracted` row counts and high-water marks per day."""
    feed_dfs = [
        df.select(
            lit(feed.name).alias("feed"),
            day_of(feed.time).alias("date_r"),
            (col(feed.time) >= timestamp_ntz_literal(since)).alias("is_extracted"),
            col(feed.seq).alias("seq"),
            "load_date",
        )
        for feed, df in zip(_FEEDS, staged_dfs)
    ]
    counts_df = (
        reduce(DataFrame.union, feed_dfs)
        .groupBy("feed", "date_r")
        .agg(
            expr("count(*) AS staged"),
            expr("count_if(is_extracted) AS extracted"),
            expr("string(max(load_date)) AS last_load_date"),
            expr("max(seq) AS last_seq"),
        )
    )
    daily_counts = counts_df.collect()
    return [[day for day in daily_counts if day.feed == feed.name] for feed in _FEEDS]


def count_rows_per_day(crashes: DataFrame, violations: DataFrame) -> DataFrame:
    """Count `crashes`, `violation_rows` and `paired_rows` per `date_r` (null for undated rows)."""
    return (
        crashes.select(
            day_of("crash_date").alias("date_r"), lit(True).alias("is_crash")
        )
        .union(violations.select(day_of("violation_date"), lit(False)))
        .groupBy("date_r")
        .agg(
            expr("count_if(is_crash) AS crashes"),
            expr("count_if(NOT is_crash) AS violation_rows"),
        )
        .selectExpr(
            "*", "if(date_r IS NULL, 0, least(crashes, violation_rows)) AS paired_rows"
        )
    )


def count_crashes_per_day(
    crashes: DataFrame, since: DateTimeLike = SERVING_SINCE
) -> DataFrame:
    """Count `crashes` per `date_r`, from `since` on."""
    by_day = filter_since(crashes, "crash_date", since).groupBy(
        day_of("crash_date").alias("date_r")
    )
    return by_day.agg(expr("count(*) AS crashes"))


def mark_paired(
    crashes: DataFrame, violations: DataFrame, since: DateTimeLike = SERVING_SINCE
) -> DataFrame:
    """Return all cleaned violation rows with `date_r`, flagged `paired` if in the serving table.

    The flag needs only daily crash counts, so the crash rows are neither sorted nor joined.
    """
    daily_crashes = count_crashes_per_day(crashes, since)
    cleaned_df = clean_violations(violations, since).withColumn(
        "date_r", day_of("violation_date")
    )
    return (
        with_group_position(cleaned_df, ["date_r"], [VIOLATIONS.seq])
        .join(
            broadcast(daily_crashes), "date_r", "left"
        )  # At most one row per calendar day.
        .selectExpr(*cleaned_df.columns, "position < coalesce(crashes, 0) AS paired")
    )


def require_datatable(serving: Store) -> Store:
    """Return the store, or raise `MissingTableError` if it has no serving table."""
    if not serving.has_table(DATATABLE):
        raise MissingTableError(
            f"{serving.folder} holds no serving table. Run the ETL job first."
        )
    return serving


def read_datatable(serving: Store) -> DataFrame:
    """Read the stored serving table."""
    return require_datatable(serving).read(DATATABLE)


def read_progress(serving: Store) -> dict[str, FeedProgress]:
    """Read the serving table's progress for each feed; empty before the first build."""
    state = serving.note(_PROGRESS_TABLE) or {"feeds": []}
    return {
        feed.name: FeedProgress(*values) for feed, values in zip(_FEEDS, state["feeds"])
    }


def replace_datatable(
    serving: Store,
    staging: Staging,
    areas: PolygonIndex,
    since: DateTimeLike = SERVING_SINCE,
) -> None:
    """Replace the stored serving table, and log how many rows of each feed were extracted."""
    last_writes = _get_last_write_numbers(staging)
    layout = build_time_layout(serving.spark, "date_r")
    serving_df, daily_counts = _build_with_daily_counts(
        _read_feeds(staging), areas, since
    )
    progress = [FeedProgress().plus(counts) for counts in daily_counts]
    state = {"since": to_iso_string(since), "writes": last_writes, "feeds": progress}
    with serving.transaction({_PROGRESS_TABLE: state}) as txn:
        txn.replace(DATATABLE, layout.mark(serving_df), layout)
    for feed, (staged_rows, extracted_rows, *_) in zip(_FEEDS, progress):
        log.info("Extracted %d of %d staged %s", extracted_rows, staged_rows, feed.name)


def refresh_datatable(
    serving: Store,
    staging: Staging,
    areas: PolygonIndex,
    since: DateTimeLike = SERVING_SINCE,
) -> list[dt.date] | None:
    """Rebuild and return the days affected by rows staged since the last build or refresh.

    The resulting table matches a full build. If `staging` is a store, only new loads and affected
    partitions are read. If no stored table has this cutoff, run a full build and return None.
    Staging is assumed to be append-only: after merging corrections, use `replace_datatable`.
    """
    state = serving.note(_PROGRESS_TABLE)
    last_writes = _get_last_write_numbers(staging)
    if not state or state["since"] != to_iso_string(since):
        replace_datatable(serving, staging, areas, since)
        return None

    prev_progress = list(read_progress(serving).values())
    new_dfs = []
    for feed, prev, df in zip(
        _FEEDS, prev_progress, _read_feeds(staging, after=state["writes"])
    ):
        is_new = (col("load_date") > prev.last_load_date) | (
            col(feed.seq) > prev.last_seq
        )
        new_dfs.append(df.filter(is_new) if prev.staged_rows else df)
    daily_counts = _collect_daily_counts(new_dfs, since)
    affected_days = sorted(
        {day.date_r for counts in daily_counts for day in counts if day.extracted}
    )
    progress = [prev.plus(counts) for prev, counts in zip(prev_progress, daily_counts)]
    state = state | {"writes": last_writes, "feeds": progress}
    with serving.transaction({_PROGRESS_TABLE: state}) as txn:
        _rebuild_days(txn, staging, areas, since, affected_days)
    return affected_days


def rebuild_period(
    serving: Store,
    staging: Staging,
    areas: PolygonIndex,
    start: DateTimeLike,
    end: DateTimeLike,
) -> None:
    """Rebuild the days from `start` up to, but not including, `end`, for instance with new areas.

    The table keeps its cutoff. Partitions outside the period are neither read nor written.
    """
    require_datatable(serving)
    start_ordinal = as_datetime(start).toordinal()
    end_ordinal = as_datetime(end).toordinal()
    days = list(map(dt.date.fromordinal, range(start_ordinal, end_ordinal)))
    with serving.transaction() as txn:
        _rebuild_days(txn, staging, areas, serving.note(_PROGRESS_TABLE)["since"], days)


def _rebuild_days(
    txn: Transaction,
    staging: Staging,
    areas: PolygonIndex,
    since: DateTimeLike,
    days: list[dt.date],
) -> None:
    if not days:
        return
    txn.rely_on(DATATABLE)
    serving = txn.store
    layout = txn.store.layout(DATATABLE)
    days_by_partition = {
        partition: list(group) for partition, group in groupby(days, layout.part_on)
    }

    def build_date_filter(time_col: str) -> Column:
        # Only the range predicates can be pushed down to the Parquet scan.
        date_ranges = [
            (group[0], group[-1] + dt.timedelta(days=1))
            for group in days_by_partition.values()
        ]
        predicates = [
            (col(time_col) >= timestamp_ntz_literal(start))
            & (col(time_col) < timestamp_ntz_literal(end))
            for start, end in date_ranges
        ]
        while len(predicates) > 1:
            predicates = [
                reduce(operator.or_, predicates[i : i + 2])
                for i in range(0, len(predicates), 2)
            ]
        return predicates[0] & is_on_dates(time_col, days)

    feeds = zip(_FEEDS, _read_days(staging, days))
    rebuilt_df, _ = _build_with_daily_counts(
        [df.filter(build_date_filter(feed.time)) for feed, df in feeds], areas, since
    )
    unchanged_df = serving.read(
        DATATABLE, build_partition_filter(days_by_partition)
    ).filter(~is_on_dates("date_r", days))
    combined_df = rebuilt_df.unionByName(unchanged_df, allowMissingColumns=True)
    txn.replace_parts(DATATABLE, layout.mark(combined_df), days_by_partition, layout)
    log.info("Rebuilt %d days from %s to %s", len(days), days[0], days[-1])


def _read_feeds(staging: Staging, after: Sequence[int] = (0, 0)) -> Sequence[DataFrame]:
    """Read both feeds. From a store, read only writes later than each feed's number in `after`."""
    if not isinstance(staging, Store):
        return staging
    return [
        staging.read(feed.name, col(WRITE_COLUMN) > last_write)
        for feed, last_write in zip(_FEEDS, after)
    ]


def _read_days(staging: Staging, days: list[dt.date]) -> Sequence[DataFrame]:
    """Read both feeds. From a store, prune partitions that contain none of `days`."""
    if not isinstance(staging, Store):
        return staging
    feed_dfs = []
    for feed in _FEEDS:
        layout = staging.layout(feed.name)
        partition_filter = (
            build_partition_filter(set(map(layout.part_on, days)))
            if layout.is_by(feed.time)
            else None
        )
        feed_dfs.append(staging.read(feed.name, partition_filter))
    return feed_dfs


def _get_last_write_numbers(staging: Staging) -> list[int]:
    is_store = isinstance(staging, Store)
    return [staging.entry(feed.name).last_write if is_store else 0 for feed in _FEEDS]
