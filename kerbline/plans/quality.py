"""Data quality checks on staged feeds: completeness, late arrivals, cleaning and pairing losses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr, lit, to_json, upper, when

from kerbline.functions.coordinates import has_coordinates
from kerbline.functions.numbers import try_number, try_truncated
from kerbline.functions.text import quoted, strip_label, text_literal
from kerbline.functions.times import (
    DateTimeLike,
    day_of,
    month_of,
    timestamp_ntz_literal,
)
from kerbline.operators.columns import with_columns_no_pushdown
from kerbline.operators.containment import PolygonIndex
from kerbline.operators.proximity import POSITION_COLUMNS, find_nearest_border
from kerbline.operators.summaries import get_earliest_and_latest
from kerbline.plans.cleaning import with_place
from kerbline.plans.datatable import count_crashes_per_day, mark_paired
from kerbline.schemas import (
    CRASHES,
    LATE_AFTER_DAYS,
    RECENT_SINCE,
    SERVING_SINCE,
    VIOLATIONS,
    Feed,
)
from kerbline.session import materialize

BORDER_TOLERANCE_DEG = 1e-12

_COUNT_FIELDS = {
    CRASHES: ["injuries_total", "crash_hour", "crash_day_of_week", "crash_month"],
    VIOLATIONS: ["violations"],
}
_REPORTED_CATEGORIES = ("road_defect", "traffic_control_device", "weather_condition")
_COERCION_CLASSES = ["missing_rows", "junk_rows", "truncated_rows", "intact_rows"]


def union_feeds(
    crashes: DataFrame, violations: DataFrame, *shared_columns: str
) -> DataFrame:
    """Union both feeds as `feed`, `arrival_seq`, `event_time`, `record_id` and `shared_columns`."""

    def normalize_feed(feed: Feed, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"'{feed.name}' AS feed",
            f"{feed.seq} AS arrival_seq",
            f"{feed.time} AS event_time",
            f"{feed.record_id} AS record_id",
            *shared_columns,
        )

    return normalize_feed(CRASHES, crashes).union(
        normalize_feed(VIOLATIONS, violations)
    )


def get_feed_time_bounds(
    crashes: DataFrame, violations: DataFrame, since: DateTimeLike = RECENT_SINCE
) -> DataFrame:
    """Return each feed's earliest and latest full record on or after `since`, as JSON."""

    def get_boundary_records(feed: Feed, staged: DataFrame) -> DataFrame:
        record = expr(f"struct({', '.join(map(quoted, staged.columns))})")
        return get_earliest_and_latest(staged, feed.time, since, feed.seq).withColumn(
            "whole_record", to_json(record, {"ignoreNullFields": "false"})
        )

    bounds = union_feeds(
        get_boundary_records(CRASHES, crashes),
        get_boundary_records(VIOLATIONS, violations),
        "extreme",
        "whole_record",
    )
    return bounds.select(
        "feed", "extreme", "arrival_seq", "event_time", "record_id", "whole_record"
    )


def reconcile_counts(
    crashes: DataFrame, violations: DataFrame, since: DateTimeLike = SERVING_SINCE
) -> DataFrame:
    """Reconcile each feed's row counts across staging, the date cutoff and the serving table."""
    is_extracted = (col("event_time") >= timestamp_ntz_literal(since)).alias(
        "extracted"
    )
    daily_counts = (
        union_feeds(crashes, violations)
        .groupBy(day_of("event_time"), is_extracted)
        .agg(
            *(
                expr(f"count_if(feed = '{f.name}') AS {f.name}")
                for f in (CRASHES, VIOLATIONS)
            )
        )
    )

    def build_counts_sql(feed_name: str, served_expr: str) -> str:
        return f"""struct(
            '{feed_name}' AS feed,
            coalesce(sum({feed_name}), 0) AS staged_rows,
            coalesce(sum({feed_name}) FILTER (WHERE extracted IS NULL), 0) AS undated_rows,
            coalesce(sum({feed_name}) FILTER (WHERE NOT extracted), 0) AS early_rows,
            coalesce(sum({feed_name}) FILTER (WHERE extracted), 0) AS extracted_rows,
            coalesce(sum({served_expr}) FILTER (WHERE extracted), 0) AS served_rows)"""

    count_structs = build_counts_sql("crashes", "crashes"), build_counts_sql(
        "violations", "least(crashes, violations)"
    )
    return daily_counts.selectExpr(
        f"array({', '.join(count_structs)}) AS feeds"
    ).selectExpr("inline(feeds)")


def pairing_loss_by_day(
    crashes: DataFrame, violations: DataFrame, since: DateTimeLike = SERVING_SINCE
) -> DataFrame:
    """Count the violation rows and violations that pairing retains and drops each day."""
    daily_violations = (
        mark_paired(crashes, violations, since)
        .groupBy("date_r")
        .agg(
            expr("count(*) AS violation_rows"),
            expr("count_if(paired) AS paired_rows"),
            expr("count_if(NOT paired) AS lost_rows"),
            expr("sum(violations) FILTER (WHERE paired) AS paired_violations"),
            expr("sum(violations) FILTER (WHERE NOT paired) AS lost_violations"),
        )
    )
    return (
        count_crashes_per_day(crashes, since)
        .join(daily_violations, "date_r", "full")
        .fillna(0)
    )


def unplaced_row_reasons(
    crashes: DataFrame, violations: DataFrame, areas: PolygonIndex
) -> DataFrame:
    """Count each feed's rows that match a place, and its unmatched rows by reason."""
    located = with_place(
        union_feeds(crashes, violations, *POSITION_COLUMNS),
        areas,
        "feed",
        "arrival_seq",
    )
    initial_reason = (
        when(~has_coordinates(), "no_coordinates")
        .when(col("place").isNotNull(), "placed")
        .when(col("poly_seq").isNotNull(), "unnamed_area")
    )
    unclassified_position = [
        expr(f"if(reason IS NULL, {c}, 0) AS {c}") for c in POSITION_COLUMNS
    ]
    reason_counts = materialize(
        located.withColumn("reason", initial_reason)
        .groupBy("feed", "reason", *unclassified_position)
        .agg(expr("count(*) AS row_count"), expr("min(arrival_seq) AS first_seq"))
    )
    unclassified = reason_counts.filter("reason IS NULL")
    borders = find_nearest_border(
        unclassified, areas.layer, BORDER_TOLERANCE_DEG, tie=0
    )
    final_reason = """coalesce(reason, CASE WHEN distance IS NOT NULL THEN 'on_border'
                                      WHEN swapped_seq IS NOT NULL THEN 'swapped'
                                      ELSE 'outside' END) AS reason"""
    return (
        areas.locate(
            reason_counts, longitude="latitude", latitude="longitude", seq="swapped_seq"
        )
        .join(borders, POSITION_COLUMNS, "left")
        .groupBy("feed", expr(final_reason))
        .agg(expr("sum(row_count) AS row_count"), expr("min(first_seq) AS first_seq"))
    )


def number_coercion_audit(crashes: DataFrame, violations: DataFrame) -> DataFrame:
    """Count values that lenient coercion zeroes, truncates or keeps, per numeric string column."""

    def classify_coercion(name: str) -> Column:
        number = try_number(name)
        is_count = name not in POSITION_COLUMNS
        return (
            when(expr(f"coalesce(trim({name}), '') = ''"), "missing_rows")
            .when((try_truncated(name) if is_count else number).isNull(), "junk_rows")
            .when(lit(is_count) & (number % 1 != 0), "truncated_rows")
            .otherwise("intact_rows")
        )

    def build_counts_sql(feed: Feed, name: str) -> str:
        counts = ", ".join(
            f"count_if({name} = '{outcome}') AS {outcome}"
            for outcome in _COERCION_CLASSES
        )
        return f"struct('{feed.name}' AS feed, '{name}' AS column_name, {counts})"

    def audit_feed(feed: Feed, staged: DataFrame) -> DataFrame:
        columns = [*_COUNT_FIELDS[feed], "latitude", "longitude"]
        count_structs = ", ".join(build_counts_sql(feed, name) for name in columns)
        classified = with_columns_no_pushdown(
            staged.select(columns), {name: classify_coercion(name) for name in columns}
        )
        return classified.selectExpr(f"array({count_structs}) AS tallies").selectExpr(
            "inline(tallies)"
        )

    return audit_feed(CRASHES, crashes).union(audit_feed(VIOLATIONS, violations))


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: null, empty and distinct counts, maximum length and mode.

    All columns are profiled in a single scan, and counts are pre-aggregated before the shuffle.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    column_indexes = df.sparkSession.range(len(string_columns), numPartitions=1)
    frequencies = (
        df.selectExpr(
            f"posexplode(array({', '.join(map(quoted, string_columns))})) AS (slot, value)"
        )
        .groupBy("slot", "value")
        .count()
        .union(column_indexes.selectExpr("int(id)", "NULL", "0"))
    )
    return (
        frequencies.groupBy("slot")
        .agg(
            expr("sum(if(value IS NULL, count, 0)) AS null_rows"),
            expr("sum(if(value = '', count, 0)) AS empty_rows"),
            expr("count_if(value != '') AS distinct_values"),
            expr("bigint(max(length(coalesce(value, '')))) AS max_length"),
            expr(
                "min(struct(-count AS rank, value)) FILTER (WHERE value != '') AS top"
            ),
        )
        .selectExpr(
            f"array({', '.join(map(text_literal, string_columns))})[slot] AS column_name",
            "* EXCEPT (slot, top)",
            "top.value AS top_value",
            "coalesce(-top.rank, 0) AS top_rows",
        )
    )


def category_spellings(
    crashes: DataFrame, columns: Sequence[str] = _REPORTED_CATEGORIES
) -> DataFrame:
    """Count each category's exact matches and its case or whitespace variants.

    Reports use exact string matching, so they miss the `variant_rows`.
    """
    spelling_counts = (
        crashes.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .count()
    )
    return (
        spelling_counts.withColumn("category", upper(strip_label("spelling")))
        .filter("category != ''")
        .groupBy("column_name", "category")
        .agg(
            expr("count(*) AS spellings"),
            expr("sum(if(spelling = category, count, 0)) AS exact_rows"),
            expr("sum(if(spelling = category, 0, count)) AS variant_rows"),
        )
    )


def late_arrival_profile(crashes: DataFrame, violations: DataFrame) -> DataFrame:
    """Profile the delay in days between event and staging, per feed and event month.

    Exact quantiles are computed from a histogram of delays, which avoids sorting each month's rows.
    """
    delay_counts = (
        union_feeds(crashes, violations, "load_date")
        .filter("event_time IS NOT NULL")
        .groupBy(
            "feed",
            month_of("event_time").alias("event_month"),
            datediff("load_date", day_of("event_time")).cast("long").alias("delay"),
        )
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY feed, event_month ORDER BY delay) AS so_far",
            "sum(count) OVER (PARTITION BY feed, event_month) AS total",
        )
    )
    return delay_counts.groupBy("feed", "event_month").agg(
        expr("sum(count) AS row_count"),
        expr(f"sum(if(delay > {LATE_AFTER_DAYS}, count, 0)) AS late_rows"),
        expr("min(delay) FILTER (WHERE 100 * so_far >= 50 * total) AS median_delay"),
        expr("min(delay) FILTER (WHERE 100 * so_far >= 99 * total) AS p99_delay"),
        expr("max(delay) AS max_delay"),
    )
