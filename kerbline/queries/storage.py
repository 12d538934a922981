"""Jobs that run keyed loads, merges and date-clustered writes, then read back the result."""

from __future__ import annotations

import uuid
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbline.functions.times import month_of
from kerbline.plans import serving, versions
from kerbline.plans.quality import union_feeds
from kerbline.queries.data import DataFolder, create_temp_store
from kerbline.schemas import CRASHES, VIOLATIONS, Feed
from kerbline.session import run_concurrently, create_scratch_dir
from kerbline.sinks.clustered import append_date_clustered, read_date_range
from kerbline.sinks.compaction import compact_table, get_partition_sizes
from kerbline.sinks.layout import TimeLayout, build_time_layout
from kerbline.sinks.store import Store

EARLIER_LOADS_FILTER = "load_date < DATE '2024-01-01'"
LATER_LOADS_FILTER = "load_date >= DATE '2024-01-01'"
OVERLAPPING_LOADS_FILTER = "load_date >= DATE '2023-12-01'"
DATE_RANGE = ("2024-01-10", "2024-02-10")
LOAD_START_DATES = ("2023-07-01", "2024-01-01", "2024-07-01")

NEW_YEAR_PLACES_SQL = """
    WITH violation_days AS (
        SELECT date(violation_date) AS date_r, count(*) AS violation_rows
        FROM violations
        WHERE violation_date >= '2023-12-20' AND violation_date < '2024-01-20 12:00'
        GROUP BY 1
    ), streets AS (
        SELECT crash_seq, street_name
        FROM crashes
        WHERE crash_date >= '2023-12-20' AND crash_date < '2024-01-20 12:00' AND street_name != ''
    )
    SELECT date_r, crash_place, count(*) AS crashes, count(DISTINCT street_name) AS streets,
           coalesce(max(violation_rows), 0) AS day_violation_rows
    FROM datatable LEFT JOIN streets USING (crash_seq) LEFT JOIN violation_days USING (date_r)
    WHERE crash_date >= '2023-12-20' AND crash_date < '2024-01-20 12:00'
    GROUP BY date_r, crash_place
"""

WEEKEND_NIGHTS_SQL = """
    SELECT trunc(date_r, 'month') AS month, crash_place, count(*) AS crashes,
           count_if(hour(crash_date) NOT BETWEEN 6 AND 21) AS night_crashes,
           count_if(injuries_total > 0) AS injury_crashes
    FROM IDENTIFIER(:served)
    WHERE weekday(date_r) >= 5
    GROUP BY ALL
"""


def sink_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two overlapping batches, keeping the first inserted version of each crash report."""
    crashes = DataFolder(spark, data_dir).crashes
    store = create_temp_store(spark)
    for batch_no, load_filter in enumerate(
        (EARLIER_LOADS_FILTER, OVERLAPPING_LOADS_FILTER), start=1
    ):
        batch = crashes.filter(load_filter).selectExpr("*", f"{batch_no}L AS batch_no")
        versions.insert_new_reports(store, batch)
    return store.read(versions.FIRST_REPORTS_TABLE).select(
        "crash_record_id",
        "crash_seq",
        "crash_date",
        "report_type",
        "injuries_total",
        "batch_no",
    )


def sink_date_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write date-clustered copies of both feeds and read back a one-month range."""
    data = DataFolder(spark, data_dir)
    store = create_temp_store(spark)

    def copy_and_read(feed: Feed, staged_df: DataFrame) -> DataFrame:
        append_date_clustered(store, feed.name, staged_df, feed.time, [feed.seq])
        return read_date_range(store, feed.name, feed.time, *DATE_RANGE)

    crashes, violations = run_concurrently(
        spark,
        lambda: copy_and_read(CRASHES, data.crashes),
        lambda: copy_and_read(VIOLATIONS, data.violations),
    )
    return union_feeds(crashes, violations)


def sql_over_date_indexed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes, streets and violation rows by day and place, scanning only two months."""
    data = DataFolder(spark, data_dir)
    staging = create_temp_store(spark)

    def stage_feed(feed: Feed, rows: DataFrame) -> None:
        append_date_clustered(staging, feed.name, rows, feed.time, [feed.seq])

    serving_store, *_ = run_concurrently(
        spark,
        data.serving_store,
        partial(stage_feed, CRASHES, data.crashes),
        partial(stage_feed, VIOLATIONS, data.violations),
    )
    return serving.scan_sql(
        spark, serving_store.folder, NEW_YEAR_PLACES_SQL, staging.folder
    )


def weekend_crashes_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekend crashes by month and place in plain SQL, pruning weekday partitions."""
    serving_store = DataFolder(spark, data_dir).serving_store()
    prefix = f"kerbline_{uuid.uuid4().hex}_"
    (table,) = serving.publish_to_catalog(
        serving_store, create_scratch_dir(spark, "catalog"), prefix=prefix
    )
    return spark.sql(WEEKEND_NIGHTS_SQL, {"served": prefix + table})


def compact_staged_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row and file statistics after four loads and two compactions."""
    data = DataFolder(spark, data_dir)
    staging = create_temp_store(spark)
    crashes, violations = run_concurrently(
        spark,
        partial(_load_and_compact, staging, CRASHES, data.crashes),
        partial(_load_and_compact, staging, VIOLATIONS, data.violations),
    )
    return crashes.union(violations)


def _load_and_compact(staging: Store, feed: Feed, rows: DataFrame) -> DataFrame:
    layout = TimeLayout(feed.time, is_daily=False)
    start_filters = [
        "true",
        *(f"load_date >= DATE '{start}'" for start in LOAD_START_DATES),
        "false",
    ]
    *earlier_batches, last_batch = (
        rows.filter(f"{lower} AND NOT {upper}")
        for lower, upper in pairwise(start_filters)
    )
    for batch in earlier_batches:
        staging.append(feed.name, layout.gather_evenly(batch, feed.seq), layout)
    compact_table(staging, feed.name)
    staging.append(feed.name, layout.gather_evenly(last_batch, feed.seq), layout)
    month_expr = f"{layout.span()[0]} AS event_month"
    sizes_before = get_partition_sizes(staging, feed.name).selectExpr(
        month_expr, "files AS files_before"
    )
    compact_table(staging, feed.name)
    sizes_after = get_partition_sizes(staging, feed.name).selectExpr(
        month_expr, "files AS files_after", "bytes AS stored_bytes"
    )
    stats = (
        staging.read(feed.name)
        .groupBy(month_of(feed.time).alias("event_month"))
        .agg(
            expr("count(*) AS stored_rows"),
            expr(f"count(DISTINCT {feed.record_id}) AS record_ids"),
            expr(f"min({feed.seq}) AS first_seq"),
            expr(f"max({feed.seq}) AS last_seq"),
        )
        .unionByName(sizes_before, allowMissingColumns=True)
        .unionByName(sizes_after, allowMissingColumns=True)
    )
    monthly_stats = stats.groupBy("event_month").max().toDF(*stats.columns)
    return monthly_stats.selectExpr(f"'{feed.name}' AS feed", "*")


def upsert_amended_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the earlier and then the later loads; return each crash report's current version."""
    crashes = DataFolder(spark, data_dir).crashes
    store = create_temp_store(spark)
    for load_filter in (EARLIER_LOADS_FILTER, LATER_LOADS_FILTER):
        versions.upsert_current_reports(store, crashes.filter(load_filter))
    return store.read(versions.CURRENT_REPORTS_TABLE).selectExpr(
        "crash_record_id",
        "crash_seq",
        "crash_date",
        "report_type",
        "injuries_total",
        "prim_contributory_cause",
        "latitude",
        "longitude",
        "first_seq",
        "versions",
    )


def upsert_corrected_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the downloaded records and their corrections into a copy of the staged violations."""
    data = DataFolder(spark, data_dir)
    staging = create_temp_store(spark)
    layout = build_time_layout(spark, VIOLATIONS.time)
    staging.append(
        VIOLATIONS.name, versions.get_latest_violations(data.violations), layout
    )
    versions.merge_corrected_violations(staging, data.table("violation_json_files"))
    return staging.read(VIOLATIONS.name).selectExpr(
        "row_id",
        "camera_id",
        "violation_date",
        "violations",
        "updated_at",
        "coalesce(last_change, 'kept') AS outcome",
    )


def crash_amendment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes between successive versions of each crash report."""
    return versions.build_amendment_log(DataFolder(spark, data_dir).crashes)


def link_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each staged crash to its incident, linking reloaded and duplicate reports."""
    return versions.link_duplicate_reports(DataFolder(spark, data_dir).crashes)
