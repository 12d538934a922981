"""Speed camera analyses: location history, reporting patterns and nearby crashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, struct

from kerbline.functions.numbers import coerce_int, sorted_array_median
from kerbline.functions.text import is_filled
from kerbline.functions.times import day_of
from kerbline.operators.ordering import (
    first_per_key,
    with_previous_value,
    with_preceding_sum,
)
from kerbline.operators.proximity import (
    POSITION_COLUMNS,
    SITE_COLUMNS,
    find_nearest_site,
    join_sites_within_radius,
)
from kerbline.operators.skew import salted_join
from kerbline.plans.cleaning import filter_valid_positions
from kerbline.session import materialize, materialize_with_metrics

NEAREST_CAMERA_RADIUS_M = 1000
NEAREST_TIE_TOLERANCE_M = 1e-6
CAMERA_COVERAGE_RADIUS_M = 200

_VIOLATION_ORDER = ["violation_date", "entry_seq"]


def camera_days(violations: DataFrame) -> DataFrame:
    """Sum `violations` by `camera_id` and day (`date_r`).

    The result has at most one row per camera and calendar day, so per-camera windows are bounded.
    """
    return (
        violations.filter(is_filled("camera_id"))
        .groupBy("camera_id", day_of("violation_date").alias("date_r"))
        .agg(F.sum(coerce_int("violations")).alias("violations"))
    )


def select_camera_positions(violations: DataFrame, *columns: str) -> DataFrame:
    """Select rows with a camera id and valid position, renaming coordinates to `SITE_COLUMNS`."""
    positions = filter_valid_positions(
        violations.filter(is_filled("camera_id")), "camera_id", *columns
    )
    return positions.withColumnsRenamed(dict(zip(POSITION_COLUMNS, SITE_COLUMNS)))


def camera_site_history(violations: DataFrame) -> DataFrame:
    """Build each camera's location history as validity intervals.

    Returns one row per run of consecutive records, in date order, at the same position.
    """
    positions = select_camera_positions(violations, *_VIOLATION_ORDER, "address")
    current_site = struct(*SITE_COLUMNS)
    site_changed = (~current_site.eqNullSafe(col("before"))).cast("long")
    flagged = with_previous_value(
        positions, ["camera_id"], _VIOLATION_ORDER, current_site, "before"
    )
    flagged = materialize(flagged.withColumn("moved", site_changed).drop("before"))
    numbered = with_preceding_sum(
        flagged, ["camera_id"], _VIOLATION_ORDER, "moved", "moves"
    )

    # A row that starts an interval also ends the previous one, so assign it to both.
    intervals_sql = "posexplode(sequence(moves + moved, moves)) AS (closes, stay_no)"
    first_row_filter = "FILTER (WHERE moved = 1 AND closes = 0)"
    return (
        numbered.selectExpr("*", intervals_sql)
        .filter("stay_no > 0")
        .groupBy("camera_id", "stay_no")
        .agg(
            F.expr(f"max(site_latitude) {first_row_filter} AS latitude"),
            F.expr(f"max(site_longitude) {first_row_filter} AS longitude"),
            F.expr(f"max(address) {first_row_filter} AS address"),
            F.expr(f"max(date(violation_date)) {first_row_filter} AS valid_from"),
            F.expr("max(date(violation_date)) FILTER (WHERE closes = 1) AS valid_to"),
            F.expr("count_if(closes = 0) AS row_count"),
        )
    )


def camera_reporting_gaps(violations: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least `min_days` days between a camera's consecutive reports."""
    previous_date_sql = "lag(date_r) OVER (PARTITION BY camera_id ORDER BY date_r)"
    return (
        camera_days(violations)
        .selectExpr(
            "camera_id",
            f"{previous_date_sql} + 1 AS gap_start",
            "date_r - 1 AS gap_end",
        )
        .selectExpr("*", "datediff(gap_end, gap_start) + 1L AS gap_days")
        .filter(col("gap_days") >= min_days)
    )


def camera_violation_spikes(
    violations: DataFrame,
    window_days: int = 28,
    min_history: int = 14,
    factor: float = 3,
) -> DataFrame:
    """Find the days when a camera's violations exceed `factor` times its trailing median."""
    history_sql = f"""sort_array(collect_list(violations) OVER (
        PARTITION BY camera_id ORDER BY unix_date(date_r)
        RANGE BETWEEN {window_days} PRECEDING AND 1 PRECEDING))"""
    return (
        camera_days(violations)
        .selectExpr("*", f"{history_sql} AS history")
        .selectExpr("*", "bigint(size(history)) AS history_days")
        .withColumn("baseline", sorted_array_median("history"))
        .filter(f"history_days >= {min_history} AND violations > {factor} * baseline")
        .drop("history")
    )


def violations_by_camera_age(
    violations: DataFrame, period_days: int = 28, lead_days: int = 7
) -> DataFrame:
    """Compare violations per period since each camera's first report with its first-period mean.

    Cameras that first report within `lead_days` of the start of the data are excluded because their
    age is unknown. Days without a report count towards neither the actual nor the baseline total.
    """
    start_sql = "min(date_r) OVER (PARTITION BY camera_id)"
    periods, metrics = materialize_with_metrics(
        camera_days(violations)
        .selectExpr("*", f"{start_sql} AS start")
        .selectExpr("*", f"datediff(date_r, start) div {period_days} AS period_no")
        .groupBy("camera_id", "start", "period_no")
        .agg(F.expr("count(*) AS days"), F.expr("sum(violations) AS violations")),
        first_day="min(start)",
    )
    baseline_sql = (
        "max(if(period_no = 0, violations / days, NULL)) OVER (PARTITION BY camera_id)"
    )
    return (
        periods.filter(datediff("start", lit(metrics["first_day"])) >= lead_days)
        .selectExpr(
            "*", f"if(period_no = 0, violations, days * {baseline_sql}) AS expected"
        )
        .groupBy("period_no")
        .agg(
            F.expr("count(*) AS cameras"),
            F.expr("sum(days) AS camera_days"),
            F.expr("sum(violations) AS violations"),
            F.expr("sum(expected) AS baseline_violations"),
        )
        .selectExpr(
            "*", "try_divide(violations, greatest(baseline_violations, 0)) AS ratio"
        )
    )


def nearest_camera_to_crash(
    crashes: DataFrame, violations: DataFrame, radius_m: float = NEAREST_CAMERA_RADIUS_M
) -> DataFrame:
    """Left-join each crash to the nearest camera position, past or present, within `radius_m`."""
    points = filter_valid_positions(crashes, "crash_seq")
    sites = select_camera_positions(violations)
    nearest = find_nearest_site(
        points, sites, "crash_seq", "camera_id", radius_m, NEAREST_TIE_TOLERANCE_M
    )
    joined = crashes.select("crash_seq").join(nearest, "crash_seq", "left")
    return joined.selectExpr("crash_seq", "camera_id", "distance AS distance_m")


def crashes_before_and_after_camera(
    crashes: DataFrame,
    violations: DataFrame,
    window_days: int = 90,
    radius_m: float = CAMERA_COVERAGE_RADIUS_M,
) -> DataFrame:
    """Count crashes and injuries near each camera's first site, before and after its first report.

    Crashes are pre-aggregated by position and day, and totals are computed once for cameras that
    share a position and start day. The join key includes a time bucket, so each site is only
    compared with crashes from the weeks around its start day.
    """
    first_reports = first_per_key(
        select_camera_positions(violations, *_VIOLATION_ORDER),
        ["camera_id"],
        *_VIOLATION_ORDER,
    )
    cameras = materialize(
        first_reports.withColumn("start_day", day_of("violation_date"))
    )
    site_keys = [*SITE_COLUMNS, "start_day"]
    daily_crashes = (
        filter_valid_positions(
            crashes.filter("crash_date IS NOT NULL"), "crash_date", "injuries_total"
        )
        .groupBy(*POSITION_COLUMNS, day_of("crash_date").alias("date_r"))
        .agg(
            F.expr("count(*) AS crashes"),
            F.sum(coerce_int("injuries_total")).alias("injuries"),
        )
    )
    periods = {
        "before": f"BETWEEN {-window_days} AND -1",
        "after": f"BETWEEN 0 AND {window_days - 1}",
    }
    sum_exprs = {
        f"{measure}_{period}": f"sum({measure}) FILTER (WHERE datediff(date_r, start_day) {day_range})"
        for measure in ("crashes", "injuries")
        for period, day_range in periods.items()
    }

    def time_bucket_sql(day: str) -> str:
        return f"floor(unix_date({day}) / {max(window_days // 2, 1)})"

    first_bucket = time_bucket_sql(f"start_day - {window_days}")
    last_bucket = time_bucket_sql(f"start_day + {window_days - 1}")
    sites = cameras.select(site_keys).distinct()
    sites = sites.selectExpr(
        "*", f"explode(sequence({first_bucket}, {last_bucket})) AS stretch"
    )
    daily_crashes = daily_crashes.selectExpr(
        "*", f"{time_bucket_sql('date_r')} AS stretch"
    )
    totals = (
        join_sites_within_radius(daily_crashes, sites, radius_m, ["stretch"])
        .groupBy(site_keys)
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in sum_exprs.items()))
    )
    return salted_join(cameras, totals, site_keys, "left").selectExpr(
        "camera_id",
        "start_day",
        *(f"coalesce({name}, 0) AS {name}" for name in sum_exprs),
    )
