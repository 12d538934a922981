"""Community-area analyses over all staged rows, not just those in the serving table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number, upper, xxhash64

from kerbline.functions.coordinates import KM_PER_DEGREE, has_valid_coordinates
from kerbline.functions.numbers import coerce_int
from kerbline.functions.text import is_filled, strip_label
from kerbline.functions.times import DateTimeLike, day_of, month_of
from kerbline.operators.columns import filter_since
from kerbline.operators.containment import PolygonIndex
from kerbline.operators.polygons import compute_polygon_area
from kerbline.operators.proximity import (
    POSITION_COLUMNS,
    SITE_COLUMNS,
    find_nearest_border,
    filter_points_by_proximity,
)
from kerbline.operators.skew import salted_join
from kerbline.operators.summaries import rank_by, top_ranked_per_group
from kerbline.plans.cameras import CAMERA_COVERAGE_RADIUS_M, select_camera_positions
from kerbline.plans.cleaning import with_place
from kerbline.plans.datatable import with_violation_place, mark_paired
from kerbline.plans.versions import link_duplicate_reports
from kerbline.schemas import SERVING_SINCE
from kerbline.session import materialize, materialize_with_metrics, run_concurrently

SNAP_RADIUS_DEG = 0.01
SNAP_TIE_TOLERANCE_DEG = 1e-10

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_REGISTERS = 14
_QUANTILE_ACCURACY = 2_000


def filter_within_areas(
    staged: DataFrame, areas: PolygonIndex, *columns: str
) -> DataFrame:
    """Apply `with_place` and keep only the rows inside a named area."""
    return with_place(staged, areas, *columns).filter("place IS NOT NULL")


def relabel_after_boundary_change(
    crashes: DataFrame, current_areas: PolygonIndex, revised_areas: PolygonIndex
) -> DataFrame:
    """Count crashes by their current place and their place in a revised boundary layer."""
    return (
        revised_areas.locate(
            with_place(crashes, current_areas, "crash_seq"), name="new_place"
        )
        .groupBy(col("place").alias("old_place"), "new_place")
        .agg(expr("count(*) AS crashes"))
        .selectExpr("*", "old_place IS DISTINCT FROM new_place AS changed")
    )


def area_crash_density(crashes: DataFrame, areas: PolygonIndex) -> DataFrame:
    """Compute the crash count, area and crashes per square kilometre for every polygon."""
    crash_counts = with_place(crashes, areas, "crash_seq").groupBy("poly_seq").count()
    return (
        areas.layer.selectExpr("*", "transform(flatten(rings), v -> get(v, 1)) AS ys")
        .selectExpr("poly_seq", "name", "(array_min(ys) + array_max(ys)) / 2 AS mid_y")
        .join(crash_counts, "poly_seq", "left")
        .join(compute_polygon_area(areas.layer), "poly_seq", "left")
        .selectExpr(
            "poly_seq",
            "name AS community",
            "coalesce(count, 0) AS crashes",
            f"coalesce(area * pow({KM_PER_DEGREE}D, 2) * cos(radians(mid_y)), 0) AS area_km2",
        )
        .selectExpr("*", "try_divide(crashes, area_km2) AS crashes_per_km2")
    )


def snap_unplaced_crashes(
    crashes: DataFrame, areas: PolygonIndex, radius: float = SNAP_RADIUS_DEG
) -> DataFrame:
    """Snap unmatched crashes with valid coordinates to the nearest area within `radius` degrees."""
    unmatched, metrics = materialize_with_metrics(
        with_place(crashes, areas, "crash_seq")
        .filter(col("poly_seq").isNull() & has_valid_coordinates())
        .select("crash_seq", *POSITION_COLUMNS),
        crashes="count(*)",
    )
    positions = unmatched.select(POSITION_COLUMNS).distinct()
    nearest = find_nearest_border(
        positions, areas.layer, radius, SNAP_TIE_TOLERANCE_DEG
    )
    return salted_join(
        unmatched, nearest, POSITION_COLUMNS, "left", metrics["crashes"]
    ).selectExpr(
        "crash_seq",
        "poly_seq",
        "name AS community",
        f"if(distance < {SNAP_TIE_TOLERANCE_DEG}, 0, distance) AS distance_deg",
    )


def worst_street_blocks(
    crashes: DataFrame, areas: PolygonIndex, k: int = 5
) -> DataFrame:
    """Return each place's top `k` street blocks (ranges of 100 street numbers) by crash count."""
    block_columns = {
        "street": upper(strip_label("street_name")),
        "street_direction": expr("coalesce(street_direction, '')"),
        "block_no": expr("try_cast(street_no AS bigint) div 100 * 100"),
    }
    with_street_no = crashes.filter(r"street_no RLIKE r'\A[0-9]{1,9}\z'")
    block_counts = (
        filter_within_areas(
            with_street_no.withColumns(block_columns).filter("street != ''"),
            areas,
            "crash_seq",
            *block_columns,
        )
        .groupBy("place", *block_columns)
        .agg(expr("count(*) AS crashes"))
    )
    top_blocks = _top_k_per_place(block_counts, k, desc("crashes"), *block_columns)
    return top_blocks.select("place", "row_no", *block_columns, "crashes")


def _top_k_per_place(df: DataFrame, k: int, *order_by: str | Column) -> DataFrame:
    """Return the first `k` rows per place with `row_no`. Tasks shuffle only their local top `k`."""
    row_no = row_number().over(Window.partitionBy("place").orderBy(*order_by))
    top_rows = df.withColumn("row_no", row_no).filter(col("row_no") <= k)
    return top_rows.withColumn("row_no", col("row_no").cast("long"))


def build_place_day_panel(
    crashes: DataFrame, violations: DataFrame, areas: PolygonIndex
) -> DataFrame:
    """Aggregate both feeds by place and day. Unlike pairing, each dated row counts exactly once."""
    crash_rows = crashes.filter("crash_date IS NOT NULL").select(
        col("crash_seq").alias("seq"),
        day_of("crash_date").alias("date_r"),
        coerce_int("injuries_total").alias("injuries"),
        *POSITION_COLUMNS,
    )
    violation_rows = violations.filter("violation_date IS NOT NULL").select(
        col("entry_seq").alias("seq"),
        day_of("violation_date").alias("date_r"),
        coerce_int("violations").alias("violations"),
        expr("nullif(camera_id, '') AS camera_id"),
        *POSITION_COLUMNS,
    )
    combined = crash_rows.unionByName(violation_rows, allowMissingColumns=True)
    return (
        with_place(
            combined, areas, "seq", "date_r", "injuries", "violations", "camera_id"
        )
        .groupBy("place", "date_r")
        .agg(
            expr("count(injuries) AS crashes"),
            expr("coalesce(sum(injuries), 0) AS injuries"),
            expr("count(violations) AS violation_rows"),
            expr("coalesce(sum(violations), 0) AS violations"),
            expr("count(DISTINCT camera_id) AS cameras"),
        )
    )


def crash_violation_correlation(panel: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of daily crashes and violations for each place.

    Only days with camera data are included.
    """
    has_variance = "min(violations) < max(violations) AND min(crashes) < max(crashes)"
    pearson = """try_divide(covar_pop(violations, crashes),
                            stddev_pop(violations) * stddev_pop(crashes))"""
    return (
        panel.filter("place IS NOT NULL AND violation_rows > 0")
        .groupBy("place")
        .agg(
            expr("count(*) AS observed_days"),
            expr("sum(violations) AS violations"),
            expr("sum(crashes) AS crashes"),
            expr(f"if({has_variance}, {pearson}, NULL) AS correlation"),
        )
    )


def violation_totals_by_place(
    crashes: DataFrame,
    violations: DataFrame,
    areas: PolygonIndex,
    since: DateTimeLike = SERVING_SINCE,
) -> DataFrame:
    """Rank places by total recorded violations and by paired row count."""
    flagged_violations, areas = run_concurrently(
        crashes.sparkSession,
        lambda: mark_paired(crashes, violations, since),
        areas.prepared,
    )
    return (
        with_violation_place(flagged_violations, areas)
        .groupBy(col("violation_place").alias("place"))
        .agg(
            expr("count(*) AS violation_rows"),
            expr("sum(violations) AS violations"),
            expr("count_if(paired) AS paired_rows"),
        )
        .withColumn("rank_by_violations", rank_by("violations"))
        .withColumn("rank_by_paired_rows", rank_by("paired_rows"))
    )


def incidents_by_place(
    crashes: DataFrame, areas: PolygonIndex, since: DateTimeLike = SERVING_SINCE
) -> DataFrame:
    """Rank places by deduplicated incidents and by staged row count, which includes duplicates.

    Each incident takes its place and date from its latest row.
    """
    duplicates = materialize(
        link_duplicate_reports(crashes).filter("incident_rows > 1")
    )
    latest = duplicates.groupBy("incident_seq").agg(expr("max(crash_seq) AS crash_seq"))
    superseded = duplicates.join(latest, "crash_seq", "left_anti").select(
        "crash_seq", "incident_seq"
    )
    return (
        filter_within_areas(
            filter_since(crashes, "crash_date", since), areas, "crash_seq"
        )
        .join(superseded, "crash_seq", "left")
        .groupBy("place")
        .agg(
            expr("count(*) AS crash_rows"),
            expr("count_if(incident_seq IS NULL) AS incidents"),
        )
        .withColumn("rank_by_rows", rank_by("crash_rows"))
        .withColumn("rank_by_incidents", rank_by("incidents"))
    )


def camera_coverage_by_place(
    crashes: DataFrame,
    violations: DataFrame,
    areas: PolygonIndex,
    radius_m: float = CAMERA_COVERAGE_RADIUS_M,
) -> DataFrame:
    """Compute each place's share of dated crashes in range of a camera that reported that day."""
    daily_counts = materialize(
        filter_within_areas(
            crashes.filter("crash_date IS NOT NULL"), areas, "crash_seq", "crash_date"
        )
        .groupBy(*POSITION_COLUMNS, day_of("crash_date").alias("date_r"), "place")
        .count()
    )
    # Encode each site's reporting days as one bitmask per month.
    active_sites = (
        select_camera_positions(violations, "date(violation_date) AS date_r")
        .groupBy(*SITE_COLUMNS, month_of("date_r").alias("month"))
        .agg(expr("bit_or(shiftleft(1L, day(date_r))) AS days"))
    )
    valid_points = daily_counts.filter(has_valid_coordinates()).withColumn(
        "month", month_of("date_r")
    )
    is_reporting_day = "bit_get(days, day(date_r)) = 1"
    covered = filter_points_by_proximity(
        valid_points, active_sites, radius_m, ["month"], is_reporting_day
    )
    return (
        daily_counts.selectExpr("place", "count", "0 AS watched")
        .union(covered.selectExpr("place", "0", "count"))
        .groupBy("place")
        .agg(expr("sum(count) AS crashes"), expr("sum(watched) AS watched_crashes"))
        .selectExpr("*", "100D * watched_crashes / crashes AS pct")
    )


def top_causes_per_place(
    crashes: DataFrame,
    areas: PolygonIndex,
    since: DateTimeLike = SERVING_SINCE,
    k: int = 5,
) -> DataFrame:
    """Return each place's primary causes up to rank `k`, with their share of its crashes."""
    recent = filter_since(crashes, "crash_date", since)
    with_cause = recent.filter(is_filled("prim_contributory_cause"))
    cause_counts = (
        filter_within_areas(
            with_cause, areas, "crash_seq", "prim_contributory_cause AS cause"
        )
        .groupBy("place", "cause")
        .agg(expr("count(*) AS crashes"))
    )
    place_totals = cause_counts.groupBy("place").agg(expr("sum(crashes) AS total"))
    return (
        top_ranked_per_group(cause_counts, ["place"], "crashes", k, "cause_rank")
        .join(place_totals, "place")
        .selectExpr(
            "place", "cause", "crashes", "cause_rank", "100D * crashes / total AS pct"
        )
    )


def place_monthly_trend(crashes: DataFrame, areas: PolygonIndex) -> DataFrame:
    """Count monthly crashes per place, with month-over-month and year-over-year comparisons."""

    def build_lag_sql(months: int) -> str:
        return f"""coalesce(sum(crashes) OVER (
            PARTITION BY place ORDER BY 12 * year(month_start) + month(month_start)
            RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING), 0)"""

    yoy_change = "try_divide(100D * (crashes - previous_year), previous_year)"
    return (
        filter_within_areas(
            crashes.filter("crash_date IS NOT NULL"), areas, "crash_seq", "crash_date"
        )
        .groupBy("place", month_of("crash_date").alias("month_start"))
        .agg(expr("count(*) AS crashes"))
        .selectExpr(
            "*",
            f"{build_lag_sql(1)} AS previous_month",
            f"{build_lag_sql(12)} AS previous_year",
        )
        .selectExpr("*", f"{yoy_change} AS yearly_change_pct")
        .withColumn("place_rank", rank_by("crashes", within=["month_start"]))
    )


def approx_distinct_crash_reports(crashes: DataFrame, areas: PolygonIndex) -> DataFrame:
    """Count rows and estimate distinct reports per place and month, with all subtotals.

    Each row is added to one HyperLogLog sketch. Subtotals merge the sketches to avoid a rescan.
    """
    reports = crashes.filter(
        is_filled("crash_record_id") & col("crash_date").isNotNull()
    )
    sketches = (
        filter_within_areas(
            reports, areas, "crash_seq", "crash_date", "crash_record_id"
        )
        .groupBy("place", month_of("crash_date").alias("month_start"))
        .agg(
            expr("count(*) AS row_count"),
            expr(f"hll_sketch_agg(crash_record_id, {_HLL_LG_REGISTERS}) AS reports"),
        )
    )
    estimate = "hll_sketch_estimate(hll_union_agg(reports))"
    return sketches.cube("place", "month_start").agg(
        expr("sum(row_count) AS row_count"),
        expr(f"least({estimate}, sum(row_count)) AS distinct_reports"),
    )


def approx_violation_quantiles(violations: DataFrame, areas: PolygonIndex) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the maximum of daily camera counts per place."""
    quantiles = (
        f"percentile_approx(violations, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        with_place(violations, areas, "entry_seq", "violations")
        .withColumn("violations", coerce_int("violations"))
        .groupBy("place")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"{quantiles} AS q"),
            expr("max(violations) AS max_violations"),
        )
        .selectExpr(
            "place",
            "row_count",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
            "max_violations",
        )
    )


def sample_crashes_per_place(
    crashes: DataFrame,
    areas: PolygonIndex,
    since: DateTimeLike = SERVING_SINCE,
    size: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Draw a uniform stratified sample of up to `size` crashes per place, with sampling weights.

    Rows are ordered by a hash of `seed` and the arrival sequence number, so the sample is
    independent of partitioning and no task has to process all of a place's rows.
    """
    recent = filter_within_areas(
        filter_since(crashes, "crash_date", since), areas, "crash_seq"
    )
    recent = materialize(recent.select("place", "crash_seq"))
    sampled = _top_k_per_place(
        recent, size, xxhash64(lit(seed), "crash_seq"), "crash_seq"
    )
    return sampled.join(recent.groupBy("place").count(), "place").selectExpr(
        "place",
        "row_no AS draw_no",
        "crash_seq",
        "count AS place_crashes",
        f"count / least(count, {size}) AS weight",
    )
