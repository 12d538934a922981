"""Estimate the effect of speed cameras on nearby crashes with a matched before-and-after study.

A site is the area within a fixed radius of a point. The months just before a camera's activation
are its selection period: a crash spike then may be why the site was chosen, and would have ended
anyway (regression to the mean). That period is therefore used only to match control sites: those
with no camera nearby and a similar crash count, in the same community area if there are enough.

The effect compares the months `before` the selection period with the months `after` activation.
Control sites show how crashes changed over the same calendar months without a camera, which
controls for season, weather and trend. After activation, a site counts only on days when a camera
reported there, so cameras that pause, stop or move do not dilute the estimate.

Control sites are aggregated per stratum before joining to camera sites, avoiding a pairwise join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    array_max,
    col,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    trunc,
    when,
)

from kerbline.functions.times import day_of, month_of
from kerbline.operators.containment import PolygonIndex
from kerbline.operators.proximity import (
    POSITION_COLUMNS,
    SITE_COLUMNS,
    filter_points_by_proximity,
    join_sites_within_radius,
)
from kerbline.plans.cameras import CAMERA_COVERAGE_RADIUS_M, select_camera_positions
from kerbline.plans.cleaning import filter_valid_positions
from kerbline.plans.hotspots import CELLS_PER_DEGREE
from kerbline.session import materialize, materialize_with_metrics

STUDY_MONTHS = 6
SELECTION_MONTHS = 3

# Control sites in the same area are used if they total this many before-period crashes or more.
MIN_NEARBY_CRASHES = 100

# Reasons a camera site may be excluded from the estimate.
EXCLUSION_REASONS = (
    "without_history",
    "not_working_after",
    "without_crashes",
    "without_matches",
)

_Z_95 = 1.96


def estimate_camera_safety_effect(
    crashes: DataFrame,
    violations: DataFrame,
    areas: PolygonIndex,
    months: int = STUDY_MONTHS,
    selection_months: int = SELECTION_MONTHS,
    radius_m: float = CAMERA_COVERAGE_RADIUS_M,
) -> DataFrame:
    """Estimate the effect citywide (`scope` 'city') and for each place (`scope` 'place').

    `crash_ratio` is observed over expected crashes after activation: 0.8 means 20% fewer.
    `ratio_low` and `ratio_high` bound its 95% confidence interval, assuming Poisson counts on both
    sides. `camera_sites` counts the included sites; the rest are counted by `EXCLUSION_REASONS`.
    """
    strata = (
        assess_camera_sites(
            crashes, violations, areas, months, selection_months, radius_m
        )
        .selectExpr("*", "stack(2, 'city', NULL, 'place', place) AS (scope, area)")
        .groupBy("scope", "area", "stratum")
        .agg(
            expr("count_if(left_out IS NULL) AS sites"),
            *(
                expr(f"count_if(left_out = '{reason}') AS {reason}")
                for reason in EXCLUSION_REASONS
            ),
            expr("sum(before) AS before"),
            expr("sum(after) AS after"),
            expr("sum(expected) AS expected"),
            expr(
                "sum(expected * trend) + pow(sum(expected), 2) * max(trend_noise) AS variance"
            ),
        )
    )
    log_variance = (
        "1 / (crashes_after + 0.5D) + try_divide(variance, pow(expected_after, 2))"
    )
    margin = f"exp({_Z_95}D * sqrt({log_variance}))"
    return (
        strata.groupBy("scope", col("area").alias("place"))
        .agg(
            expr("sum(sites) AS camera_sites"),
            *(expr(f"sum({reason}) AS sites_{reason}") for reason in EXCLUSION_REASONS),
            expr("sum(before) AS crashes_before"),
            expr("sum(after) AS crashes_after"),
            expr("sum(expected) AS expected_after"),
            expr("sum(variance) AS variance"),
        )
        .selectExpr(
            "* EXCEPT (variance)",
            "try_divide(crashes_after, expected_after) AS crash_ratio",
            f"try_divide(crashes_after, expected_after) / {margin} AS ratio_low",
            f"try_divide(crashes_after + 0.5D, expected_after) * {margin} AS ratio_high",
        )
    )


def assess_camera_sites(
    crashes: DataFrame,
    violations: DataFrame,
    areas: PolygonIndex,
    months: int = STUDY_MONTHS,
    selection_months: int = SELECTION_MONTHS,
    radius_m: float = CAMERA_COVERAGE_RADIUS_M,
) -> DataFrame:
    """Return the `before`, `after` and `expected` crash counts for each camera site.

    `left_out` holds the exclusion reason, if any. `trend` is the matched controls' after-to-before
    ratio, prorated by the camera's active days each month; `trend_noise` is its relative variance.
    """
    period_counts = _count_crashes_by_period(
        crashes, violations, months, selection_months, radius_m
    )
    sites = materialize(areas.locate(period_counts, *SITE_COLUMNS))
    monthly_sums = ", ".join(f"sum(after[{month}])" for month in range(months))
    totals = expr(f"struct(sum(before) AS before, array({monthly_sums}) AS after)")
    stratum_keys = ["start_month", "band"]
    controls = sites.filter("worked IS NULL")
    city_totals = controls.groupBy(stratum_keys).agg(totals.alias("city"))
    area_totals = controls.groupBy(*stratum_keys, "place").agg(totals.alias("nearby"))

    def array_sum(array_expr: str) -> str:
        return f"aggregate({array_expr}, 0D, (so_far, value) -> so_far + value)"

    return (
        sites.filter("worked IS NOT NULL")
        .join(city_totals.filter("city.before > 0"), stratum_keys, "left")
        .join(
            area_totals.filter(f"nearby.before >= {MIN_NEARBY_CRASHES}"),
            [*stratum_keys, "place"],
            "left",
        )
        .withColumn(
            "left_out", expr("coalesce(left_out, nvl2(city, NULL, 'without_matches'))")
        )
        .selectExpr(
            "*", "if(left_out IS NULL, coalesce(nearby, city), NULL) AS matches"
        )
        .selectExpr(
            "*", "zip_with(matches.after, worked, (n, share) -> n * share) AS exposed"
        )
        .selectExpr(
            *SITE_COLUMNS,
            "place",
            "left_out",
            "struct(start_month, band, if(nearby IS NULL, NULL, place) AS place) AS stratum",
            "if(left_out IS NULL, before, 0) AS before",
            f"if(left_out IS NULL, bigint({array_sum('after')}), 0) AS after",
            f"before / matches.before * {array_sum('exposed')} AS expected",
            f"{array_sum('exposed')} / matches.before AS trend",
            f"1 / matches.before + 1 / greatest({array_sum('matches.after')}, 1) AS trend_noise",
        )
    )


def _count_crashes_by_period(
    crashes: DataFrame,
    violations: DataFrame,
    months: int,
    selection_months: int,
    radius_m: float,
) -> DataFrame:
    """Count crashes in the before period and each month after, by site and start month.

    Camera sites use their own start month; control sites use every candidate start month. Only
    camera sites have `worked`, the fraction of days on which they reported in each later month.
    """
    daily_counts, date_range = materialize_with_metrics(
        filter_valid_positions(crashes.filter("crash_date IS NOT NULL"), "crash_date")
        .groupBy(*POSITION_COLUMNS, day_of("crash_date").alias("date_r"))
        .count(),
        first_day="min(date_r)",
        last_day="max(date_r)",
    )
    first_month, last_month = (
        trunc(lit(date_range[d]), "month") for d in ("first_day", "last_day")
    )
    # Encode each site's reporting days as one bitmask per month.
    reporting_days = materialize(
        select_camera_positions(violations, "violation_date")
        .groupBy(*SITE_COLUMNS, month_of("violation_date").alias("month"))
        .agg(expr("bit_or(shiftleft(1L, day(violation_date))) AS days"))
        .selectExpr(
            "*",
            f"min(month) OVER (PARTITION BY {', '.join(SITE_COLUMNS)}) AS camera_month",
        )
    )

    def sum_by_month_after(value_col: str, start_col: str) -> str:
        sums = (
            f"sum(if(month = add_months({start_col}, {n + 1}), {value_col}, 0))"
            for n in range(months)
        )
        return f"array({', '.join(sums)})"

    active_fraction = when(
        col("month") <= last_month, expr("bit_count(days) / day(last_day(month))")
    )
    cameras = (
        reporting_days.withColumn("share", active_fraction.otherwise(0))
        .groupBy(*SITE_COLUMNS, "camera_month")
        .agg(expr(f"{sum_by_month_after('share', 'camera_month')} AS worked"))
    )
    cell_centres = daily_counts.selectExpr(
        *(
            f"(floor({CELLS_PER_DEGREE} * {c}) + 0.5D) / {CELLS_PER_DEGREE} AS {c}"
            for c in POSITION_COLUMNS
        )
    ).distinct()
    controls = filter_points_by_proximity(
        cell_centres, cameras.select(SITE_COLUMNS), 2 * radius_m, how="left_anti"
    )
    sites = cameras.drop("worked").unionByName(
        controls.toDF(*SITE_COLUMNS), allowMissingColumns=True
    )

    month_offsets = sequence(lit(-selection_months - months), lit(months))
    in_selection = f"since_start BETWEEN {-selection_months} AND -1"
    counts = (
        join_sites_within_radius(daily_counts, sites, radius_m)
        .groupBy(
            *SITE_COLUMNS, "camera_month", month_of("date_r").alias("month"), "date_r"
        )
        .agg(expr("sum(count) AS crashes"))
        .join(reporting_days.drop("camera_month"), [*SITE_COLUMNS, "month"], "left")
        .filter("(month > camera_month) IS NOT TRUE OR bit_get(days, day(date_r)) = 1")
        .withColumn("since_start", explode(month_offsets))
        .selectExpr("*", "add_months(month, -since_start) AS start_month")
        .filter("camera_month IS NULL OR camera_month = start_month")
        .groupBy(*SITE_COLUMNS, "start_month")
        .agg(
            expr(f"sum(if(since_start < {-selection_months}, crashes, 0)) AS before"),
            expr(f"floor(log2(sum(if({in_selection}, crashes, 0)) + 0.5D)) AS band"),
            expr(f"{sum_by_month_after('crashes', 'start_month')} AS after"),
        )
    )
    exclusion_reason = (
        when(
            add_months("start_month", -selection_months) <= first_month,
            "without_history",
        )
        .when(array_max("worked") == 0, "not_working_after")
        .when(isnull("before"), "without_crashes")
    )
    camera_starts = cameras.withColumnRenamed("camera_month", "start_month")
    return counts.join(
        camera_starts, [*SITE_COLUMNS, "start_month"], "full"
    ).withColumn("left_out", exclusion_reason)
