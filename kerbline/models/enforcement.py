"""Estimate the change in crash rate on days when a speed camera is active, by distance.

Each camera site is its own control: its active days are compared with its idle days (before
activation, during pauses, at weekends and after deactivation), so its baseline risk cancels out.
Each day is weighted by its crash count far from all cameras, which controls for trend, season,
weekday and weather. Sites are pooled into a Mantel-Haenszel rate ratio.

The confidence interval uses a jackknife over groups of days, so it also covers noise in the weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from kerbline.functions.coordinates import has_valid_coordinates
from kerbline.functions.text import is_filled
from kerbline.functions.times import DateTimeLike, day_of, month_of
from kerbline.operators.columns import filter_since
from kerbline.operators.proximity import (
    POSITION_COLUMNS,
    SITE_COLUMNS,
    find_nearest_site,
)
from kerbline.plans.cameras import CAMERA_COVERAGE_RADIUS_M
from kerbline.plans.cleaning import filter_valid_positions, with_position
from kerbline.session import materialize_as_table

RING_RADII_M = (CAMERA_COVERAGE_RADIUS_M, 2 * CAMERA_COVERAGE_RADIUS_M)

_JACKKNIFE_GROUPS = 30
# The 97.5th percentile of Student's t with 29 degrees of freedom.
_T_CRITICAL_95 = 2.045


def estimate_enforcement_effect(
    crashes: DataFrame,
    camera_days: DataFrame,
    since: DateTimeLike,
    radii_m: Sequence[float] = RING_RADII_M,
) -> DataFrame:
    """Estimate the effect for each distance ring with at least one crash, keyed by `outer_m`.

    `crash_ratio` is the active-day crash rate over the idle-day rate: 0.8 means 20% fewer, and a
    value above 1 in an outer ring means crashes were displaced there. `ratio_low` and `ratio_high`
    bound its 95% confidence interval and are null when there are too few crashes.

    Only days from `since` onward are used. It should fall after the period used to select the
    sites, or regression to the mean is attributed to the cameras. Crashes are deduplicated by time
    and position and assigned to their nearest site.
    """
    active_days = materialize_as_table(
        get_active_site_days(filter_since(camera_days, "violation_date", since))
    )
    recent_crashes = filter_since(crashes, "crash_date", since)
    daily_counts = materialize_as_table(
        _count_daily_crashes(
            recent_crashes, active_days.select("site").distinct(), radii_m
        )
    )
    weights = daily_counts.filter("site IS NULL").selectExpr(
        "date_r", "crashes AS weight"
    )

    site_days = daily_counts.filter("site IS NOT NULL").join(
        active_days.selectExpr("*", "true AS works"), ["site", "date_r"], "left"
    )
    counts = _compute_jackknife_sums(
        site_days,
        ["site", "outer_m"],
        working="if(works, crashes, 0)",
        idle="if(works, 0, crashes)",
    )
    # Safe to broadcast: `weights` has one row per day, and `totals` one per jackknife group.
    weighted_days = active_days.join(broadcast(weights), "date_r")
    active_exposure = _compute_jackknife_sums(weighted_days, ["site"], worked="weight")
    totals = _compute_jackknife_sums(weights, [], total="weight")
    estimates = (
        counts.join(active_exposure, ["site", "left_out"], "left")
        .join(broadcast(totals), "left_out", "left")
        .withColumn("share", F.expr("coalesce(worked, 0) / total"))
        .groupBy("outer_m", "left_out")
        .agg(
            F.expr("count(*) AS camera_sites"),
            F.expr("sum(working) AS crashes_while_working"),
            F.expr("sum(idle) AS crashes_while_idle"),
            F.expr(
                "try_divide(sum(working * (1 - share)), sum(idle * share)) AS crash_ratio"
            ),
        )
    )
    return _with_confidence_interval(estimates)


def get_active_site_days(camera_days: DataFrame) -> DataFrame:
    """Return the distinct `site` (a position struct) and `date_r` pairs with a camera report.

    A day dropped for invalid coordinates would count as idle and dilute the effect, so rows with a
    camera ID use that camera's most frequent position in the month. Other rows keep their own.
    """
    reports = with_position(
        camera_days.select("camera_id", "violation_date", *POSITION_COLUMNS)
    ).select(
        "camera_id",
        month_of("violation_date").alias("month"),
        day_of("violation_date").alias("date_r"),
        when(has_valid_coordinates(), struct(*POSITION_COLUMNS)).alias("site"),
    )
    reports_with_id = reports.filter(is_filled("camera_id")).distinct()
    modal_sites = (
        reports_with_id.groupBy("camera_id", "month", "site")
        .agg(count("site").alias("days"))
        .groupBy("camera_id", "month")
        .agg(F.expr("max(struct(days, site)).site AS site"))
    )
    reports_without_id = reports.filter("coalesce(camera_id, '') = ''")
    imputed = (
        reports_with_id.drop("site")
        .distinct()
        .join(modal_sites, ["camera_id", "month"])
    )
    return (
        imputed.unionByName(reports_without_id)
        .select("site", "date_r")
        .dropna()
        .distinct()
    )


def _count_daily_crashes(
    crashes: DataFrame, sites: DataFrame, radii_m: Sequence[float]
) -> DataFrame:
    """Count crashes by `date_r`, nearest `site` and ring; the last two are null beyond all rings."""
    daily_counts = materialize_as_table(
        filter_valid_positions(crashes, "crash_date")
        .distinct()
        .groupBy(
            struct(*POSITION_COLUMNS).alias("spot"),
            day_of("crash_date").alias("date_r"),
        )
        .count()
    )
    crash_positions = daily_counts.select("spot").distinct().select("spot", "spot.*")
    site_positions = sites.select("site", "site.*").toDF("site", *SITE_COLUMNS)
    nearest = find_nearest_site(
        crash_positions, site_positions, "spot", "site", max(radii_m), tie_m=0.001
    )
    ring = coalesce(*(when(col("distance") <= r, float(r)) for r in sorted(radii_m)))
    return (
        daily_counts.join(nearest, "spot", "left")
        .groupBy("site", ring.alias("outer_m"), "date_r")
        .agg(F.sum("count").alias("crashes"))
    )


def _compute_jackknife_sums(
    df: DataFrame, keys: Sequence[str], **exprs: str
) -> DataFrame:
    """Sum the SQL `exprs` by `keys`, once per omitted day group (`left_out`); -1 omits none."""
    day_group = pmod(xxhash64("date_r"), lit(_JACKKNIFE_GROUPS)).alias("day_group")
    return (
        df.groupBy(*keys, day_group)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in exprs.items()))
        .withColumn(
            "left_out", F.expr(f"explode(sequence(-1, {_JACKKNIFE_GROUPS - 1}))")
        )
        .filter("left_out != day_group")
        .groupBy(*keys, "left_out")
        .agg(*(F.sum(name).alias(name) for name in exprs))
    )


def _with_confidence_interval(estimates: DataFrame) -> DataFrame:
    """Return each ring's full-sample estimate with a jackknife confidence interval."""
    metric_cols = estimates.drop("outer_m", "left_out").columns
    replicate = "if(left_out >= 0, ln(crash_ratio), NULL)"
    std_error = f"if(count({replicate}) = {_JACKKNIFE_GROUPS}, sqrt({_JACKKNIFE_GROUPS - 1} * var_pop({replicate})), NULL)"
    return (
        estimates.groupBy("outer_m")
        .agg(
            *(
                F.expr(f"max({name}) FILTER (WHERE left_out < 0) AS {name}")
                for name in metric_cols
            ),
            F.expr(f"exp({_T_CRITICAL_95}D * {std_error}) AS margin"),
        )
        .selectExpr(
            "* EXCEPT (margin)",
            "crash_ratio / margin AS ratio_low",
            "crash_ratio * margin AS ratio_high",
        )
    )
