"""One-day-ahead forecasts of each camera's count: its recent level times a weekday factor.

Both parts are medians, which minimise absolute error and shrug off spikes and junk counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, expr, lit

from kerbline.functions.numbers import sorted_array_median
from kerbline.functions.times import DateTimeLike, timestamp_ntz_literal, weekday_no
from kerbline.plans.cameras import camera_days
from kerbline.schemas import RECENT_SINCE
from kerbline.session import materialize

BASELINE_WINDOW_DAYS = 28
MIN_HISTORY_DAYS = 14

_CAMERA_WINDOW_SQL = "PARTITION BY camera_id ORDER BY date_r"


def forecast_camera_violations(
    violations: DataFrame, since: DateTimeLike = RECENT_SINCE
) -> DataFrame:
    """Forecast each camera-day from `since` on, with weekday factors learnt from the days before.

    `previous_total`, the camera's last count, is the naive forecast to compare with.
    """
    days = materialize(camera_days(violations))
    is_later = col("date_r") >= timestamp_ntz_literal(since).cast("date")
    factors = lit(fit_weekday_factors(days.filter(~is_later)))
    adjusted = days.withColumn(
        "factor", element_at(factors, weekday_no("date_r").cast("int"))
    )
    return (
        _with_rolling_median(adjusted, "violations / factor")
        .filter(is_later)
        .selectExpr(
            "camera_id",
            "date_r",
            "violations AS actual",
            "previous_total",
            "greatest(level * factor, 0) AS forecast",
        )
    )


def fit_weekday_factors(days: DataFrame) -> list[float]:
    """For Monday to Sunday, the typical ratio of a day's count to its camera's recent level."""
    ratios = (
        _with_rolling_median(days, "violations")
        .filter("level > 0")
        .groupBy(weekday_no("date_r"))
        .agg(
            expr(
                "percentile(least(greatest(rint(100 * violations / level), 0), 1000), 0.5)"
            )
        )
    )
    learnt = {
        weekday: percent / 100 for weekday, percent in ratios.collect() if percent > 0
    }
    return [learnt.get(weekday, 1.0) for weekday in range(1, 8)]


def _with_rolling_median(days: DataFrame, value: str) -> DataFrame:
    """The days with enough history, with the median `value` of the days before as `level`."""
    recent = f"{_CAMERA_WINDOW_SQL} ROWS BETWEEN {BASELINE_WINDOW_DAYS} PRECEDING AND 1 PRECEDING"
    return (
        days.selectExpr(
            "*",
            f"sort_array(collect_list({value}) OVER ({recent})) AS history",
            f"lag(violations) OVER ({_CAMERA_WINDOW_SQL}) AS previous_total",
        )
        .filter(f"size(history) >= {MIN_HISTORY_DAYS}")
        .withColumn("level", sorted_array_median("history"))
    )
