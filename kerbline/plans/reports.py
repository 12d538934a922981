"""The eight standard reports, and the job that runs them on the stored serving table.

Each report takes the serving table, or any table with the serving columns that it uses.
`total_violations` always counts paired violation rows; it never sums the `violations` column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from kerbline.functions.times import weekday_name, weekday_no
from kerbline.operators.summaries import with_row_number, top_k, top_ranked_per_group
from kerbline.plans.datatable import DATATABLE
from kerbline.plans.serving import read_serving_columns
from kerbline.session import run_concurrently
from kerbline.sinks.store import Store
from kerbline.sources.database import Database

# Category values that the reports filter on. Matching is exact, so "RUT, HOLES" does not match.
ROAD_DEFECTS = ("RUT", "HOLES", "WORN SURFACE")
BAD_WEATHER = ("RAIN", "SNOW")
NO_CONTROLS = "NO CONTROLS"

DEFAULT_TOP_K = 5

_REPORTED_COLUMNS = (
    """crash_date crash_place posted_speed_limit road_defect weather_condition
    traffic_control_device violation_date violation_place""".split()
)


def top_crash_places(datatable: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the `k` named places with the most crashes."""
    return _top_places(datatable, "crash_place", "total_crashes", k)


def top_violation_places(datatable: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the `k` named places with the most paired violation rows."""
    return _top_places(datatable, "violation_place", "total_violations", k)


def crashes_by_weekday(datatable: DataFrame) -> DataFrame:
    """Count crashes per day of the week, starting with Monday."""
    return aggregate_by_weekday(datatable, "crash_date", "count(*) AS total_crashes")


def violations_by_weekday(datatable: DataFrame) -> DataFrame:
    """Count paired violation rows per day of the week, starting with Monday."""
    return aggregate_by_weekday(
        datatable, "violation_date", "count(*) AS total_violations"
    )


def road_defect_hotspots(
    datatable: DataFrame, defects: Sequence[str] = ROAD_DEFECTS, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` places by crashes per road defect, including ties and the null place."""
    defect_crashes = datatable.filter(col("road_defect").isin(*defects))
    totals = _count_crashes(defect_crashes, "road_defect", "crash_place")
    return top_ranked_per_group(
        totals, ["road_defect"], "total_crashes", k, "place_rank"
    )


def weather_crash_places(
    datatable: DataFrame, weather: Sequence[str] = BAD_WEATHER
) -> DataFrame:
    """Count crashes per named place for each `weather` condition, highest count first."""
    weather_crashes = datatable.filter(col("weather_condition").isin(*weather))
    totals = _count_crashes(
        weather_crashes.filter("crash_place IS NOT NULL"),
        "weather_condition",
        "crash_place",
    )
    return with_row_number(
        totals, "weather_condition", desc("total_crashes"), "crash_place"
    )


def uncontrolled_crash_places(
    datatable: DataFrame, control: str = NO_CONTROLS, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` places by crashes with no traffic control, including the null place."""
    uncontrolled = datatable.filter(col("traffic_control_device") == control)
    return top_k(
        _count_crashes(uncontrolled, "crash_place"), "total_crashes", k, ["crash_place"]
    )


def avg_speed_limit_by_weekday(datatable: DataFrame) -> DataFrame:
    """Compute the mean posted speed limit at crashes per day of the week, including zeros."""
    return aggregate_by_weekday(
        datatable, "crash_date", "avg(posted_speed_limit) AS avg_speed_limit"
    )


def aggregate_by_weekday(df: DataFrame, time_column: str, agg_expr: str) -> DataFrame:
    """Apply a SQL aggregate per day of the week, starting with Monday. Null dates are excluded."""
    dated = df.filter(f"{time_column} IS NOT NULL")
    totals = dated.groupBy(weekday_no(time_column).alias("weekday_no")).agg(
        expr(agg_expr)
    )
    with_weekday = totals.withColumn("weekday", weekday_name(col("weekday_no")))
    return with_weekday.select("weekday_no", "weekday", totals.columns[-1]).orderBy(
        "weekday_no"
    )


def _count_crashes(df: DataFrame, *group_keys: str) -> DataFrame:
    return df.groupBy(*group_keys).agg(expr("count(*) AS total_crashes"))


def _top_places(
    datatable: DataFrame, place_column: str, measure: str, k: int
) -> DataFrame:
    places = datatable.selectExpr(f"{place_column} AS place").filter(
        "place IS NOT NULL"
    )
    totals = places.groupBy("place").agg(expr(f"count(*) AS {measure}"))
    return top_k(totals, measure, k, ["place"])


class Report(NamedTuple):
    """A report function and the names of its label, measure and optional category columns."""

    run: Callable[[DataFrame], DataFrame]
    label: str
    measure: str
    category: str | None = None


REPORTS = {
    report.run.__name__: report
    for report in (
        Report(top_crash_places, "place", "total_crashes"),
        Report(top_violation_places, "place", "total_violations"),
        Report(crashes_by_weekday, "weekday", "total_crashes"),
        Report(violations_by_weekday, "weekday", "total_violations"),
        Report(road_defect_hotspots, "crash_place", "total_crashes", "road_defect"),
        Report(
            weather_crash_places, "crash_place", "total_crashes", "weather_condition"
        ),
        Report(uncontrolled_crash_places, "crash_place", "total_crashes"),
        Report(avg_speed_limit_by_weekday, "weekday", "avg_speed_limit"),
    )
}


def run_all_reports(
    source: Store | Database, output_store: Store, table: str = DATATABLE
) -> dict[str, DataFrame]:
    """Run every report on a serving store or database `table`, and save each under its name."""
    datatable = read_serving_columns(
        output_store.spark, source, _REPORTED_COLUMNS, table
    )
    with output_store.transaction() as txn:

        def save_report(name: str) -> DataFrame:
            return txn.replace(name, REPORTS[name].run(datatable))

        saved_reports = run_concurrently(
            output_store.spark, *(partial(save_report, name) for name in REPORTS)
        )
    return dict(zip(REPORTS, saved_reports))


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union reports into one DataFrame with `report`, `category`, `label` and `measure` columns."""
    normalized = (
        df.selectExpr(
            f"'{name}' AS report",
            f"cast({REPORTS[name].category or 'NULL'} AS string) AS category",
            f"{REPORTS[name].label} AS label",
            f"cast({REPORTS[name].measure} AS double) AS measure",
        )
        for name, df in reports.items()
    )
    return reduce(DataFrame.union, normalized)
