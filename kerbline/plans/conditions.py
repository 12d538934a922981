"""Crash counts by time of week, and injury rates by crash condition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    count_if,
    expr,
    get,
    hour,
    lit,
    nullifzero,
    sort_array,
)

from kerbline.functions.numbers import coerce_int
from kerbline.functions.times import weekday_no
from kerbline.session import materialize_with_metrics

RATE_CONDITIONS = ("weather_condition", "road_defect", "traffic_control_device")
RULE_CONDITIONS = (
    "weather_condition",
    "lighting_condition",
    "roadway_surface_cond",
    "road_defect",
    "traffic_control_device",
    "first_crash_type",
    "prim_contributory_cause",
)

_TOTAL_AGGREGATES = ("sum(crashes) AS crashes", "sum(injury_crashes) AS injury_crashes")


def crashes_by_weekday_and_hour(cleaned_crashes: DataFrame) -> DataFrame:
    """Aggregate crashes, injuries and mean speed limit for each of the 168 hours of the week."""
    week_hours = cleaned_crashes.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "id div 24 + 1 AS weekday_no", "id % 24 AS hour_of_day"
    )
    crashes = cleaned_crashes.select(
        weekday_no("crash_date").alias("weekday_no"),
        hour("crash_date").alias("hour_of_day"),
        "injuries_total",
        "posted_speed_limit",
    )
    return (
        week_hours.unionByName(crashes, allowMissingColumns=True)
        .groupBy("weekday_no", "hour_of_day")
        .agg(
            expr("count(injuries_total) AS crashes"),
            expr("coalesce(sum(injuries_total), 0) AS injuries"),
            expr("avg(posted_speed_limit) AS avg_speed_limit"),
        )
    )


def _count_combinations(crashes: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """Pre-aggregate by `conditions`, so subtotals expand grouped rows instead of raw crashes."""
    has_injuries = coerce_int("injuries_total") >= 1
    return crashes.groupBy(*conditions).agg(
        expr("count(*) AS crashes"), count_if(has_injuries).alias("injury_crashes")
    )


def injury_rates_by_condition(
    crashes: DataFrame, conditions: Sequence[str] = RATE_CONDITIONS
) -> DataFrame:
    """Compute the share of crashes with injuries per condition combination, with all subtotals.

    `rolled_up` is the grouping ID: a bit is set for each condition that the row aggregates over,
    with the first condition as the most significant bit.
    """
    return (
        _count_combinations(crashes, conditions)
        .cube(*conditions)
        .agg(expr("bigint(grouping_id()) AS rolled_up"), *map(expr, _TOTAL_AGGREGATES))
        .selectExpr(
            "rolled_up",
            "* EXCEPT (rolled_up)",
            "injury_crashes / crashes AS injury_rate",
        )
    )


def injury_condition_rules(
    crashes: DataFrame,
    conditions: Sequence[str] = RULE_CONDITIONS,
    min_support_pct: float = 1,
) -> DataFrame:
    """Mine association rules from frequent condition itemsets to injury, with confidence and lift.

    An itemset is frequent if it occurs in at least `min_support_pct` percent of crashes. Each of
    its items must then be frequent too, and a column has at most 100 / `min_support_pct` such
    items. Infrequent values are therefore set to null, and the combinations re-aggregated, before
    subsets are enumerated.
    """
    combinations, totals = materialize_with_metrics(
        _count_combinations(crashes, conditions),
        crashes="coalesce(sum(crashes), 0)",
        injury_crashes="coalesce(sum(injury_crashes), 0)",
    )
    is_frequent = f"100 * crashes >= {min_support_pct} * {totals['crashes']}L"
    item_exprs = [f"'{name}=' || nullif({name}, '')" for name in conditions]
    frequent_items = (
        combinations.selectExpr(
            f"explode(array({', '.join(item_exprs)})) AS item", "crashes"
        )
        .groupBy("item")
        .agg(expr("sum(crashes) AS crashes"))
        .filter(f"item IS NOT NULL AND {is_frequent}")
        .collect()
    )
    vocabulary = lit([row.item for row in frequent_items]).cast("array<string>")
    item_indices = [
        (nullifzero(array_position(vocabulary, expr(item_expr))) - 1)
        .cast("int")
        .alias(name)
        for name, item_expr in zip(conditions, item_exprs)
    ]
    encoded = combinations.select(*item_indices, "crashes", "injury_crashes")
    itemsets = _aggregate_subsets(
        encoded.groupBy(*conditions).agg(*map(expr, _TOTAL_AGGREGATES)), conditions
    )
    item_labels = sort_array(
        array(*(get(vocabulary, col(name)) for name in conditions))
    )
    rules = itemsets.filter(is_frequent).withColumn(
        "conditions", array_join(item_labels, " & ")
    )
    baseline_rate = f"try_divide({totals['injury_crashes']}L, {totals['crashes']}L)"
    return rules.selectExpr(
        "conditions",
        "crashes",
        "injury_crashes",
        "injury_crashes / crashes AS confidence",
        f"try_divide(injury_crashes / crashes, {baseline_rate}) AS lift",
    )


def _aggregate_subsets(combinations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum crash counts for every non-empty subset of each row's non-null `columns`."""
    bits = {name: 1 << i for i, name in enumerate(columns)}
    non_null_mask = " + ".join(
        f"if({name} IS NULL, 0, {bit})" for name, bit in bits.items()
    )
    group_keys = [
        expr(f"if(subset & {bit} > 0, {name}, NULL) AS {name}")
        for name, bit in bits.items()
    ]
    return (
        combinations.selectExpr(
            "*", f"explode(sequence(1, {sum(bits.values())})) AS subset"
        )
        .filter(f"subset & ({non_null_mask}) = subset")
        .groupBy(*group_keys)
        .agg(*map(expr, _TOTAL_AGGREGATES))
    )
