"""Rankings, percentages, rollups and flow graphs over pre-aggregated data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    asc_nulls_last,
    bit_count,
    col,
    desc,
    explode,
    expr,
    grouping_id,
    lit,
    posexplode,
    row_number,
    try_divide,
    when,
)

from kerbline.functions.times import DateTimeLike
from kerbline.operators.columns import filter_since


def with_row_number(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort a small, report-sized DataFrame and prepend a 1-based `row_no` column."""
    row_no = row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.select(row_no.alias("row_no"), "*")


def top_k(
    totals: DataFrame, measure_col: str, k: int, tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Return the top `k` rows by `measure_col`, with row numbers.

    Ties are broken by `tiebreak_cols` in ascending order, nulls last.
    """
    order_by = [desc(measure_col), *map(asc_nulls_last, tiebreak_cols)]
    return with_row_number(totals.orderBy(*order_by).limit(k), *order_by)


def rank_by(measure_col: str, within: Sequence[str] = ()) -> Column:
    """Rank rows within each group by `measure_col` descending, leaving gaps after ties."""
    return (
        F.rank()
        .over(Window.partitionBy(*within).orderBy(desc(measure_col)))
        .cast("long")
    )


def top_ranked_per_group(
    totals: DataFrame,
    keys: Sequence[str],
    measure_col: str,
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows per group. Ties are kept, so a group may have more than `k` rows."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(measure_col)))
    ranked = totals.withColumn(output_col, rank).filter(col(output_col) <= k)
    return ranked.withColumn(output_col, col(output_col).cast("long"))


def with_pct_of_total(
    totals: DataFrame, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add `pct`: each row's `value_col` as a percentage of its group's sum in `totals`."""
    group_total = F.sum(value_col).over(Window.partitionBy(*within))
    return totals.withColumn("pct", try_divide(100.0 * col(value_col), group_total))


def value_range(df: DataFrame, column: str, pad: float = 0) -> DataFrame:
    """Return one row with the min and max of `column` padded by `pad`, or nulls if it is empty."""
    return df.agg(
        (F.min(column) - pad).alias("range_low"),
        (F.max(column) + pad).alias("range_high"),
    )


def hierarchy_totals(
    leaves: DataFrame, path: Sequence[str], value_col: str, measure_col: str
) -> DataFrame:
    """Roll up `value_col` at every `depth` of `path`, excluding the grand total.

    Each row also has the mean of `measure_col` weighted by `value_col`.
    """
    depth = len(path) - bit_count(grouping_id())
    weighted_sum = F.sum(col(value_col).cast("double") * col(measure_col))
    return (
        leaves.rollup(*path)
        .agg(
            depth.cast("long").alias("depth"),
            try_divide(weighted_sum, F.sum(value_col)).alias("weighted_mean"),
            F.sum(value_col).alias(value_col),
        )
        .filter("depth > 0")
        .select("depth", *path, value_col, "weighted_mean")
    )


def build_flow_nodes(
    links: DataFrame,
    source_col: str,
    target_col: str,
    value_col: str,
    order_by: Sequence[Column],
) -> DataFrame:
    """Build the node table: `node_id`, `label` and the sum of `value_col` over the node's links.

    Ids start at 0 and are assigned by first appearance: all sources sorted by `order_by`, then all
    targets. Null is a valid label, and a label used as both source and target gets a single id.
    """
    endpoints = _explode_link_endpoints(links, source_col, target_col, order_by).select(
        "node_id", "label", "row_no", value_col
    )
    return (
        endpoints.distinct()
        .groupBy("node_id", "label")
        .agg(F.sum(value_col).alias(value_col))
    )


def build_flow_edges(
    links: DataFrame, source_col: str, target_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add `source_id` and `target_id` to each link, matching the ids from `build_flow_nodes`."""
    return (
        _explode_link_endpoints(links, source_col, target_col, order_by)
        .groupBy("row_no", *links.columns)
        .agg(
            expr("min_by(node_id, side) AS source_id"),
            expr("max_by(node_id, side) AS target_id"),
        )
        .select("source_id", "target_id", *links.columns)
    )


def _explode_link_endpoints(
    links: DataFrame, source_col: str, target_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Explode each link into one row per endpoint, with its `side`, `label` and `node_id`."""
    return (
        with_row_number(links, *order_by)
        .select("*", posexplode(array(source_col, target_col)).alias("side", "label"))
        .selectExpr(
            "*", "min(struct(side, row_no)) OVER (PARTITION BY label) AS first_seen"
        )
        .selectExpr("*", "dense_rank() OVER (ORDER BY first_seen) - 1L AS node_id")
    )


def get_earliest_and_latest(
    df: DataFrame, time_col: str, since: DateTimeLike, seq_col: str
) -> DataFrame:
    """Return the earliest and latest rows on or after `since`, labelled by a leading `extreme`.

    Ties are broken by the lowest `seq_col`, which must be unique. The search reads only `time_col`
    and `seq_col`; the full rows are then fetched using predicate pushdown.
    """
    recent = filter_since(df, time_col, since)
    boundary_dfs = [
        recent.orderBy(direction(time_col), seq_col)
        .select(lit(label), seq_col)
        .limit(1)
        for label, direction in (("oldest", asc), ("newest", desc))
    ]
    seq_by_label = dict(boundary_dfs[0].union(boundary_dfs[1]).collect())
    label_exprs = (
        when(col(seq_col) == seq_by_label.get(label), label)
        for label in ("oldest", "newest")
    )
    extreme = explode(array_compact(array(*label_exprs))).alias("extreme")
    return recent.filter(col(seq_col).isin(*seq_by_label.values())).select(extreme, "*")
