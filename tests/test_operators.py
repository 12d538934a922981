"""Tests for column reshaping, ordering, pairing, summaries, salted joins and connected components."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, spark_partition_id

from kerbline.operators import columns, ordering, summaries
from kerbline.operators.components import connected_components
from kerbline.operators.pairing import join_positional
from kerbline.operators.skew import salted_join
from tests.builders import parse_timestamp, table
from tests.compare import assert_same_rows, rows_of
from tests.conftest import configured


def test_column_reshaping(spark):
    df = table(spark, "id int, `a.b` string, Name string", [(1, "2", "x")])
    assert columns.drop_columns(df, ["name", "id", "absent"]).columns == ["a.b", "Name"]
    assert columns.uppercase_columns(df).columns == ["ID", "A.B", "NAME"]
    assert rows_of(columns.cast_schema(df, {"a.b": "bigint"})) == [(1, 2, "x")]
    left_df, right_df = columns.prefix_collisions(
        df, df.drop("Name"), "l_", "r_", keep=["id"]
    )
    assert (left_df.columns, right_df.columns) == (
        ["id", "l_a.b", "Name"],
        ["id", "r_a.b"],
    )
    with pytest.raises(columns.MissingColumnsError, match="name, absent"):
        columns.cast_schema(df, {"name": "string", "absent": "string"})


def test_array_to_columns_maps_elements_by_position(spark):
    df = table(spark, "cells array<string>", [(["a"],), (["a", "b", "c"],), (None,)])
    result_df = columns.array_to_columns(df, "cells", ["first", "second"])
    assert rows_of(result_df) == [("a", None), ("a", "b"), (None, None)]


def make_skewed_rows(num_rows: int) -> list[tuple]:
    """Build (key, time, seq, value) rows with two hot keys (one null), tied times and wide gaps."""
    rng = random.Random(0)
    timestamps = [
        parse_timestamp("2023-03-12 02:30:00.000123"),
        parse_timestamp("2023-03-12 02:30:00.000124"),
        parse_timestamp("2024-01-01"),
    ]
    keys = ["hot", None, "", *map(str, range(40))]
    return [
        (
            *rng.choices(keys, [60, 30] + [1] * 41),
            rng.choice(timestamps),
            seq,
            rng.randint(-5, 5),
        )
        for seq in rng.sample(range(-(2**61), 2**61), num_rows)
    ]


def test_ordering_operators_match_sorted_reference(spark, either_scale):
    data = make_skewed_rows(900)
    df = table(spark, "key string, time timestamp_ntz, seq bigint, value bigint", data)
    keys, order_by = ["key"], ["time", "seq"]
    df = ordering.with_group_position(df, keys, order_by)
    df = ordering.with_preceding_sum(df, keys, order_by, "value", "total")
    df = ordering.with_previous_value(df, keys, order_by, col("seq"), "previous")

    expected, state = [], {}
    for key, time, seq, value in sorted(data, key=lambda row: row[1:]):
        position, total, previous = state.get(key, (0, 0, None))
        expected.append((key, time, seq, value, position, total, previous))
        state[key] = position + 1, total + value, seq
    assert_same_rows(df, expected)


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[-1] for row in rows_of(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def test_hot_key_is_distributed_across_partitions(spark, tight_limits):
    df = spark.range(8000).selectExpr("id", "if(id % 100 = 0, id, -1) AS key")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            largest_task_share(ordering.with_group_position(df, ["key"], ["id"])) < 0.33
        )
        assert (
            largest_task_share(salted_join(df, df.groupBy("key").count(), ["key"]))
            < 0.33
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tight_limits, how):
    df = table(
        spark,
        "key string, seq bigint",
        [(row[0], row[2]) for row in make_skewed_rows(300)],
    )
    lookup_df = table(
        spark, "key string, n int", [("hot", 1), ("hot", 2), (None, 3), ("7", 4)]
    )
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


days = st.lists(st.sampled_from([1, 1, 1, 2, 3, None]), min_size=60, max_size=120)


@given(days, days)
def test_positional_join_pairs_rows_in_order_within_each_day(
    spark, either_scale, left_days, right_days
):
    left_df = table(spark, "a int, day int", enumerate(left_days))
    right_df = table(spark, "b int, day int", enumerate(right_days))
    expected = []
    for left_id, day in enumerate(left_days):
        position = None if day is None else left_days[:left_id].count(day)
        right_ids = dict(
            enumerate(i for i, right_day in enumerate(right_days) if right_day == day)
        )
        expected.append((day, position, left_id, right_ids.get(position)))
    pairs_df = join_positional(left_df, right_df, "day", "a", "b")
    assert_same_rows(pairs_df.select("day", "position", "a", "b"), expected)


def test_range_partitions_are_balanced_and_do_not_overlap(spark):
    df = spark.range(8000).selectExpr("if(id % 3 = 0, 50, id % 100) AS time", "id")
    partitioned_df = ordering.repartition_by_range(df, ["time", "id"]).select(
        "*", spark_partition_id()
    )
    partition_ids = [
        partition_id for _, _, partition_id in sorted(rows_of(partitioned_df))
    ]
    assert partition_ids == sorted(partition_ids) and len(partition_ids) == 8000
    assert max(Counter(partition_ids).values()) < 2 * len(partition_ids) / len(
        set(partition_ids)
    )


def test_split_into_ranges_preserves_order_and_all_rows(spark):
    range_dfs = ordering.split_into_ranges(spark.range(100), "id", 3)
    assert [row for df in range_dfs for row in sorted(rows_of(df))] == [
        (i,) for i in range(100)
    ]
    assert [
        df.count() for df in ordering.split_into_ranges(spark.range(0), "id", 2)
    ] == [0, 0]


def test_connected_components_of_chains_stars_and_cycles(spark, either_scale):
    nodes = random.Random(3).sample(range(-500, 500), 260)
    chain = nodes[:150]
    star = nodes[150:250]
    cycle = nodes[250:259]
    edges = [*zip(chain, chain[1:]), *((leaf, star[0]) for leaf in star)]
    edges += [
        *zip(cycle, cycle[1:] + cycle[:1]),
        (cycle[1], cycle[0]),
        (nodes[-1], nodes[-1]),
    ]
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, cycle)
        for node in component
    ]
    assert_same_rows(
        connected_components(table(spark, "a bigint, b bigint", edges)), expected
    )


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(table(spark, "a bigint, b bigint", [])).isEmpty()


@pytest.fixture
def totals(spark):
    rows = [("a", "x", 6), ("a", None, 2), ("a", "a", 2), ("b", "x", 2), ("b", "É", 1)]
    return table(spark, "kind string, place string, n bigint", rows)


def test_top_k_breaks_ties_by_label_with_nulls_last(totals):
    top_df = summaries.top_k(totals, "n", 3, ["place"])
    assert rows_of(top_df) == [(1, "a", "x", 6), (2, "a", "a", 2), (3, "b", "x", 2)]


def test_top_ranked_per_group_keeps_ties(totals):
    top_df = summaries.top_ranked_per_group(
        totals.filter("kind = 'a'"), ["kind"], "n", 2
    )
    assert_same_rows(top_df.select("place", "rank"), [("x", 1), (None, 2), ("a", 2)])


def test_hierarchy_totals_distinguish_null_leaf_from_subtotal(totals):
    levels_df = summaries.hierarchy_totals(totals, ["kind", "place"], "n", "n")
    expected = [
        (1, "a", None, 10, 4.4),
        (2, "a", None, 2, 2.0),
        (1, "b", None, 3, 5 / 3),
    ]
    assert_same_rows(levels_df.filter("place IS NULL"), expected)


def test_flow_source_and_target_labels_share_node_ids(totals):
    order_by = [asc("kind"), desc("n"), asc_nulls_last("place")]
    expected_nodes = [(0, "a", 10), (1, "b", 3), (2, "x", 8), (3, None, 2), (4, "É", 1)]
    assert_same_rows(
        summaries.build_flow_nodes(totals, "kind", "place", "n", order_by),
        expected_nodes,
    )
    edges_df = summaries.build_flow_edges(totals, "kind", "place", order_by).select(
        "source_id", "target_id"
    )
    assert_same_rows(edges_df, [(0, 2), (0, 3), (0, 0), (1, 2), (1, 4)])


def test_empty_range_and_pct_of_zero_total_are_null(totals):
    assert rows_of(summaries.value_range(totals, "n", pad=5)) == [(-4, 11)]
    assert rows_of(summaries.value_range(totals.limit(0), "n")) == [(None, None)]
    pct_df = summaries.with_pct_of_total(totals.selectExpr("0 AS n"), "n")
    assert set(rows_of(pct_df)) == {(0, None)}


def test_earliest_and_latest_break_ties_by_arrival_order(spark):
    timestamps = [
        "2023-12-31 23:59:59",
        "2024-01-01",
        "2024-01-01",
        "2024-05-05",
        "2024-05-05",
    ]
    df = table(
        spark,
        "seq int, time timestamp_ntz",
        enumerate([*map(parse_timestamp, timestamps), None]),
    )
    extremes_df = summaries.get_earliest_and_latest(df, "time", "2024-01-01", "seq")
    assert_same_rows(
        extremes_df.select("extreme", "seq"), [("oldest", 1), ("newest", 3)]
    )
    assert summaries.get_earliest_and_latest(df, "time", "2025-01-01", "seq").isEmpty()
