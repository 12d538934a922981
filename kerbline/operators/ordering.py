"""Skew-tolerant window operations: row numbers, running totals and lag.

A standard window sorts each group in one task. Here, oversized groups are split into blocks of
consecutive rows. Each block is windowed independently, and the carry-over from preceding blocks
comes from a summary with one row per block. If no group is oversized, a standard window is used.

The `order` columns must uniquely identify rows within a group. Null keys form their own group.
Hot groups are detected by sampling, unless `largest`, an upper bound on group size, rules them out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    get,
    lag,
    lit,
    max_by,
    percentile_approx,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from kerbline.operators.skew import find_hot_groups
from kerbline.session import (
    broadcast_if_small,
    get_shuffle_partitions,
    get_max_task_rows,
)

_BLOCKS_PER_PARTITION = 8


def with_group_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str = "position",
    largest: int | None = None,
) -> DataFrame:
    """Add each row's 0-based position in its group."""
    blocks, window = _build_block_window(
        df, keys, order, F.count("*"), _preceding_sum, largest
    )
    position = row_number().over(window) - 1 + zeroifnull("_carried").cast("long")
    return blocks.withColumn(output_col, position).drop("_block", "_carried")


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    output_col: str,
    largest: int | None = None,
) -> DataFrame:
    """Add the sum of `value` over the preceding rows in each group, or 0 for the first row."""
    blocks, window = _build_block_window(
        df, keys, order, F.sum(value), _preceding_sum, largest
    )
    total = zeroifnull(_preceding_sum(col(value), window)) + zeroifnull("_carried")
    return blocks.withColumn(output_col, total).drop("_block", "_carried")


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
    largest: int | None = None,
) -> DataFrame:
    """Add the previous `value` in each group, or null for the first. `value` must be non-null."""
    last = max_by(value, struct(*order))
    blocks, window = _build_block_window(
        df, keys, order, last, _previous_value, largest
    )
    previous = coalesce(_previous_value(value, window), "_carried")
    return blocks.withColumn(output_col, previous).drop("_block", "_carried")


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: str | Column
) -> DataFrame:
    """Keep the first row of each group.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles one row per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def repartition_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Like `repartitionByRange`, but its sampling pass reads only the `order` columns."""
    spark = df.sparkSession
    row_count = max(df.count(), 1)
    parallelism = max(
        spark.sparkContext.defaultParallelism, row_count // get_max_task_rows(spark)
    )
    num_partitions = min(parallelism, get_shuffle_partitions(spark))
    fraction = min(1.0, 4 * _BLOCKS_PER_PARTITION * num_partitions / row_count)
    blocks, num_splits = _with_block_id(df, lit(True), order, fraction)
    partition_id = expr(f"int(_block * {num_partitions}L div {num_splits + 1})")
    return blocks.repartitionById(num_partitions, partition_id).drop("_block")


def split_into_ranges(df: DataFrame, order: str, num_ranges: int) -> list[DataFrame]:
    """Split `df` into `num_ranges` consecutive, similarly sized ranges of a non-null column."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    splits = (
        df.agg(percentile_approx(order, quantiles, 1000)).first()[0]
        if quantiles
        else []
    )
    above_split = (
        [col(order) > split for split in splits]
        if splits
        else [lit(False)] * (num_ranges - 1)
    )
    bounds = pairwise([lit(True), *above_split, lit(False)])
    return [
        df.filter(above_lower & ~above_upper) for above_lower, above_upper in bounds
    ]


def _preceding_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _previous_value(value: Column, window: WindowSpec) -> Column:
    return lag(value).over(window)


def _build_block_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_agg: Column,
    carry_fn: Callable[[Column, WindowSpec], Column],
    largest: int | None,
) -> tuple[DataFrame, WindowSpec]:
    """Return `df` with the carry-over from preceding blocks as `_carried`, and a per-block window.

    `block_agg` aggregates one block, and `carry_fn` combines the aggregates of preceding blocks.
    """
    all_fit = largest is not None and largest <= get_max_task_rows(df.sparkSession)
    hot = None if all_fit else find_hot_groups(df, keys)
    if hot is None:
        return df.withColumn("_carried", lit(None)), Window.partitionBy(*keys).orderBy(
            *order
        )

    # All hot groups share the split points, so the largest group determines how many are needed.
    spark = df.sparkSession
    num_tasks = max(
        get_shuffle_partitions(spark), max(hot.sizes) // get_max_task_rows(spark)
    )
    target_blocks = _BLOCKS_PER_PARTITION * num_tasks
    blocks, num_splits = _with_block_id(
        df, hot.member, order, min(1.0, target_blocks / sum(hot.sizes))
    )
    block_keys = [*keys, "_block"]
    carried = (
        blocks.filter(hot.member)
        .groupBy(*block_keys)
        .agg(block_agg.alias("_summary"))
        .select(
            *(col(name).alias(f"_of_{name}") for name in block_keys),
            carry_fn(
                col("_summary"), Window.partitionBy(*keys).orderBy("_block")
            ).alias("_carried"),
        )
    )
    same_block = [col(name).eqNullSafe(col(f"_of_{name}")) for name in block_keys]
    carried = broadcast_if_small(carried, len(hot.sizes) * (num_splits + 1))
    blocks = blocks.join(carried, same_block, "left").drop(
        *(f"_of_{name}" for name in block_keys)
    )
    return blocks, Window.partitionBy(*block_keys).orderBy(*order)


def _with_block_id(
    df: DataFrame, is_hot: Column, order: Sequence[str], fraction: float
) -> tuple[DataFrame, int]:
    """Return `df` with `_block`, increasing with `order` in hot groups, and the split point count.

    Split points are sampled once and embedded in the plan, so they are identical across tasks and
    retries. They are passed as JSON because Python literals would add a time zone to TIMESTAMP_NTZ
    values. The binary search uses `aggregate`, so the plan does not grow with their number.
    """
    key = struct(*order) if len(order) > 1 else col(order[0])
    sample = df.filter(is_hot).select(*order).sample(fraction, seed=0)
    splits_df = sample.agg(collect_list(key).alias("cuts"))
    splits_json, count = splits_df.selectExpr("to_json(cuts)", "size(cuts)").first()
    splits = sort_array(from_json(lit(splits_json), splits_df.schema["cuts"].dataType))

    def advance(block: Column, step: Column) -> Column:
        return when(get(splits, block + step - 1) <= key, block + step).otherwise(block)

    steps = lit([2**power for power in reversed(range(count.bit_length()))]).cast(
        "array<int>"
    )
    return (
        df.withColumn("_block", when(is_hot, aggregate(steps, lit(0), advance))),
        count,
    )
