"""Positional join: match the nth row for a key to the nth row for that key in another DataFrame.

A match means only that both rows have the same position. It does not imply that they are related.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from kerbline.operators.ordering import with_group_position
from kerbline.session import run_concurrently


def join_positional(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_order: str,
    right_order: str,
    position_col: str = "position",
    largest: int | None = None,
) -> DataFrame:
    """Left-join on `key` and the 0-based position within the key, added as `position_col`.

    Each left row appears exactly once and each right row at most once. Null keys get a null
    position and never match. The join key is unique on both sides, so hot groups do not skew the
    join. Numbering and joining each need a shuffle, so for a wide table, pass only its keys and
    join the other columns back afterwards. `largest` is an optional upper bound on rows per key.
    """
    if position_col.lower() in map(str.lower, left.columns + right.columns):
        raise ValueError(
            f"The name {position_col} is taken; choose another for the position."
        )
    has_key = col(key).isNotNull()
    left, right = run_concurrently(
        left.sparkSession,
        lambda: with_group_position(left, [key], [left_order], position_col, largest),
        lambda: with_group_position(
            right.filter(has_key), [key], [right_order], position_col, largest
        ),
    )
    joined = left.join(right, [key, position_col], "left")
    return joined.withColumn(position_col, when(has_key, col(position_col)))
