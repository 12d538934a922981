"""Data skew handling: hot key detection and salted joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from kerbline.functions.text import quoted
from kerbline.session import (
    get_max_broadcast_rows,
    get_shuffle_partitions,
    get_max_task_rows,
)

_SAMPLES_PER_TASK = 100
_MAX_SALTS = 1024
_MAX_HOT_GROUPS = 10_000


@dataclass(frozen=True)
class HotGroups:
    """A membership predicate and estimated row counts for a DataFrame's largest groups."""

    member: Column
    sizes: list[int]


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroups | None:
    """Sample `df` to find groups that exceed the per-task row limit. Return None if none do.

    At most `_MAX_HOT_GROUPS` are reported, since any further group is a small fraction of the data.
    Callers use the estimate only for load balancing, so it never affects results.
    """
    spark = df.sparkSession
    max_task_rows = get_max_task_rows(spark)
    fraction = min(1.0, _SAMPLES_PER_TASK / max_task_rows)
    key_hash_sql = f"xxhash64({', '.join(map(quoted, keys)) or 0})"
    hot_key_counts = (
        df.selectExpr(f"{key_hash_sql} AS key_hash")
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .count()
        .filter(f"count > {max_task_rows * fraction}")
        .orderBy(desc("count"))
        .take(_MAX_HOT_GROUPS)
    )
    if not hot_key_counts:
        return None
    hashes = ", ".join(f"{row.key_hash}L" for row in hot_key_counts)
    sizes = [math.ceil(row["count"] / fraction) for row in hot_key_counts]
    return HotGroups(expr(f"{key_hash_sql} IN ({hashes})"), sizes)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_rows: int | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join, salting hot keys of `df` to mitigate skew.

    Adaptive query execution cannot split a skewed partition when the other side is an aggregate on
    the same keys, which is the common case here. Instead, rows with a hot key are salted with a
    hash of their content, which is deterministic across task retries, and only the hot keys of
    `lookup` are replicated per salt. `df` should include a column that distinguishes its rows, such
    as the ingestion sequence number.

    `lookup_rows` is a known upper bound on the row count of `lookup`. If it is within the broadcast
    limit, `lookup` is broadcast to avoid a shuffle. Semi and anti joins accept an additional
    `condition`.
    """

    def join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        if condition is None:
            return left.join(right, list(on), how)
        renamed = right.withColumnsRenamed({key: f"_same_{key}" for key in on})
        return left.join(
            renamed, [*(col(k) == col(f"_same_{k}") for k in on), condition], how
        )

    if lookup_rows is not None and lookup_rows <= get_max_broadcast_rows(
        df.sparkSession
    ):
        return join(df, broadcast(lookup), keys)
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"The keys {', '.join(keys)} must have the same types on both sides."
        )
    if lookup_rows is not None:
        # Force a sort-merge join: the optimizer can badly underestimate generated row counts.
        lookup = lookup.hint("merge")
    hot_groups = find_hot_groups(df, keys)
    if hot_groups is None:
        return join(df, lookup, keys)
    num_salts = min(4 * get_shuffle_partitions(df.sparkSession), _MAX_SALTS)
    hashable_cols = [quoted(name) for name, dtype in df.dtypes if "map<" not in dtype]
    salt = when(
        hot_groups.member, pmod(F.hash(*hashable_cols), lit(num_salts))
    ).otherwise(0)
    salt_values = sequence(lit(0), when(hot_groups.member, num_salts - 1).otherwise(0))
    salted_lookup = lookup.withColumn("_salt", explode(salt_values))
    return join(df.withColumn("_salt", salt), salted_lookup, [*keys, "_salt"]).drop(
        "_salt"
    )
