"""Split a wide DataFrame by key membership while shuffling as few rows as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from kerbline.functions.text import quoted
from kerbline.session import get_max_broadcast_rows

_BITS_PER_KEY = 3


def split_by_keys(
    df: DataFrame, keys: DataFrame, key: str, size: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (matched, unmatched) rows by whether `key` is in `keys`.

    `size` is an upper bound on the row count of `keys`. If the keys are too large to broadcast, a
    blocked Bloom filter is broadcast instead, with as many 64-bit masks as the limit allows. Rows
    it rejects cannot match and are not shuffled. The rest go through an exact join, so false
    positives do not affect the result. The key must have the same type on both sides.
    """

    def join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        return left.join(right, key, how).select(columns)

    columns = list(map(quoted, df.columns))
    keys = keys.select(key)
    limit = get_max_broadcast_rows(df.sparkSession)
    if not size:
        return df.limit(0), df
    if size <= limit:
        keys = broadcast(keys)
        return join(df, keys, "left_semi"), join(df, keys, "left_anti")
    if df.select(key).dtypes != keys.dtypes:
        raise TypeError(f"The key {key} must have the same type on both sides.")
    slot = expr(f"pmod(xxhash64({quoted(key)}), {max(limit, 1)})")
    bits = " | ".join(
        f"shiftleft(1L, hash({quoted(key)}, {n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    bloom_filter = keys.groupBy(slot.alias("_slot")).agg(
        expr(f"bit_or({bits}) AS _mask")
    )
    probed = df.join(broadcast(bloom_filter), slot == col("_slot"), "left")
    may_match = expr(f"(({bits}) & ~nvl(_mask, 0L)) = 0")
    candidates, unmatched = (
        probed.filter(cond).select(columns) for cond in (may_match, ~may_match)
    )
    keys = keys.hint("merge")
    return join(candidates, keys, "left_semi"), unmatched.union(
        join(candidates, keys, "left_anti")
    )
