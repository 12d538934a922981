"""Row filters and column-level transformations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, desc, explode, map_filter, map_keys, struct

from kerbline.functions.text import quoted, safe_name
from kerbline.functions.times import DateTimeLike, timestamp_ntz_literal

# Default limit on generated columns. Less frequent fields beyond it go into `OTHER_FIELDS`.
MAX_COLUMNS = 1_000
OTHER_FIELDS = "other_fields"


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnsError` listing every missing column."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnsError(f"Required columns are missing: {', '.join(missing)}")
    return df


def filter_since(df: DataFrame, column: str, start: DateTimeLike) -> DataFrame:
    """Keep rows with `column` at or after `start`. The predicate is pushed down to Parquet."""
    return df.filter(col(column) >= timestamp_ntz_literal(start))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns if present. Unlike Spark's `drop`, matching is case-sensitive."""
    to_drop = set(names)
    return df.selectExpr(*(quoted(name) for name in df.columns if name not in to_drop))


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to upper case."""
    return df.toDF(*(name.upper() for name in df.columns))


def prefix_collisions(
    left: DataFrame,
    right: DataFrame,
    left_prefix: str,
    right_prefix: str,
    keep: Iterable[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Prefix the column names that appear in both DataFrames, except those in `keep`."""
    shared = sorted(set(left.columns) & set(right.columns) - set(keep))
    return (
        left.withColumnsRenamed({name: left_prefix + name for name in shared}),
        right.withColumnsRenamed({name: right_prefix + name for name in shared}),
    )


def cast_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns, all of which must exist, and pass the others through."""
    current_types = dict(require_columns(df, types).dtypes)
    casts = {
        name: col(quoted(name)).cast(target_type)
        for name, target_type in types.items()
        if current_types[name] != target_type
    }
    return df.withColumns(casts) if casts else df


def array_to_columns(df: DataFrame, array_col: str, names: Sequence[str]) -> DataFrame:
    """Replace an array with one column per name. Missing elements are null; extras are dropped."""
    other_cols = [quoted(name) for name in df.columns if name != array_col]
    elements = [
        f"get({quoted(array_col)}, {i}) AS {quoted(name)}"
        for i, name in enumerate(names)
    ]
    return df.selectExpr(*other_cols, *elements)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but blocks predicate pushdown through expensive expressions.

    Catalyst inlines a projected expression into every predicate that references it. It cannot do
    so through a generator, so a one-row `inline` ensures each expression is evaluated once per row.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    other_cols = [quoted(name) for name in df.columns if name not in columns]
    return df.withColumn("_once", values).selectExpr(
        *other_cols, "inline(array(_once))"
    )


def select_most_used_columns(
    usage_df: DataFrame, usage_col: str, max_columns: int
) -> tuple[list[Row], bool]:
    """Return the top rows by `usage_col`, sorted by `column_name`, and whether all rows fit."""
    rows = usage_df.orderBy(desc(usage_col), "column_name").take(max_columns + 1)
    return (
        sorted(rows[:max_columns], key=lambda row: row.column_name),
        len(rows) <= max_columns,
    )


def map_to_columns(
    df: DataFrame, column: str, max_columns: int = MAX_COLUMNS
) -> list[tuple[str, Column]]:
    """Return a (name, column) pair for each of a map's `max_columns` most frequent keys.

    If any keys remain, they are appended as a single `OTHER_FIELDS` map.
    """
    fields = col(column)
    keys = df.select(explode(map_keys(fields)).alias("column_name"))
    top_keys, all_fit = select_most_used_columns(
        keys.groupBy("column_name").count(), "count", max_columns
    )
    names = [name for name, _ in top_keys]
    columns = [(name, fields[name]) for name in names]
    return (
        columns if all_fit else [*columns, (OTHER_FIELDS, drop_map_keys(fields, names))]
    )


def drop_map_keys(map_col: Column, keys: Iterable[str]) -> Column:
    """Return the map with the given keys removed."""
    return map_filter(map_col, lambda key, _: ~key.isin(list(keys)))


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Add numeric suffixes to duplicate names, comparing case-insensitively as Spark does."""
    unique_names: dict[str, str] = {}
    for name in map(safe_name, names):
        candidates = (name if n == 1 else f"{name}_{n}" for n in count(1))
        available = next(c for c in candidates if c and c.lower() not in unique_names)
        unique_names[available.lower()] = available
    return list(unique_names.values())
