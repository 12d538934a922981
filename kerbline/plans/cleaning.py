"""Clean staged text data: date filtering, numeric coercion, coordinates and place lookup."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

from kerbline.functions.coordinates import has_valid_coordinates
from kerbline.functions.numbers import coerce_float, coerce_int
from kerbline.functions.times import DateTimeLike
from kerbline.operators.columns import (
    cast_schema,
    drop_columns,
    filter_since,
    require_columns,
    with_columns_no_pushdown,
)
from kerbline.operators.containment import PolygonIndex
from kerbline.schemas import (
    CRASH_INTEGER_FIELDS,
    CRASH_TEXT_FIELDS,
    DROPPED_CRASH_FIELDS,
)

log = logging.getLogger(__name__)

_COORDINATES = ["latitude", "longitude"]
_RETAINED_VIOLATION_FIELDS = [
    "entry_seq",
    "address",
    "camera_id",
    "violation_date",
    "violations",
]


def clean_crashes(staged: DataFrame, since: DateTimeLike) -> DataFrame:
    """Filter to crashes on or after `since`, cast numeric columns and drop unused columns.

    Duplicates are kept, and unknown columns are passed through.
    """
    required_cols = [
        "crash_date",
        *CRASH_TEXT_FIELDS,
        *CRASH_INTEGER_FIELDS,
        *_COORDINATES,
    ]
    require_columns(staged, required_cols)
    target_types = {"crash_date": "timestamp_ntz"} | dict.fromkeys(
        CRASH_TEXT_FIELDS, "string"
    )
    projected = cast_schema(
        drop_columns(staged, ["load_date", *DROPPED_CRASH_FIELDS]), target_types
    )
    return _cast_and_prefix_fields(
        filter_since(projected, "crash_date", since), CRASH_INTEGER_FIELDS, "crash_"
    )


def clean_violations(staged: DataFrame, since: DateTimeLike) -> DataFrame:
    """Filter to violations on or after `since`, cast numeric columns and drop publisher fields."""
    required_cols = [*_RETAINED_VIOLATION_FIELDS, *_COORDINATES]
    projected = require_columns(staged, required_cols).select(
        *required_cols, *{"location"} & set(staged.columns)
    )
    return _cast_and_prefix_fields(
        filter_since(projected, "violation_date", since), ["violations"], "violation_"
    )


def _cast_and_prefix_fields(
    df: DataFrame, integer_cols: list[str], prefix: str
) -> DataFrame:
    """Cast numeric columns and prefix the position columns, whose names collide across feeds."""
    dtypes = dict(df.dtypes)
    cast_exprs = {
        name: zeroifnull(name) if dtypes[name] == "bigint" else coerce_int(name)
        for name in integer_cols
    }
    cast_exprs |= {name: coerce_float(name) for name in _COORDINATES}
    rename_map = {name: prefix + name for name in [*_COORDINATES, "location"]}
    return df.withColumns(cast_exprs).withColumnsRenamed(rename_map)


def log_shape(df: DataFrame, label: str) -> DataFrame:
    """Log the row count and column names for a dry run, and return `df` unchanged."""
    log.info("%s: %d rows with columns %s", label, df.count(), ", ".join(df.columns))
    return df


def with_position(staged: DataFrame) -> DataFrame:
    """Cast `longitude` and `latitude` to double, defaulting non-numeric values to 0."""
    return with_columns_no_pushdown(
        staged, {name: coerce_float(name) for name in _COORDINATES}
    )


def filter_valid_positions(staged: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and the position from the staged rows that have valid coordinates."""
    return with_position(staged.selectExpr(*columns, *_COORDINATES)).filter(
        has_valid_coordinates()
    )


def with_place(staged: DataFrame, areas: PolygonIndex, *columns: str) -> DataFrame:
    """Select `columns` and the position from all staged rows, adding `poly_seq` and `place`."""
    return areas.locate(
        with_position(staged.selectExpr(*columns, *_COORDINATES)), seq="poly_seq"
    )
