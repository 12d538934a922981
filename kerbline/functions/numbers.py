"""Column expressions for parsing numbers from strings.

A valid number is a finite, optionally signed ASCII decimal with an optional exponent, ignoring
surrounding spaces. Spark's own casts are more permissive (`1d`, `NaN`, `0x1p3`, tabs), so every
cast here also validates the characters. Results do not depend on the session's ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, zeroifnull

from kerbline.functions.text import require_parsed, quoted

_INTEGER = r"r'\A *[+-]?[0-9]++ *\z'"
_PLAIN_DECIMAL = r"r'\A *[+-]?[0-9]++\.?[0-9]*+ *\z'"
_NUMBER_CHARACTERS = r"r'\A[-+.0-9eE ]++\z'"


def _cast_to_string_sql(column: str) -> str:
    return f"cast({quoted(column)} AS string)"


def _parse_number_sql(column: str) -> str:
    value = f"try_cast({_cast_to_string_sql(column)} AS double)"
    is_number = f"abs({value}) < double('inf') AND {_cast_to_string_sql(column)} RLIKE {_NUMBER_CHARACTERS}"
    return f"if({is_number}, {value}, NULL)"


def try_number(column: str) -> Column:
    """Parse the column as a double, returning null for invalid values."""
    return expr(_parse_number_sql(column))


def try_integer(column: str) -> Column:
    """Parse optionally signed digits as a bigint, returning null if invalid or out of range."""
    text = _cast_to_string_sql(column)
    return expr(
        f"CASE WHEN {text} RLIKE {_INTEGER} THEN try_cast({text} AS bigint) END"
    )


def try_truncated(column: str) -> Column:
    """Parse a number and truncate it toward zero, returning null if invalid or out of bigint range.

    Without an exponent, the integer part is parsed directly to avoid losing precision.
    """
    text = _cast_to_string_sql(column)
    return expr(f"""CASE
        WHEN {text} RLIKE {_PLAIN_DECIMAL} THEN try_cast(substring_index({text}, '.', 1) AS bigint)
        WHEN {text} RLIKE {_NUMBER_CHARACTERS} THEN try_cast(try_cast({text} AS double) AS bigint)
    END""")


def coerce_float(column: str) -> Column:
    """Coerce the column to a double, defaulting to 0 for invalid values."""
    return expr(f"coalesce({_parse_number_sql(column)}, 0D)")


def coerce_int(column: str) -> Column:
    """Coerce the column to a bigint, truncating fractions and defaulting to 0 if invalid."""
    return zeroifnull(try_truncated(column))


def parse_int_strict(column: str) -> Column:
    """Parse the column as a bigint, failing the job on null, empty or non-integer values."""
    return require_parsed(try_integer(column), column, "an integer")


def sorted_array_median(column: str) -> Column:
    """Return the exact median of a sorted array, or null if it is empty."""
    values = quoted(column)
    lower = f"int((size({values}) - 1) div 2)"
    upper = f"int(size({values}) div 2)"
    return expr(f"get({values}, {lower}) / 2D + get({values}, {upper}) / 2D")
