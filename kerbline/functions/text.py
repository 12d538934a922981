"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, concat, expr, lit, nvl, raise_error

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so it can contain dots, spaces and quotes."""
    return "`" + name.replace("`", "``") + "`"


def safe_name(name: str) -> str:
    """Sanitize a source column name so `${...}` does not trigger SQL variable substitution."""
    return name.replace("${", "$_{")


def text_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_filled(*columns: str) -> Column:
    """Return true if all the string columns are non-null and non-empty. Never returns null."""
    return expr(
        " AND ".join(f"{c} IS NOT NULL AND {c} != ''" for c in map(quoted, columns))
    )


def strip_label(column: str | Column) -> Column:
    """Trim leading and trailing spaces and non-breaking spaces."""
    return btrim(column, lit(" " + NO_BREAK_SPACE))


def require_parsed(parsed: Column, column: str, expected: str) -> Column:
    """Return `parsed`, or raise an error showing the raw value of `column` if `parsed` is null."""
    message = concat(
        lit(f"{column} is not {expected}: "), nvl(quoted(column), lit("null"))
    )
    return coalesce(parsed, raise_error(message))
