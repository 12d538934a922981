"""Timestamp parsing and date part expressions.

Feed timestamps have no time zone. They stay `timestamp_ntz` throughout, so values in a DST
transition are preserved as written and results do not depend on the session time zone or locale.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, regexp_replace, rpad, trunc

from kerbline.functions.text import require_parsed, quoted

DateTimeLike = str | dt.date | dt.datetime

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_YEAR = r"(?!0000)\d{4}"
_MINUTES_SECONDS = r"[0-5]?\d:[0-5]?\d"
_US_TIME = rf"r'\A(\d\d?)/(\d\d?)/({_YEAR}) (1[0-2]|0?[1-9]):({_MINUTES_SECONDS}) [AaPp][Mm]\z'"
_ISO_TIME = rf"r'\A{_YEAR}-\d\d?-\d\d?T(?:2[0-3]|[01]?\d):{_MINUTES_SECONDS}\z'"


def as_datetime(value: DateTimeLike) -> dt.datetime:
    """Convert a date, naive datetime or ISO string to a naive datetime."""
    parsed = dt.datetime.fromisoformat(str(value))
    if parsed.tzinfo is not None:
        raise ValueError(f"Times have no zone here, but got {value}.")
    return parsed


def to_iso_string(value: DateTimeLike) -> str:
    """Format a date or timestamp as a canonical ISO 8601 string."""
    return as_datetime(value).isoformat()


def timestamp_ntz_literal(value: DateTimeLike) -> Column:
    """Build a `timestamp_ntz` literal. `F.lit` would apply the session time zone to a datetime."""
    return expr(f"TIMESTAMP_NTZ '{to_iso_string(value)}'")


def try_us_timestamp(column: str) -> Column:
    """Parse a timestamp like `01/31/2023 05:00:00 PM`, returning null for invalid values.

    Zero-padding is optional and AM/PM is case-insensitive.
    """
    text = quoted(column)
    hours_to_add = f"if(endswith(lower({text}), 'pm'), 12, 0) - if(contains({text}, ' 12:'), 12, 0)"
    return expr(f"""
        CASE WHEN {text} RLIKE {_US_TIME}
             THEN try_cast(regexp_replace({text}, {_US_TIME}, '$3-$1-$2 $4:$5') AS timestamp_ntz)
                  + make_dt_interval(0, {hours_to_add})
        END""")


def try_iso_timestamp(column: str) -> Column:
    """Parse a timestamp like `2023-01-31T17:00:00`, returning null for invalid values.

    Zero-padding is optional. Fractional seconds and time zones are not accepted.
    """
    text = quoted(column)
    return expr(
        f"CASE WHEN {text} RLIKE {_ISO_TIME} THEN try_cast({text} AS timestamp_ntz) END"
    )


def parse_us_timestamp(column: str) -> Column:
    """Parse like `try_us_timestamp`, but fail the job on null or invalid values."""
    return require_parsed(try_us_timestamp(column), column, "a month/day/year time")


def parse_iso_timestamp(column: str) -> Column:
    """Parse like `try_iso_timestamp`, but fail the job on null or invalid values."""
    return require_parsed(try_iso_timestamp(column), column, "an ISO time")


def try_leading_date(text: Column) -> Column:
    """Parse a leading month/day/year or ISO date, returning null if there is none."""
    return regexp_replace(text, r"\A(\d\d?)/(\d\d?)/(\d{4})", "$3-$1-$2").try_cast(
        "date"
    )


def day_of(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return expr(f"cast({quoted(column)} AS date)")


def is_on_dates(column: str, dates: Iterable[dt.date]) -> Column:
    """Return true if a timestamp or date falls on one of `dates`."""
    date_literals = ", ".join(f"DATE '{date.isoformat()}'" for date in dates)
    return expr(
        f"cast({quoted(column)} AS date) IN ({date_literals})"
        if date_literals
        else "false"
    )


def month_of(column: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(day_of(column), "month")


def weekday_no(column: str) -> Column:
    """Return the ISO day of the week, from 1 for Monday to 7 for Sunday."""
    return expr(f"weekday(cast({quoted(column)} AS date)) + 1L")


def weekday_name(day_of_week: Column, padded: bool = False) -> Column:
    """Return the English name for a `weekday_no`, optionally right-padded to the longest name."""
    name = get(expr(f"array{WEEKDAYS}"), day_of_week.cast("int") - 1)
    return rpad(name, max(map(len, WEEKDAYS)), " ") if padded else name
