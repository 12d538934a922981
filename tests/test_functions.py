"""Tests for the numeric, time, coordinate and text functions. Malformed inputs are synthetic."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from kerbline.functions import coordinates, numbers, text, times
from tests.brute_force import great_circle_metres
from tests.builders import parse_timestamp, day, table
from tests.compare import rows_of
from tests.conftest import configured

INVALID_NUMBERS = [
    *(
        None,
        "",
        " ",
        "abc",
        "NaN",
        "Infinity",
        "inf",
        "1,000",
        "1d",
        "2f",
        "0x1p3",
        "３",
        "\t1",
    ),
    *("1\n", "1e999", "1e", "e5", ".", "-", "+-1", "1 2", "1.2.3", "1-2", "1_000"),
]


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = table(spark, f"value {data_type}", [(value,) for value in values]).coalesce(1)
    return [result for (result,) in rows_of(df.select(column_fn("value")))]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_numeric_coercion(spark, ansi):
    cases = {
        "30": (30, 30.0),
        "3.7": (3, 3.7),
        "-3.7": (-3, -3.7),
        "1e3": (1000, 1000.0),
        "-25E-1": (-2, -2.5),
        " +2 ": (2, 2.0),
        ".5": (0, 0.5),
        "5.": (5, 5.0),
        "0.99999999999999999999": (0, 1.0),
        "9007199254740993.5": (9007199254740993, 9007199254740994.0),
        "9223372036854775807": (2**63 - 1, 2.0**63),
        "-9223372036854775808": (-(2**63), -(2.0**63)),
        "9223372036854775808": (0, 2.0**63),
        "1e19": (0, 1e19),
    } | dict.fromkeys(INVALID_NUMBERS, (0, 0.0))
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        integers = evaluate(spark, numbers.coerce_int, cases)
        doubles = evaluate(spark, numbers.coerce_float, cases)
        assert set(evaluate(spark, numbers.try_truncated, INVALID_NUMBERS)) == {None}
    assert dict(zip(cases, zip(integers, doubles))) == cases


def test_strict_integer_parsing(spark):
    assert evaluate(spark, numbers.parse_int_strict, ["30", " -5 ", "+007"]) == [
        30,
        -5,
        7,
    ]
    invalid_values = ["3.7", "3.0", "1e3", "9223372036854775808", *INVALID_NUMBERS]
    assert set(evaluate(spark, numbers.try_integer, invalid_values)) == {None}


def test_us_timestamp_parsing(spark):
    cases = {
        "01/02/2023 12:05:00 AM": parse_timestamp("2023-01-02 00:05"),
        "1/2/2023 1:5:0 pm": parse_timestamp("2023-01-02 13:05"),
        "12/12/2023 12:12:12 Pm": parse_timestamp("2023-12-12 12:12:12"),
        "03/12/2023 02:30:00 AM": parse_timestamp("2023-03-12 02:30"),
        "02/29/2024 11:59:59 PM": parse_timestamp("2024-02-29 23:59:59"),
    }
    invalid_values = [
        None,
        "",
        "02/29/2023 01:00:00 AM",
        "13/01/2023 01:00:00 AM",
        "1/2/23 01:00:00 AM",
    ]
    invalid_values += [
        "1/2/2023 00:30:00 AM",
        "1/2/2023 13:00:00 PM",
        "1/2/2023 1:00:60 AM",
    ]
    invalid_values += [
        "1/2/2023 1:00:00",
        " 1/2/2023 1:00:00 AM",
        "1/2/2023 1:00:00 AM\n",
    ]
    cases |= dict.fromkeys(invalid_values)
    assert evaluate(spark, times.try_us_timestamp, cases) == list(cases.values())


def test_iso_timestamp_parsing(spark):
    cases = {
        "2023-03-12T02:30:00": parse_timestamp("2023-03-12 02:30"),
        "2023-1-2T3:4:5": parse_timestamp("2023-01-02 03:04:05"),
    }
    invalid_values = [
        None,
        "2023-01-02T00:00:00.000",
        "2023-01-02T00:00:00Z",
        "2023-01-02 00:00:00",
    ]
    invalid_values += [
        "2023-01-02",
        "2023-02-30T00:00:00",
        "2023-01-02T24:00:00",
        "0000-01-01T00:00:00",
    ]
    cases |= dict.fromkeys(invalid_values)
    assert evaluate(spark, times.try_iso_timestamp, cases) == list(cases.values())


@given(st.lists(st.datetimes(dt.datetime(1000, 1, 1)), min_size=50, max_size=50))
def test_timestamp_string_round_trip(spark, timestamps):
    timestamps = [ts.replace(microsecond=0) for ts in timestamps]
    us_strings = [ts.strftime("%m/%d/%Y %I:%M:%S %p") for ts in timestamps]
    assert evaluate(spark, times.parse_us_timestamp, us_strings) == timestamps
    assert (
        evaluate(
            spark, times.parse_iso_timestamp, [ts.isoformat() for ts in timestamps]
        )
        == timestamps
    )


@pytest.mark.parametrize("value", [None, "3.7"])
@pytest.mark.parametrize(
    "parse",
    [numbers.parse_int_strict, times.parse_us_timestamp, times.parse_iso_timestamp],
)
def test_strict_parser_errors_include_invalid_value(spark, parse, value):
    with pytest.raises(PySparkException, match=f"value is not .*: {value or 'null'}"):
        table(spark, "value string", [(value,)]).select(parse("value")).collect()


def test_date_part_extraction(spark):
    timestamps = [
        parse_timestamp("2023-03-12 23:59:59"),
        parse_timestamp("2023-03-13 00:00"),
        None,
    ]

    def extract(column_fn):
        return evaluate(spark, column_fn, timestamps, "timestamp_ntz")

    assert extract(times.day_of) == [day("2023-03-12"), day("2023-03-13"), None]
    assert extract(times.month_of) == [day("2023-03-01"), day("2023-03-01"), None]
    assert extract(times.weekday_no) == [7, 1, None]
    padded_names = extract(
        lambda name: times.weekday_name(times.weekday_no(name), padded=True)
    )
    assert padded_names == ["Sunday   ", "Monday   ", None]


def test_leading_date_parsing(spark):
    values = [
        "1/2/2023",
        "01/02/2023 05:00:00 PM",
        "2023-01-02T00:00:00",
        "2/30/2023",
        "soon",
    ]
    dates = evaluate(spark, lambda name: times.try_leading_date(col(name)), values)
    assert dates == [day("2023-01-02")] * 3 + [None, None]


def test_timestamp_ntz_literal_rejects_time_zone():
    with pytest.raises(ValueError, match="no zone"):
        times.timestamp_ntz_literal("2023-01-01T00:00:00+02:00")


def test_coordinate_predicates(spark):
    points_df = table(
        spark, "longitude double, latitude double", [(1, 2), (0, 2), (1, 0), (999, 2)]
    )
    flags_df = points_df.select(
        coordinates.has_coordinates(), coordinates.has_valid_coordinates()
    )
    assert rows_of(flags_df) == [
        (True, True),
        (False, False),
        (False, False),
        (True, False),
    ]


def test_great_circle_distance(spark):
    pairs = [
        (-64.5, 40.5, -64.49, 40.51),
        (179.9, 1, -179.9, 1),
        (10, 20, -170, -20),
        (5, 5, 5, 5),
    ]
    df = table(spark, "a double, b double, c double, d double", pairs)
    distances = [
        d for (d,) in rows_of(df.select(coordinates.haversine_distance_m(*"abcd")))
    ]
    assert distances == pytest.approx(
        [great_circle_metres(pair[:2], pair[2:]) for pair in pairs]
    )


def test_text_helpers(spark):
    assert evaluate(spark, text.strip_label, [" A B\xa0 ", "\tA", None]) == [
        "A B",
        "\tA",
        None,
    ]
    assert evaluate(spark, text.is_filled, [" ", "", None]) == [True, False, False]
    special_chars = "it's a `b`.c \\n"
    df = spark.range(1).selectExpr(
        f"{text.text_literal(special_chars)} AS {text.quoted(special_chars)}"
    )
    assert df.first().asDict() == {special_chars: special_chars}
