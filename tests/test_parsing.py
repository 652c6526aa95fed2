import itertools
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunledger.functions import parsing
from sunledger.functions.formatting import format_as_string, sql_string
from tests.builders import day, make_df


def evaluate(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", zip(values))
        .select(expression)
        .collect()
    ]


def assert_parses(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_parse_number(spark):
    accepted = {
        " 12\t": 12.0,
        "1d": 1.0,
        "2F": 2.0,
        "1e2": 100.0,
        "7.": 7.0,
        "-.5": -0.5,
        "+Infinity": math.inf,
    }
    rejected = [
        "",
        " ",
        ".",
        "inf",
        "nan",
        "infinity",
        "1_0",
        "0x1p3",
        "1 2",
        "４",
        '"3"',
        "1e",
        "NaNd",
        None,
    ]
    assert_parses(spark, parsing.parse_number("x"), accepted | dict.fromkeys(rejected))
    assert math.isnan(evaluate(spark, parsing.parse_number("x"), ["-NaN"])[0])


def test_parse_integer_rejects_overflow_and_whitespace(spark):
    accepted = {"007": 7, "+3": 3, "-32768": -32768, "0" * 40 + "5": 5}
    rejected = ["32768", " 1", "1 ", "1\n", "1.0", "", "-", "٣"]
    assert_parses(
        spark,
        parsing.parse_integer("x", "smallint"),
        accepted | dict.fromkeys(rejected),
    )


@pytest.mark.parametrize("data_type", ["int", "double"])
def test_simple_numeric_fields_need_no_format_check(spark, data_type):
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in itertools.product("07.:-", repeat=length)
    ]
    assert all(evaluate(spark, parsing.is_simple_numeric_line("x"), texts))
    checked, unchecked = (
        parsing.parse_typed("x", data_type, is_simple)
        for is_simple in ("false", "true")
    )
    assert evaluate(spark, checked, texts) == evaluate(spark, unchecked, texts)


def test_parse_date_rolls_over_out_of_range_fields(spark):
    accepted = {
        "2005-01-01": "2005-01-01",
        "2005-1-5": "2005-01-05",
        "2005-11-31": "2005-12-01",
        "2005-02-29": "2005-03-01",
        "2005-03-00": "2005-02-28",
        "2005-00-01": "2004-12-01",
        "2005-13-02x": "2006-01-02",
        " \t2005-01-01T08": "2005-01-01",
        "2005-01-0366": "2006-01-01",
        "1500-02-29": "1500-03-01",
    }
    rejected = [
        "2005-",
        "2005-01",
        "20050101",
        "01/02/2005",
        "2005-01-00001",
        "12005-01-01",
        "-5-01-01",
        "",
    ]
    expected = {text: day(date) for text, date in accepted.items()} | dict.fromkeys(
        rejected
    )
    assert_parses(spark, parsing.parse_date("x"), expected)


def test_parse_hour(spark):
    rejected = [
        "0:00",
        "00:00",
        "25:00",
        "001:00",
        "8:30",
        "8",
        " 8:00",
        "8:00 ",
        "+8:00",
    ]
    assert_parses(
        spark,
        parsing.parse_hour("x"),
        {"1:00": 1, "09:00": 9, "24:00": 24} | dict.fromkeys(rejected),
    )


def test_trailing_empty_fields_are_treated_as_missing(spark):
    lines = ["a,b,c", "a,b,c,d", "a,b,,d", "a,b,,,", "a,b", ",,,"]
    assert evaluate(spark, parsing.has_field("x", 2), lines) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]
    assert evaluate(spark, parsing.csv_field("x", 2), lines) == [
        "c",
        "c",
        "",
        "",
        "",
        "",
    ]


def test_csv_field_rejects_negative_index():
    with pytest.raises(ValueError, match="numbered from 0"):
        parsing.csv_field("x", -1)


# Synthetic test data: line endings and deliberately invalid UTF-8.
BYTE_FRAGMENTS = [
    b"\n",
    b"\r",
    b"a",
    b",",
    b"\xff",
    b"\xe2\x82",
    b"\xac",
    b"\xed\xa0\x80",
    b"\xef\xbb\xbf",
    b"\xc2\x85",
]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=12).map(b"".join),
        min_size=60,
        max_size=60,
    )
)
def test_split_lines_handles_arbitrary_bytes(spark, contents):
    expected = [
        re.split("\r\n|\r|\n", content.decode("utf-8", "replace"))
        for content in contents
    ]
    assert evaluate(spark, parsing.split_lines("x"), contents, "binary") == expected


def test_floats_are_formatted_with_shortest_representation(spark):
    doubles = {
        144.0: "144.0",
        9999999.5: "9999999.5",
        1e7: "1.0E7",
        2e23: "2.0E23",
        0.001: "0.001",
    }
    doubles |= {0.00025: "2.5E-4", 0.0: "0.0", math.inf: "Infinity"}
    assert evaluate(spark, format_as_string("x", "double"), doubles, "double") == list(
        doubles.values()
    )
    floats = {
        32.433: "32.433",
        -99.85: "-99.85",
        123456792.0: "1.2345679E8",
        1e10: "1.0E10",
    }
    assert evaluate(spark, format_as_string("x", "float"), floats, "float") == list(
        floats.values()
    )


def test_coordinate_formatting_matches_numpy(spark):
    values = np.random.default_rng(3).uniform(1, 180, 3000).round(4).astype(np.float32)
    assert evaluate(spark, format_as_string("x", "float"), values, "float") == [
        str(value) for value in values
    ]


def test_sql_string_escapes_quotes_and_backslashes(spark):
    text = "it's a \\ back'slash\\"
    assert spark.sql(f"SELECT {sql_string(text)}").first()[0] == text
