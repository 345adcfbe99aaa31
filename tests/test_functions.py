"""Edge-case tests for column functions. The unusual input strings are synthetic."""

import datetime
import functools
import unicodedata

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array
from pyspark.sql.types import FloatType, IntegerType

from tallyhouse.functions import dates, numbers, text
from tallyhouse.functions.matching import match_by_collation, folded
from tests.compare import rows

TOKEN_CASES = [
    ("a, b , c", ",", 1, "a"),
    ("a, b , c", ",", 2, "b "),
    ("a, b , c", ",", 3, "c"),
    ("a, b", ",", 3, ""),
    ("a,,c", ",", 2, ""),
    ("a,\tb", ",", 2, "\tb"),
    ("a,b", ",", 0, ""),
    ("a,b", ",", -1, ""),
    ("a::b", "::", 2, "b"),
    ("a:::b", "::", 2, ":b"),
    ("a.b", ".", 2, "b"),
    ("a\\b", "\\", 2, "b"),
    ("a b", " ", 2, "b"),
    ("ab", "", 1, ""),
    ("x" * 5000 + ",y", ",", 1, "x" * 5000),
    (None, ",", 0, None),
    ("a,b", None, 1, None),
    ("a,b", ",", None, None),
]


@pytest.fixture
def evaluate(table):
    """Return a helper that applies a column function to strings and maps each to its result."""

    def apply(column_fn, inputs):
        df = table("t string", [(value,) for value in inputs])
        return dict(df.select("t", column_fn("t")).collect())

    return apply


def test_nth_token_matches_in_python_and_sql(spark, table):
    text.register_functions(spark)
    text.register_functions(spark)
    cases_df = table("t string, d string, n int, expected string", TOKEN_CASES)
    result_df = cases_df.select(
        "expected", text.nth_token("t", col("d"), col("n")), expr("nth_token(t, d, n)")
    )
    assert all(
        expected == python == sql for expected, python, sql in result_df.collect()
    )


def test_nth_token_with_literal_arguments(spark):
    cases = [case for case in TOKEN_CASES if None not in case[1:3]]
    tokens = [text.nth_token(lit(t).cast("string"), d, n) for t, d, n, _ in cases]
    assert list(spark.range(1).select(tokens).first()) == [case[3] for case in cases]


def test_inner_text(evaluate):
    expected = {
        "a": None,
        "a,b": None,
        "a,,b": "",
        "é, b,c, d": " b,c",
        ",,": "",
        None: None,
    }
    assert evaluate(lambda t: text.inner_text(t, ","), expected) == expected


def test_recode_values_respects_match_function(evaluate):
    mapping = {"Y": "Yes", "N": "No"}
    expected_folded = {
        "Y": "Yes",
        "y": "Yes",
        "Ñ": "No",
        "Y ": "Y ",
        "yes": "yes",
        "": "",
        None: None,
    }
    assert (
        evaluate(lambda t: text.recode_values(t, mapping, folded), expected_folded)
        == expected_folded
    )
    assert evaluate(lambda t: text.recode_values(t, mapping), "Yy") == {
        "Y": "Yes",
        "y": "y",
    }


def test_folding_matches_unicode_collation(table):
    all_chars = map(chr, [*range(0x10000), 0x1F355])
    chars = {
        char
        for char in all_chars
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    }
    inputs = chars | {unicodedata.normalize("NFD", char) for char in chars}
    inputs |= {"", "ss", "ae", "oe", "ij", "fi", "th", "  "}
    words_df = table("t string", [(f"x{value}x",) for value in inputs])

    def get_equivalence_classes(match_fn):
        groups_df = words_df.groupBy(match_fn("t")).agg(
            sort_array(collect_list("t")).alias("members")
        )
        return rows(groups_df.select("members"))

    assert get_equivalence_classes(folded) == get_equivalence_classes(
        match_by_collation("UNICODE_CI_AI")
    )


def test_plain_capitals(evaluate):
    expected = {
        "Älton st": "ALTON ST",
        "A\u0308\xa0ß\u200b": "A SS",
        "Ｚ🍕": "Z🍕",
        None: None,
    }
    assert evaluate(text.plain_capitals, expected) == expected


def test_parse_long_date(evaluate):
    day = datetime.date(2019, 3, 7)
    valid = {"March 7, 2019": day, "mARCH 07, 2019": day}
    valid["February 29, 2020"] = datetime.date(2020, 2, 29)
    valid["October 10, 1582"] = datetime.date(1582, 10, 10)
    invalid = [
        "Mar 7, 2019",
        "March 7,2019",
        "March  7, 2019",
        " March 7, 2019",
        "March 7, 2019\n",
    ]
    invalid += [
        "March 007, 2019",
        "March 0, 2019",
        "February 29, 1900",
        "April 31, 2019",
    ]
    invalid += ["March 7, 19", "March 7, 0000", "2019-03-07", "", None]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(dates.parse_long_date, expected) == expected


def test_parse_date_raises_on_invalid_input_but_allows_null(evaluate):
    assert evaluate(dates.parse_date, [None]) == {None: None}
    with pytest.raises(SparkRuntimeException, match="soon"):
        evaluate(dates.parse_date, ["soon"])


def test_hour_of_day_from_strings(evaluate):
    invalid = ["24:00:00", "9:15:00", "18:30", "12:60:00", "12:00:60", "12:00:00\n"]
    invalid += ["noon", "", None]
    expected = {"00:00:00": 0, "09:15:00": 9, "23:59:59": 23} | dict.fromkeys(invalid)
    assert evaluate(dates.hour_of_day, expected) == expected


@pytest.mark.parametrize("data_type", ["timestamp", "timestamp_ntz"])
def test_hour_of_day_from_timestamps(evaluate, data_type):
    expected = {"2024-03-10 23:59:59.9": 23, "1969-12-31 00:30:00": 0, None: None}
    assert (
        evaluate(lambda t: dates.hour_of_day(col(t).cast(data_type)), expected)
        == expected
    )


@pytest.mark.parametrize("moment", ["2024-03-10 02:30:00", "1969-12-31 23:59:59"])
def test_wall_clock_ignores_daylight_saving(spark, moment):
    expected = datetime.datetime.fromisoformat(moment)
    seconds = dates.wall_clock_seconds(lit(moment[:10]).cast("date"), lit(moment[11:]))
    round_trip_cols = [
        dates.wall_clock_timestamp(seconds),
        dates.wall_clock_date(seconds),
    ]
    assert rows(spark.range(1).select(round_trip_cols)) == [(expected, expected.date())]


def test_parse_number(evaluate):
    invalid = [
        "",
        " ",
        "120,000",
        "$5",
        "1e3",
        "5.",
        ".5",
        "NaN",
        "5\n",
        "\t5",
        "- 5",
        "٥",
        None,
    ]
    integer_cases = {
        " +07 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "2.5": None,
    }
    float_cases = {"2.5": 2.5, " -3 ": -3.0, "9" * 40: None, "1f": None}
    for data_type, expected in [
        (IntegerType(), integer_cases),
        (FloatType(), float_cases),
    ]:
        expected |= dict.fromkeys(invalid)
        parse = functools.partial(numbers.parse_number, data_type=data_type)
        assert evaluate(parse, expected) == expected
