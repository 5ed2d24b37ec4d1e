"""Tests for column expressions against hand-checked values. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from kinledger.functions import arrays, json_text, parsing, temporal, text
from kinledger.sources.literals import literal_frame


def evaluate(spark, expression, inputs, schema="x string") -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return (
        literal_frame(spark, rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


VALID_PARSE_CASES = [
    (
        parsing.leading_date,
        {"2024-02-29": date(2024, 2, 29), "2024-03-01T23:00:00Z": date(2024, 3, 1)},
    ),
    (parsing.time_seconds, {"00:00:00": 0, "01:02:03": 3723, "23:59:59": 86399}),
    (
        parsing.clock_minutes,
        {"9:05a": 545, "09:05 P": 1265, "00:15 am": 15, "00:15pm": 735, "12:00 AM": 0},
    ),
    (
        parsing.distance_miles,
        {"12 mi": 12.0, "1,200": 1200.0, "-3": 3.0, ".5": 0.5, "12 mi.": 12.0},
    ),
    (parsing.whole_number, {"007": 7, "9" * 18: 10**18 - 1}),
    (parsing.decimal_number, {"2": 2.0, "2.": 2.0, ".50": 0.5}),
    (
        parsing.digits_as_number,
        {"Unit 2 (41)": 241, "0" * 30 + "5": 5, str(2**63 - 1): 2**63 - 1},
    ),
    (parsing.parenthesized_number, {"Unit 2 Elm (41)": 41, "(a) (7) b": 7}),
]
INVALID_PARSE_CASES = [
    (
        parsing.leading_date,
        ["2023-02-29", "2024-1-5", "2024", " 2024-01-05", "0000-01-01", "3/4/22"],
    ),
    (parsing.time_seconds, ["24:00:00", "9:00:00", "09:00", "09:60:00", "09:00:00\n"]),
    (
        parsing.clock_minutes,
        ["0", "0:15 am", "13:05 pm", "9:5 am", "9:05", "9:05  am", "9:05 am\n", "noon"],
    ),
    (parsing.distance_miles, ["n/a", ".", "1.5 mi."]),
    (parsing.whole_number, ["1" * 19, "+5", " 5", "5.0", "١٢"]),
    (parsing.decimal_number, [".", "1.2.3", "1e2", "NaN", "2d", "-1"]),
    (parsing.digits_as_number, ["none", str(2**63)]),
    (parsing.parenthesized_number, ["Elm (41) (annex)", "Elm 41", "(4a)"]),
]


@pytest.mark.parametrize(("parse", "expected"), VALID_PARSE_CASES)
def test_parsers_accept_valid_input(spark, parse, expected):
    assert evaluate(spark, parse(col("x")), expected) == list(expected.values())


@pytest.mark.parametrize(("parse", "texts"), INVALID_PARSE_CASES)
def test_parsers_return_null_for_invalid_input(spark, parse, texts):
    assert set(evaluate(spark, parse(col("x")), [*texts, "", None])) == {None}


def test_parsers_do_not_truncate_long_input(spark):
    padding = "about " * 20_000
    assert evaluate(
        spark, parsing.distance_miles("x"), [padding + "7.5", "1." + padding + "."]
    ) == [7.5, None]


def test_split_part_as_number_returns_null_for_missing_part(spark):
    assert evaluate(
        spark, parsing.split_part_as_number("x", "/", 2), ["A1/B2/3", "1", "1/", None]
    ) == [2, None, None, None]


MALFORMED_JSON = [
    "",
    " ",
    '[{"a',
    "[{}] x",
    "[{}]]",
    "[{}]}]",
    "[{}][{}]",
    "[{'a':1}]",
    '[{"a":NaN}]',
    "[{},]",
    '[{"a":01}]',
]


def test_json_fields_are_parsed_as_strings(spark):
    document = '[{"a": 12}, {"a": true}, {"a": "\\u00e9"}, {"a": null}, {"A": 1}, 5, null, [{"a": 1}], "{\\"a\\": 1}"]'
    values = json_text.json_elements("x", {"value": "a"})["value"]
    assert evaluate(spark, values, [document]) == [["12", "true", "é", *[None] * 6]]


def test_json_elements_is_empty_for_malformed_empty_or_non_array_input(spark):
    texts = [*MALFORMED_JSON, None, "null", "{}", '{"a": 1}', "7", "[]"]
    assert evaluate(spark, json_text.json_elements("x", {"value": "a"}), texts) == [
        []
    ] * len(texts)


def test_json_validation_follows_the_standard(spark):
    assert not any(evaluate(spark, json_text.is_valid_json("x"), MALFORMED_JSON))
    assert all(
        evaluate(
            spark,
            json_text.is_valid_json("x"),
            ["null", " 7 ", '"x"', "[1, {}]", '{"a": 1, "a": 2}'],
        )
    )


def test_name_concatenation_skips_or_propagates_nulls(spark):
    names = [("Ana ", "Moss"), ("Ana", None), (None, None)]
    schema = "a string, b string"
    assert evaluate(spark, text.display_name("a", " ", "b"), names, schema) == [
        "Ana  Moss",
        "Ana ",
        " ",
    ]
    assert evaluate(spark, text.complete_name("a", " ", "b"), names, schema) == [
        "Ana  Moss",
        None,
        None,
    ]
    assert evaluate(spark, text.business_key("a", "b"), names, schema) == [
        "Ana _Moss",
        "Ana",
        "",
    ]


def test_unicode_whitespace_is_collapsed(spark):
    assert evaluate(spark, text.collapse_whitespace("x"), ["\ta  b\r\n"]) == [" a b "]
    assert evaluate(spark, text.normalize_whitespace("x"), ["\ta  b\r\n"]) == ["a b"]


def test_full_years_between_counts_anniversaries(spark):
    leap_day = date(2020, 2, 29)
    date_ranges = [(leap_day, date(2021, 2, 28)), (leap_day, date(2021, 3, 1))]
    date_ranges += [(date(2023, 2, 28), leap_day), (None, leap_day)]
    assert evaluate(
        spark, temporal.full_years_between("a", "b"), date_ranges, "a date, b date"
    ) == [0, 1, -2, None]


def test_timestamp_arithmetic_ignores_session_time_zone(large_table_spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 123_000)
    millis = [1_710_037_800_123, 2**62]
    timestamps = temporal.from_epoch_millis(col("x"))
    assert evaluate(large_table_spark, timestamps, millis, "x long") == [
        dst_gap_time,
        None,
    ]
    hours = temporal.hours_between(
        temporal.timestamp_literal(datetime(2024, 3, 10)), col("x")
    )
    assert evaluate(
        large_table_spark, hours, [datetime(2024, 3, 11)], "x timestamp_ntz"
    ) == [24]


def test_search_sorted_finds_last_element_at_or_below_value(spark):
    cases = [
        ([{"k": n // 2} for n in range(size)], value)
        for size in range(1, 19)
        for value in range(-1, 11)
    ]
    indices = evaluate(
        spark,
        arrays.search_sorted("items", "v", "k"),
        cases,
        "items array<struct<k:int>>, v int",
    )
    assert indices == [
        max(sum(item["k"] <= value for item in items) - 1, 0) for items, value in cases
    ]
