"""Tests for column expressions. The malformed inputs are synthetic."""

from datetime import date
from functools import partial
from itertools import product

import pytest
from pyspark.sql import functions as F

from larder.functions.csv import field_value, record_pattern, split_fields
from larder.functions.numbers import parse_number
from larder.functions.orders import retention_segment
from larder.functions.text import distinct_words
from larder.functions.times import utc_hour, utc_month
from tests.builders import at, make_df
from tests.support import configured


def evaluate(spark, column_fn, values, data_type="string"):
    result_df = make_df(spark, zip(values), value=data_type).select(
        column_fn(F.col("value"))
    )
    return dict(zip(values, result_df.toArrow().column(0).to_pylist()))


def read_fields(spark, lines):
    return evaluate(
        spark, lambda line: F.transform(split_fields(line), field_value), lines
    )


def parse_csv_line_by_char(line):
    fields, rest = [], line
    while True:
        if rest.startswith('"'):
            value, rest = "", rest[1:]
            while rest and rest[:2] not in ('"', '",'):
                value = value + rest[0]
                rest = rest[2:] if rest[:2] == '""' else rest[1:]
            comma, rest = rest[1:2], rest[2:]
        else:
            value, comma, rest = rest.partition(",")
        fields.append(value or None)
        if not comma:
            return fields


def test_csv_parsing_preserves_field_text(spark):
    cases = {
        '1,"Green ""Bar"", 6 ct",2': ["1", 'Green "Bar", 6 ct', "2"],
        '1,12" Pizza,2': ["1", '12" Pizza', "2"],
        '1,"a "b" c",2': ["1", 'a "b" c', "2"],
        '1,"back\\",2': ["1", "back\\", "2"],
        '1,"never closed,2': ["1", "never closed,2"],
        ',"", x ,': [None, None, " x ", None],
    }
    assert read_fields(spark, cases) == cases


def test_csv_patterns_match_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars) for length in range(8) for chars in product('a",', repeat=length)
    ]
    expected = {line: parse_csv_line_by_char(line) for line in lines}
    assert read_fields(spark, lines) == expected

    pattern_matches = evaluate(
        spark, lambda line: line.rlike(record_pattern([None, "a*"])), lines
    )
    assert pattern_matches == {
        line: len(fields) == 2 and set(fields[1] or "") <= {"a"}
        for line, fields in expected.items()
    }


def test_long_quoted_field_is_not_truncated(spark):
    line = '1,"' + 'a"", ' * 50_000 + '"'
    assert read_fields(spark, [line])[line] == ["1", 'a", ' * 50_000]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_number_is_independent_of_ansi_mode(spark, ansi):
    invalid_cases = dict.fromkeys(
        [None, "", "-7", "+7", " 7", "7\n", "1e3", ".5", "7.", "NaN", "７", "7d"]
    )
    cases = {
        "int": {"007": 7, "7.9": 7, "2147483647": 2**31 - 1, "2147483648": None},
        "bigint": {"0" * 40 + "7": 7, str(2**63 - 1): 2**63 - 1, str(2**63): None},
        "double": {"007": 7.0, "7.9": 7.9, "9" * 400: None},
    }
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        for data_type, numeric_cases in cases.items():
            expected = numeric_cases | invalid_cases
            assert (
                evaluate(spark, partial(parse_number, data_type=data_type), expected)
                == expected
            )


def test_retention_segment_boundaries(spark):
    cases = {
        0: None,
        1: "one_and_done",
        2: "light_repeat",
        4: "light_repeat",
        5: "regular",
        11: "regular",
        12: "power_user",
    }
    assert evaluate(spark, retention_segment, cases, "bigint") == cases


def test_hour_and_month_truncation_use_utc(spark):
    before_boundary = at(microseconds=-1)
    hours = {before_boundary: at(hours=-1), at(): at(), at(minutes=59): at()}
    months = {before_boundary: date(2024, 2, 1), at(): date(2024, 3, 1)}
    assert evaluate(spark, utc_hour, hours, "timestamp") == hours
    assert evaluate(spark, utc_month, months, "timestamp") == months


def test_distinct_words_ignores_case_and_punctuation_but_preserves_accents(spark):
    cases = {
        "Crème, CREME  creme 2%": ["crème", "creme", "2"],
        "?!": [],
        "豆腐_x": ["豆腐", "x"],
    }
    assert evaluate(spark, distinct_words, cases) == cases
