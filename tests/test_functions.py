"""Column expressions. The corrupted texts in here are made up for the tests."""

import sys
from datetime import date, datetime, timezone
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rowferry.functions import casts, csv_text, matching, status, text
from rowferry.functions.columns import column, distinct_names
from rowferry.functions.matching import RecodeRule
from rowferry.sources.rules import DEFAULT_NULL_TOKENS
from tests.support import evaluate


def as_text(spark, values, ddl):
    return evaluate(
        spark, lambda value: casts.to_text(value, DataType.fromDDL(ddl)), values, ddl
    )


def test_strip_matches_python_str_strip(spark):
    assert set(text.WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )
    cells = [f"{char}a{char}b{char}" for char in map(chr, range(0x3001))]
    assert evaluate(spark, text.strip, cells) == [cell.strip() for cell in cells]


def test_removes_only_invalid_xml_characters(spark):
    ascii_text = "".join(map(chr, range(0x80)))
    cleaned = evaluate(spark, text.remove_control_characters, [ascii_text, None])
    assert cleaned == ["\t\n\r" + ascii_text[0x20:], None]


def test_null_tokens_match_exactly(spark):
    cells = ["NULL", "NA", "", None, " ", "NULL ", "Null"]
    actual = evaluate(
        spark, lambda cell: text.missing_to_null(cell, DEFAULT_NULL_TOKENS), cells
    )
    assert actual == [None, None, None, None, " ", "NULL ", "Null"]


def test_first_nonblank_skips_spaces_but_not_other_whitespace(spark):
    pairs = [("a ", "b"), ("", "b"), ("  ", "b"), ("\t", "b"), ("", None)]
    actual = evaluate(spark, text.first_nonblank, pairs, "string, string")
    assert actual == ["a ", "b", "b", "\t", None]


def test_full_name_keeps_separator_when_parts_are_null(spark):
    pairs = [("a", "b"), ("a", None), (None, None)]
    assert evaluate(spark, text.full_name, pairs, "string, string") == [
        "a b",
        "a ",
        " ",
    ]


def test_double_formatting_matches_python_repr(spark):
    rng = Random(1)
    values = [rng.choice([1, -1]) * 10 ** rng.uniform(-4, 15.9) for _ in range(5000)]
    values += [
        0.0,
        -0.0,
        1e-4,
        1e7,
        9_999_999_999_999_998.0,
        float("inf"),
        float("-inf"),
    ]
    assert as_text(spark, values, "double") == list(map(repr, values))


def test_extreme_doubles_round_trip(spark):
    values = [5e-324, 9.9e-5, 1e16, -1.7976931348623157e308]
    assert list(map(float, as_text(spark, values, "double"))) == values


@pytest.mark.parametrize(
    ("ddl", "value", "expected"),
    [
        ("boolean", False, "False"),
        ("int", -7, "-7"),
        ("float", 0.1, "0.1"),
        ("double", float("nan"), None),
        ("decimal(19,4)", Decimal("1.1"), "1.1000"),
        ("date", date(2024, 3, 5), "2024-03-05"),
        ("timestamp_ntz", datetime(2024, 3, 5, 23, 59), "2024-03-05"),
        ("timestamp", datetime(2024, 3, 5, 0, 1, tzinfo=timezone.utc), "2024-03-05"),
        (
            "timestamp",
            datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc),
            "1969-12-31",
        ),
        ("string", "3/5/2024", "3/5/2024"),
        ("array<int>", [1, 2], "[1,2]"),
    ],
)
def test_to_text_formats_each_type_independently_of_time_zone(
    strict_spark, ddl, value, expected
):
    assert as_text(strict_spark, [value, None], ddl) == [expected, None]


def test_parse_date_requires_valid_date_in_supported_format(spark):
    valid = {
        "2/29/2024": (2024, 2, 29),
        "02-03-2020": (2020, 2, 3),
        "1600-01-01": (1600, 1, 1),
    }
    invalid = [
        "2/29/2023",
        "2-3-2020",
        "2020-1-5",
        "12/31/1599",
        "1/1/20",
        "1/1/2020\n",
        "",
        None,
    ]
    assert evaluate(spark, casts.parse_date, list(valid)) == [
        date(*ymd) for ymd in valid.values()
    ]
    assert evaluate(spark, casts.parse_date, invalid) == [None] * len(invalid)


def test_recode_applies_only_lowest_numbered_matching_rule(spark):
    rules = [
        RecodeRule(3, "a", "late"),
        RecodeRule(1, "A ", "b"),
        RecodeRule(2, "b", None),
    ]
    values = ["a  ", "b", " a", None]
    assert evaluate(spark, lambda c: matching.recode(c, rules), values) == [
        "b",
        None,
        " a",
        None,
    ]
    exact_results = evaluate(
        spark, lambda c: matching.recode(c, rules, exact=True), ["a", "A"]
    )
    assert exact_results == ["late", "A"]


def test_whitespace_status_suppresses_error_text(spark):
    replies = [(" created ", None), (None, "x"), (" ", "x"), ("", "x"), (None, "")]
    messages = evaluate(spark, status.status_or_error, replies, "string, string")
    assert messages == ["created", "Error: x", "", "Error: x", ""]
    outcomes = evaluate(spark, status.outcome, replies, "string, string")
    assert outcomes == ["created", "failed", "failed", "failed", "unanswered"]


def test_duplicate_headers_are_renamed_without_collisions(spark):
    assert distinct_names(["X", "X", "X.1", "X", "X.1"]) == [
        "X",
        "X.2",
        "X.1",
        "X.3",
        "X.1.1",
    ]
    assert distinct_names(["a", "A"], key=str.lower) == ["a", "A.1"]
    rng = Random(2)
    headers = [
        rng.choices(["X", "X.1", "X.2", "X.1.1", "x", ""], k=7) for _ in range(200)
    ]
    renamed = evaluate(spark, csv_text.distinct_headers, headers, "array<string>")
    assert renamed == list(map(distinct_names, headers))


def test_column_resolves_names_with_special_characters(spark):
    name = "Lead `Generator`.1"
    assert (
        spark.range(1).select(F.lit(5).alias(name)).select(column(name)).first()[0] == 5
    )
