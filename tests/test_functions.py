import re
import sys
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.functions import missing, numbers, ratings, text, times
from starsift.functions.expressions import literal
from starsift.settings import MISSING_MARKERS
from tests.builders import make_df

WHITESPACE_CHARS = [
    chr(code_point) for code_point in range(sys.maxunicode) if chr(code_point).isspace()
]


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(expression, inputs, dtype=pa.string()):
        return (
            make_df(spark, x=pa.array(list(inputs), dtype))
            .selectExpr(expression)
            .toArrow()[0]
            .to_pylist()
        )

    return evaluate_expression


@pytest.fixture(scope="module")
def check(evaluate):
    def check_cases(expression, cases, dtype=pa.string()):
        assert dict(zip(cases, evaluate(expression, cases, dtype))) == cases

    return check_cases


@settings(max_examples=10)
@given(st.lists(st.text([*WHITESPACE_CHARS, *"    aé👍\u200b\u180e\x00"]), min_size=30))
def test_whitespace_handling_matches_python(evaluate, texts):
    assert evaluate(text.collapse_whitespace("x"), texts) == [
        " ".join(t.split()) for t in texts
    ]
    assert evaluate(text.is_not_blank("x"), texts) == [bool(t.strip()) for t in texts]


def test_collapses_exactly_the_29_bmp_whitespace_chars(evaluate):
    all_chars = "a".join(chr(code_point) for code_point in range(0xD800))
    assert len(WHITESPACE_CHARS) == 29
    collapsed = evaluate(text.collapse_whitespace("x"), [all_chars, None])
    assert collapsed == [re.sub(r"\s", " ", all_chars), ""]


def test_missing_markers_require_exact_match(check):
    non_missing = dict.fromkeys([" ", " N/A ", "none", "NAN", "0"], False)
    check(
        missing.is_missing("x"),
        dict.fromkeys([None, *MISSING_MARKERS], True) | non_missing,
    )


def test_parse_timestamp_is_strict_and_preserves_local_time(check):
    invalid = [
        None,
        "",
        "junk",
        "2024-02-30",
        "03/05/2024",
        "2024-03",
        "2024-03-05 10:00",
        "2024-03-05 24:00:00",
        "2024-03-05 10:00:60",
        "2024-03-05 ",
        "2024-03-05\n",
        "2024-03-05+03:00",
        "0000-01-01",
        "２０２４-03-05",
    ]
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-05 23:30:00.123456": datetime(2024, 3, 5, 23, 30, 0, 123456),
        "2024-03-05T23:30:00-05:00": datetime(2024, 3, 5, 23, 30),
        "2024-03-05T00:30:00.25Z": datetime(2024, 3, 5, 0, 30, 0, 250000),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    check(times.parse_timestamp("x"), dict.fromkeys(invalid) | valid)


def test_parse_timestamp_accepts_extra_formats(check):
    check(
        times.parse_timestamp("x", ["M/d/yyyy"]),
        {"03/05/2024": datetime(2024, 3, 5), "13/05/2024": None, "junk": None},
    )


def test_number_parsing_follows_json_syntax(check):
    invalid = dict.fromkeys(
        [
            None,
            "",
            "five",
            "4 stars",
            " 4",
            "4\n",
            "+4",
            "04",
            ".5",
            "4.",
            "4d",
            "NaN",
            "1e999",
            "٤",
        ]
    )
    check(
        numbers.parse_number("x"),
        invalid | {"4": 4.0, "-1": -1.0, "4.5": 4.5, "45e-1": 4.5},
    )
    check(
        numbers.parse_count("x"),
        invalid
        | {"3.0": 3, "2.9": 2, "-2.9": -2, "0.9": 0, "1e3": 1000, "1e-99999999": 0},
    )


def test_parse_count_is_exact_within_int64_range(check):
    check(
        numbers.parse_count("x"),
        {str(n): n for n in (2**53 + 1, 2**63 - 1, -(2**63))} | {str(2**63): None},
    )


def test_parse_install_tier(check):
    invalid = dict.fromkeys([None, "", "N/A", "+", "10++", "1M+", "1" * 19])
    check(
        numbers.parse_install_tier("x"), invalid | {"5,000,000+": 5_000_000, "10": 10}
    )


def test_rounded_percent_rounds_half_to_even(check):
    check(
        numbers.rounded_percent("x", "2000", decimals=1),
        {125: 6.2, 127: 6.4, 3: 0.2, 1: 0.0, 2000: 100.0},
        pa.int64(),
    )


def test_quality_grade_boundaries(check):
    grades = {
        96: "EXCELLENT",
        95: "GOOD",
        91: "GOOD",
        90: "NEEDS ATTENTION",
        None: None,
    }
    check(
        ratings.quality_grade(f"(100 - {numbers.percent('x', '100')})"),
        grades,
        pa.int64(),
    )


def test_star_labels(check):
    check(
        ratings.star_label("x"),
        {4.5: "⭐" * 4, 10: "⭐" * 10, 0.5: "", -1e300: "", None: None},
        pa.float64(),
    )
    check(
        f"length({ratings.star_label('x')})",
        {1_000_001: 1_000_001, float("inf"): None},
        pa.float64(),
    )


def test_preview_truncates_by_code_point(check):
    check(
        text.preview("x"), {"ok": "ok...", "👍" * 201: "👍" * 200 + "...", None: None}
    )


def test_tokenization_and_bigrams(check, evaluate):
    check(
        text.words("x", 3),
        {"It's NOT 4G: très_bien ጥሩነው": ["not", "très", "bien", "ጥሩነው"], "..": []},
    )
    bigrams = evaluate(
        text.word_bigrams("x"), [[], ["a"], ["a", "b", "c"]], pa.list_(pa.string())
    )
    assert bigrams == [[], [], ["a b", "b c"]]


@pytest.mark.parametrize(
    "value",
    ["Farmers' Bank", "back\\slash\\", "' OR ''='", "line\nbreak", "${env:HOME}"],
)
def test_literal_preserves_special_characters(evaluate, value):
    assert evaluate(literal(value), ["row"]) == [value]
