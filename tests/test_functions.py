"""Tests for column expressions. The malformed strings are synthetic."""

from __future__ import annotations

import json
import math
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from ridelake.feeds import RETIRED_AREA_CODES
from ridelake.functions import calendar, casts, json_text, sphere, text
from ridelake.runtime import create_local_df


def evaluate_expression(spark, expression, values, data_type="string") -> dict:
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", expression(F.col("value"))).collect())


def assert_expression_results(
    spark, expression, expected: dict, data_type="string"
) -> None:
    assert evaluate_expression(spark, expression, expected, data_type) == expected


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_lenient_int_truncates_fractions_and_never_raises(either_mode):
    valid = {
        "12": 12,
        " 12\t": 12,
        "007": 7,
        "+7": 7,
        "7.0": 7,
        "12.7": 12,
        "-12.7": -12,
        "5.": 5,
        ".5": 0,
        ".": 0,
    }
    boundary_cases = {
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        "2147483648": None,
        "0" * 40 + "1": 1,
    }
    invalid = dict.fromkeys(
        [None, "", " ", "~", "+", "1e2", "1,200", "1 2", "1.2.3", "７", " 7", "7\x01"]
    )
    assert_expression_results(
        either_mode, casts.lenient_int, valid | boundary_cases | invalid
    )


def test_lenient_int_matches_non_ansi_cast(spark):
    legacy_session = spark.newSession()
    legacy_session.conf.set("spark.sql.ansi.enabled", "false")
    inputs = [
        "".join(chars)
        for length in range(5)
        for chars in product("07.-+ e", repeat=length)
    ]
    assert evaluate_expression(spark, casts.lenient_int, inputs) == evaluate_expression(
        legacy_session, lambda value: value.cast("int"), inputs
    )


def test_lenient_float_is_single_precision_and_never_raises(either_mode):
    valid = {
        "12.5": 12.5,
        " 12 ": 12.0,
        "1e2": 100.0,
        "-.5": -0.5,
        "16777217": 16777216.0,
    }
    assert_expression_results(
        either_mode,
        casts.lenient_float,
        valid | dict.fromkeys([None, "", "~", "1,200", "8.3km", "."]),
    )


def test_exact_long_accepts_only_digits_with_optional_sign(either_mode):
    valid = {"1111051500": 1111051500, " -7 ": -7, "+07": 7, str(2**63 - 1): 2**63 - 1}
    assert_expression_results(
        either_mode,
        casts.exact_long,
        valid | dict.fromkeys([None, "", "7.0", "\t7", "1e3", str(2**63)]),
    )


def test_recode_replaces_only_retired_codes(spark):
    expected = {
        11060810: 11060920,
        11160640: 11160751,
        11160720: 11160761,
        11060920: 11060920,
        5: 5,
        None: None,
    }
    assert_expression_results(
        spark, lambda code: casts.recode(code, RETIRED_AREA_CODES), expected, "int"
    )


def test_parse_day_accepts_only_valid_yyyymmdd_dates(either_mode):
    invalid = [
        None,
        "",
        "20260231",
        "20250229",
        "2026061",
        "202606011",
        " 20260601",
        "2026-06-01",
        "20260601\n",
    ]
    valid = {"20260601": date(2026, 6, 1), "20240229": date(2024, 2, 29)}
    assert_expression_results(
        either_mode, calendar.parse_day, valid | dict.fromkeys(invalid)
    )


def test_is_weekend_never_returns_null(spark):
    expected = {
        date(2026, 2, 27): False,
        date(2026, 2, 28): True,
        date(2026, 3, 1): True,
        date(2026, 3, 2): False,
    }
    assert_expression_results(
        spark, calendar.is_weekend, expected | {None: False}, "date"
    )


def test_target_ymd_is_five_days_before_run_date(spark):
    assert_expression_results(
        spark,
        calendar.target_ymd,
        {date(2026, 6, 6): "20260601", date(2026, 1, 2): "20251228"},
        "date",
    )


@pytest.mark.parametrize("count", [0, 1, 2, 5])
def test_snapshot_as_of_returns_latest_snapshot_on_or_before_date(spark, count):
    snapshots = [date(2026, 1, 3 + 4 * i) for i in range(count)]
    days = [date(2026, 1, day_of_month) for day_of_month in range(1, 25)]
    expected = {
        day: max((snapshot for snapshot in snapshots if snapshot <= day), default=None)
        for day in days
    }
    assert_expression_results(
        spark,
        lambda day: calendar.snapshot_as_of(day, snapshots),
        expected | {None: None},
        "date",
    )


def test_route_terminals_are_extracted_from_last_parentheses(spark):
    matched = {
        "N(a~b)": ["a", "b"],
        "N(a~b~c)": ["a~b", "c"],
        "p(q)(r~s)t": ["r", "s"],
        "(a~b)(c~d)": ["c", "d"],
    }
    unmatched = {
        name: ["", ""] for name in ("x(a b~c)", "plain", "(~b)", "", "long " * 100_000)
    }
    matched["first line\r\nN(a~b)\n(c~d)"] = ["a", "b"]
    expected = matched | unmatched | {None: [None, None]}
    assert_expression_results(
        spark,
        lambda name: F.array(text.route_start(name), text.route_end(name)),
        expected,
    )


def test_nth_word_splits_on_any_whitespace(spark):
    expected = {
        "a b c": "c",
        " a  b\tc d": "c",
        "도　구 동": "동",
        "a b ": None,
        "": None,
        None: None,
    }
    assert_expression_results(spark, lambda name: text.nth_word(name, 3), expected)


def test_parse_json_strict_requires_exactly_one_complete_value(spark):
    invalid = [
        None,
        "",
        "[1,",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1]]",
        '["a"]',
        "{}",
        '[1]],"closed":true}',
    ]
    expected = {"[1,2]": 2, " []\n": 0} | dict.fromkeys(invalid)
    assert_expression_results(
        spark,
        lambda body: json_text.parse_json_strict(body, "array<int>", F.size),
        expected,
    )


def test_number_quoting_and_escaping_preserve_numeric_text_and_strings(spark):
    body = r'{"A":300001932.0,"B":[-1e3,0.10],"C":"7 \"8\" \\","9":null}'
    quoted = evaluate_expression(spark, json_text.quote_numbers, [body])[body]
    assert json.loads(quoted) == json.loads(body, parse_float=str, parse_int=str)
    assert_expression_results(
        spark,
        lambda value: json_text.unescape_numbers(json_text.escape_numbers(value)),
        {body: body},
    )


def test_great_circle_distance_handles_antimeridian(spark):
    distances = evaluate_expression(
        spark,
        lambda lon: sphere.great_circle_m(F.lit(0), -lon, F.lit(0), lon),
        [-179.5],
        "double",
    )
    assert distances[-179.5] == pytest.approx(math.radians(1) * sphere.EARTH_RADIUS_M)
