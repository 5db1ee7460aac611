"""Tests for column expressions against hand-computed cases and plain Python equivalents."""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import at, collect_rows
from tunemill.functions import dates, numbers, text
from tunemill.warehouse.ingest import parse_instant
from tunemill.warehouse.marts import stage_rank

fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def text_list_strategy(alphabet: str):
    return st.lists(st.text(alphabet, max_size=7), min_size=150, max_size=150)


def results(spark, column_fn, values, data_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(
        collect_rows(df.select("value", column_fn(F.col("value")).alias("result")))
    )


def assert_cases(spark, column_fn, cases: dict, data_type="string") -> None:
    assert results(spark, column_fn, cases, data_type) == cases


def test_primary_artist_returns_first_credit_without_list_punctuation(spark):
    cases = {
        "A;B": "A",
        "A, B;C": "A",
        "['A', 'B']": "A",
        "[ A ]": " A ",
        ";B": "",
        None: "Unknown",
    }
    assert_cases(spark, text.primary_artist, {**cases, "\u00a0\tA\nB\u3000;C": "A\nB"})


def test_null_markers_require_exact_match(spark):
    cases = {
        "NA": None,
        "": None,
        "null": None,
        " NA": " NA",
        "na": "na",
        "Null": "Null",
    }
    assert_cases(spark, text.null_if_missing, cases)


def test_credited_names_are_distinct_and_sorted(spark):
    assert_cases(
        spark,
        text.credited_names,
        {"['B', ' a' ];b;": ["a", "b"], " ; ": [], None: None},
    )


@fast_settings
@given(values=text_list_strategy("aAİΣß é\t\n\u00a0\u2003\u200b"))
def test_text_normalization_follows_unicode_rules(spark, values):
    assert_cases(
        spark, text.comparable, {value: value.lower().strip() for value in values}
    )


@fast_settings
@given(values=text_list_strategy("0019+-..eE d\n"))
def test_parse_number_matches_python_float(spark, values):
    def parse_float(value: str) -> float | None:
        try:
            return float(value) if math.isfinite(float(value)) else None
        except ValueError:
            return None

    assert_cases(
        spark, numbers.parse_number, {value: parse_float(value) for value in values}
    )


def test_parse_number_returns_null_for_nonstandard_or_non_finite_values(spark):
    invalid = [
        "1d",
        "1f",
        "NaN",
        "inf",
        "Infinity",
        "0x1p3",
        "1e999",
        "1_0",
        "\u00a01",
        "٣",
    ]
    assert_cases(spark, numbers.parse_number, dict.fromkeys(invalid))


def test_parse_counter_strips_commas_and_unicode_minus_signs(spark):
    cases = {"1,234": 1234.0, "−5": 5.0, "-5": -5.0, "1.5K": None, "12 345": None}
    assert_cases(spark, numbers.parse_counter, cases)


def test_popularity_is_truncated_or_defaults_to_zero(spark):
    assert_cases(
        spark,
        numbers.whole_or_zero,
        {41.9: 41, -1.9: -1, 2.0**63: 0, None: 0},
        "double",
    )


def test_content_warning_is_true_unless_explicitly_false(spark):
    cases = {" FALSE ": False, "0": False, "True": True, "no": True, None: True}
    assert_cases(spark, numbers.true_unless_denied, cases)


def test_round_half_even_uses_binary_float_value(spark):
    cases = {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, None: None}
    assert_cases(spark, lambda col: numbers.round_half_even(col, 2), cases, "double")


def test_percent_matches_decimal_half_up_rounding(spark):
    pairs_df = spark.range(161 * 161).selectExpr(
        "id % 161 AS part", "id DIV 161 AS whole"
    )
    actual_df = pairs_df.withColumn(
        "percent", numbers.percent(F.col("part"), F.col("whole"))
    )
    for part, whole, percent in collect_rows(actual_df):
        expected = whole and (Decimal(100 * part) / whole).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        assert percent == (float(expected) if whole else None)


def test_date_keys_use_utc(spark):
    cases = {
        at("2024-02-29T23:59:59.999999"): 20240229,
        at("1969-12-31T23:59:59.5"): 19691231,
    }
    assert_cases(
        spark, lambda col: dates.date_key(dates.utc_day(col)), cases, "timestamp"
    )
    assert_cases(spark, dates.day_of_key, {20240229: date(2024, 2, 29)}, "int")


def test_date_range_handles_dst_transition():
    dst_day, next_day = (
        dates.Days(d, d, "Europe/London") for d in (date(2024, 3, 31), date(2024, 4, 1))
    )
    assert dst_day.bounds() == (at("2024-03-31"), at("2024-03-31T23:00"))
    assert (dst_day.date_keys(), next_day.date_keys()) == (
        [20240331],
        [20240331, 20240401],
    )
    with pytest.raises(ValueError, match="before the first"):
        dates.Days(date(2024, 1, 2), date(2024, 1, 1))


@pytest.mark.parametrize(("ranges", "bridged"), [(3, []), (2, [1]), (1, [1, 3, 4, 5])])
def test_day_filter_keeps_requested_days_and_merges_closest_ranges(
    spark, ranges, bridged
):
    days = [6, -1, 0, 2]
    cases = {
        at("1970-01-01") + timedelta(days=day): day in days + bridged
        for day in range(-3, 9)
    }
    assert_cases(
        spark,
        lambda _: dates.build_day_overlap_filter(days, "value", ranges=ranges),
        cases,
        "timestamp",
    )


def test_timestamp_parsing_requires_valid_date_and_full_time(spark):
    cases = {
        "2024-05-01 10:00:00": at("2024-05-01T10:00"),
        "2024-05-01T10:00:00.5+05:30": at("2024-05-01T04:30:00.5"),
        "2023-02-29T10:00:00Z": None,
        "2024-05-01": None,
    }
    assert_cases(spark, parse_instant, cases)


def test_unknown_stages_rank_last(spark):
    assert_cases(
        spark,
        stage_rank,
        {"trial_start": 1, "premium_cancel": 3, "Trial_Start": 4, None: 4},
    )
