"""Hand-computed cases for the column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from turnstile.functions import (
    canonical_state_col,
    clean_money_col,
    blank_to_null_col,
    date_key_col,
    day_name_col,
    minutes_between,
    normalize_code_col,
    rounded_ratio,
    season_col,
    wait_bin_col,
    value_tier_col,
    yes_no_col,
)
from turnstile.functions.clock import clock_hour


def _col(spark, values, dtype, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_money_leading_integer_rule(spark):
    raw = ["$1,250", "usd 900", "900 USD", "usd900", "12.50", "-7", "n/a", " ", "USD", None, "",
           "  $ 1,000  ", "+42", "99999999999999999999", "-", "U SD 5"]
    want = [1250, 900, 900, 900, 12, -7, 0, None, None, None, None, 1000, 42, None, 0, 0]
    assert _col(spark, raw, "string", clean_money_col) == want


def test_money_rule_is_stable_on_its_own_output(spark):
    raw = ["$1,250", "12.50", "-700", "n/a"]
    once = _col(spark, raw, "string", clean_money_col)
    twice = _col(spark, [str(v) for v in once], "string", clean_money_col)
    assert once == twice


def test_blank_then_normalize_codes(spark):
    raw = [" vip-day ", " ", "-", None, "VipDay", " Summer-25 ", "\tx "]
    blanked = _col(spark, raw, "string", blank_to_null_col)
    assert blanked == [" vip-day ", None, "-", None, "VipDay", " Summer-25 ", "\tx "]
    both = _col(spark, raw, "string", lambda c: normalize_code_col(blank_to_null_col(c)))
    assert both == ["VIPDAY", None, "", None, "VIPDAY", "SUMMER25", "\tX"]


def test_state_canonical_codes(spark):
    raw = [" california", "ny", "Texas", " ", None, "new york", "Florida ", "Québec"]
    want = ["CA", "NY", "TEXAS", "", None, "NY", "FL", "QUÉBEC"]
    assert _col(spark, raw, "string", canonical_state_col) == want


def test_stay_minutes_cases(spark):
    rows = [("09:00", "17:30"), ("09:00:50", "09:02:10"), ("23:00", "01:00"), ("junk", "10:00"),
            ("9:00", "10:00"), (" 09:00 ", "10:00"), ("2024-03-01 09:00:00", "10:30"), (None, "10:00"),
            ("10:00:30", "10:00"), ("25:00", "10:00")]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "i int, a string, b string")
    got = [r[0] for r in df.orderBy("i").select(minutes_between(F.col("a"), F.col("b"))).collect()]
    days = (dt.date(2000, 1, 1) - dt.date(2024, 3, 1)).days
    assert got == [510, 1, -1320, None, None, 60, days * 1440 + 90, None, 0, None]


def test_clock_hour(spark):
    got = _col(spark, ["9:26", "09:26", " 23:59 ", "24:00", "9:6", None, "x"], "string", clock_hour)
    assert got == [9, 9, 23, None, None, None, None]


def test_rounded_ratio_exact_halves(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 3), (2, 3), (5, 0), (None, 2), (1, 8)], "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None, None, 0.13]


def test_wait_bins(spark):
    raw = [0, 15, 16, 30, 31, 60, 61, None, -1, 600]
    want = ["0-15", "0-15", "16-30", "16-30", "31-60", "31-60", "60+", "NULL", None, "60+"]
    assert _col(spark, raw, "int", wait_bin_col) == want


def test_value_tiers(spark):
    got = _col(spark, [1999, 2000, 4999, 5000, None, -5], "long", value_tier_col)
    assert got == ["LOW", "MEDIUM", "MEDIUM", "HIGH", None, "LOW"]


def test_calendar_expressions(spark):
    d = [dt.date(2025, 7, 1), dt.date(2025, 7, 5), dt.date(2024, 12, 1), dt.date(2024, 3, 1), dt.date(2024, 9, 30), None]
    assert _col(spark, d, "date", date_key_col) == [20250701, 20250705, 20241201, 20240301, 20240930, None]
    assert _col(spark, d, "date", day_name_col) == ["Tuesday", "Saturday", "Sunday", "Friday", "Monday", None]
    assert _col(spark, d, "date", season_col) == ["Summer", "Summer", "Winter", "Spring", "Fall", None]


def test_yes_no_answers_ignore_case_and_edge_spaces(spark):
    values = [" y ", "Yes", "YES", "NO", "n", "maybe", "", None, "\tY"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(yes_no_col(F.col("v"))).collect()]
    # Only the ASCII space counts as an edge space, so a leading tab leaves the answer unread.
    assert got == ["yes", "yes", "yes", "no", "no", None, None, None, None]
