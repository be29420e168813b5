"""The skew-safe ordered scan must equal the plain per-group window."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from turnstile.operators import analytics
from turnstile.operators.group_scan import Key, group_scan
from turnstile.plans.common import CleanStar


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about a third of the rows; NULL is a group of its own.
        g = 7 if rnd.random() < 0.35 else rnd.choice([None, 1, 2, 3, 4, 5, 6])
        day = rnd.choice([None, 1, 2, 3, 4, 5])
        amount = rnd.choice([None, 10, 20, 20, 30, 40])
        label = rnd.choice([None, "A", "B", "C"])
        rows.append((i, g, day, amount, label))
    return rows


def _frame(spark, seed=1, n=900):
    return spark.createDataFrame(_rows(seed, n), "id long, g long, day int, amount long, label string")


def _collect(df):
    return sorted(tuple(r) for r in df.collect())


def test_blocked_scan_equals_window_for_lag_first_and_row_number(spark):
    df = _frame(spark)
    order = [Key("day", True, True), Key("id")]
    kw = dict(lag_cols=["amount", "label"], first_cols=["label"], row_number=True)
    plain = group_scan(df, "g", order, max_group_rows=10**9, **kw)
    for blocks in (2, 5, 17):
        blocked = group_scan(df, "g", order, force_blocked=True, blocks=blocks, **kw)
        assert _collect(blocked.select(plain.columns)) == _collect(plain)


def test_blocked_scan_equals_window_for_rank_with_ties(spark):
    df = _frame(spark, seed=3, n=700)
    order = [Key("amount", ascending=False, nulls_first=False), Key("id")]
    plain = group_scan(df, "g", order, rank_keys=1, max_group_rows=10**9)
    for blocks in (3, 11, 40):
        blocked = group_scan(df, "g", order, rank_keys=1, force_blocked=True, blocks=blocks)
        assert _collect(blocked.select(plain.columns)) == _collect(plain)


def test_blocked_scan_handles_a_single_group_and_empty_blocks(spark):
    df = spark.createDataFrame([(i, 1, i % 3, None) for i in range(50)], "id long, g long, day int, label string")
    order = [Key("day"), Key("id")]
    plain = group_scan(df, "g", order, lag_cols=["day"], first_cols=["label"], max_group_rows=10**9)
    blocked = group_scan(df, "g", order, lag_cols=["day"], first_cols=["label"], force_blocked=True, blocks=64)
    assert _collect(blocked.select(plain.columns)) == _collect(plain)


def test_window_rank_semantics(spark):
    # One state: spend 100, 100, 50 and a guest without spend.
    df = spark.createDataFrame([(1, "CA", 100), (2, "CA", 100), (3, "CA", 50), (4, "CA", None)],
                               "id long, s string, m long")
    out = group_scan(df, "s", [Key("m", False, False), Key("id")], rank_keys=1, force_blocked=True, blocks=3)
    assert {r.id: r.group_rank for r in out.collect()} == {1: 1, 2: 1, 3: 3, 4: 4}


def test_group_scan_columns_and_nulls(spark):
    df = spark.createDataFrame([(1, None, 1, None), (2, None, 2, "A"), (3, 5, 1, "B")],
                               "id long, g long, day int, label string")
    out = group_scan(df, "g", [Key("day"), Key("id")], lag_cols=["label"], first_cols=["label"])
    got = {r.id: (r.prev_label, r.first_label) for r in out.collect()}
    assert got == {1: (None, None), 2: (None, None), 3: (None, "B")}
    assert out.where(F.col("id") == 2).first().prev_label is None


def test_return_gaps_are_the_same_with_the_blocked_scan(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    star = CleanStar(spark, path)
    plain = analytics.return_gap_by_ticket(star.visits, star.tickets)
    blocked = analytics.return_gap_by_ticket(star.visits, star.tickets, force_blocked=True, blocks=7)
    assert sorted(map(tuple, blocked.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
