"""Promotion uplift against a visit-by-visit brute force, on built rows and on the test tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import types as T

from turnstile.operators import analytics
from turnstile.plans.common import CleanStar

VISITS = T.StructType(
    [
        T.StructField("visit_date", T.DateType(), True),
        T.StructField("ticket_type_id", T.LongType(), True),
        T.StructField("promotion_code", T.StringType(), True),
        T.StructField("spend_cents_clean", T.LongType(), True),
    ]
)

COLUMNS = ["visits", "priced_visits", "matched_visits", "avg_spend_cents", "baseline_spend_cents",
           "uplift_cents", "uplift_pct"]


def brute_force(rows):
    """Per code: the code's own mean against the no-code mean of each of its visits' strata."""
    base = defaultdict(list)
    for day, ticket, code, spend in rows:
        if code is None and spend is not None:
            base[(day.weekday() if day else None, ticket)].append(spend)
    per_code = defaultdict(lambda: {"visits": 0, "priced": 0, "own": [], "expected": []})
    for day, ticket, code, spend in rows:
        if code is None:
            continue
        c = per_code[code]
        c["visits"] += 1
        if spend is None:
            continue
        c["priced"] += 1
        stratum = base.get((day.weekday() if day else None, ticket))
        if stratum:
            c["own"].append(spend)
            c["expected"].append(sum(stratum) / len(stratum))
    out = {}
    for code, c in per_code.items():
        n = len(c["own"])
        own = sum(c["own"]) / n if n else None
        expected = sum(c["expected"]) / n if n else None
        out[code] = {
            "visits": c["visits"],
            "priced_visits": c["priced"],
            "matched_visits": n,
            "avg_spend_cents": own,
            "baseline_spend_cents": expected,
            "uplift_cents": own - expected if n else None,
            "uplift_pct": 100.0 * (own - expected) / expected if n and expected > 0 else None,
        }
    return out


def _check(got_rows, want):
    got = {r["promotion_code"]: r.asDict() for r in got_rows}
    assert set(got) == set(want)
    for code, w in want.items():
        for c in COLUMNS:
            if w[c] is None:
                assert got[code][c] is None, (code, c)
            elif c in ("visits", "priced_visits", "matched_visits"):
                assert got[code][c] == w[c], (code, c)
            else:
                places = 1 if c == "uplift_pct" else 2
                assert got[code][c] == pytest.approx(w[c], abs=0.5 * 10**-places + 1e-9), (code, c)


def test_uplift_on_built_rows(spark):
    mon, sat = dt.date(2024, 5, 6), dt.date(2024, 5, 11)
    rows = [
        # Baselines: Monday ticket 1 spends 100 on average, Saturday ticket 1 spends 300.
        (mon, 1, None, 50), (mon, 1, None, 150), (sat, 1, None, 300), (sat, 1, None, None),
        # A: 200 on Monday (+100 on 100) and 300 on Saturday (level), so uplift 50 on a baseline of 200.
        (mon, 1, "A", 200), (sat, 1, "A", 300), (sat, 1, "A", None),
        # B: only in strata without a priced no-code visit, or unpriced.
        (sat, 2, "B", 10), (None, 1, "B", 10), (mon, None, "B", None),
        # The empty code is a code of its own; NULL date and ticket form their own stratum.
        (None, None, None, 40), (None, None, "", 60), (mon, 1, "", 100),
    ]
    got = analytics.promo_code_uplift(spark.createDataFrame(rows, VISITS)).collect()
    want = brute_force(rows)
    assert want["A"]["uplift_cents"] == 50 and want["B"]["matched_visits"] == 0
    _check(got, want)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_uplift_equals_brute_force_on_tables(spark, name):
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    visits = CleanStar(spark, path).clean_visits.select(*VISITS.fieldNames())
    rows = [tuple(r) for r in visits.collect()]
    _check(analytics.promo_code_uplift(visits).collect(), brute_force(rows))
