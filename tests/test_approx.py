"""Approximate aggregates against brute-force counts and ranks."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from turnstile.plans import rides


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_guests_per_day_within_bounds(spark, data_dir):
    got = {r[0]: (r[1], r[2]) for r in rides.approx_distinct_guests_per_day(spark, data_dir).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duckdb.sql(
        f"SELECT visit_date, count(DISTINCT guest_id), count(*) FROM '{data_dir}/fact_visits.parquet' GROUP BY 1"
    ).fetchall()}
    assert got.keys() == exact.keys()
    for day, (e, n) in exact.items():
        est, rows = got[day]
        assert rows == n
        assert abs(est - e) <= (1 if e < 100 else 0.05 * e)


def _rank_ok(values, x, q):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == x]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_wait_percentiles_are_group_values_near_the_target_rank(spark, data_dir):
    waits = {}
    for a, w in duckdb.sql(
        f"SELECT attraction_id, wait_minutes FROM '{data_dir}/fact_ride_events.parquet' WHERE wait_minutes >= 0"
    ).fetchall():
        waits.setdefault(a, []).append(w)
    rows = rides.approx_wait_percentiles(spark, data_dir).collect()
    assert {r.attraction_id for r in rows} == set(waits)
    for r in rows:
        v = sorted(waits[r.attraction_id])
        assert r.n_waits == len(v)
        assert _rank_ok(v, r.p50_wait, 0.5) and _rank_ok(v, r.p90_wait, 0.9)


def test_spend_quartiles_per_ticket(spark, data_dir):
    from turnstile.plans.sql_parts import CLEAN_VISITS_CTE

    con = duckdb.connect()
    for t in ("fact_visits", "dim_ticket"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    spends = {}
    for name, s in con.execute(
        f"WITH {CLEAN_VISITS_CTE} SELECT t.ticket_type_name, v.spend_cents_clean FROM clean_visits v "
        "LEFT JOIN dim_ticket t ON t.ticket_type_id = v.ticket_type_id WHERE v.spend_cents_clean IS NOT NULL"
    ).fetchall():
        spends.setdefault(name, []).append(s)
    rows = rides.approx_spend_percentiles_by_ticket(spark, data_dir).collect()
    assert {r.ticket_type_name for r in rows} == set(spends)
    for r in rows:
        v = sorted(spends[r.ticket_type_name])
        assert r.n_visits == len(v)
        assert all(_rank_ok(v, x, q) for x, q in ((r.p25, 0.25), (r.p50, 0.5), (r.p75, 0.75)))
