"""Physical plans: no Python in the hot path, pruned scans, pushed filters, broadcast dimensions."""

from __future__ import annotations

import re

import pytest

from turnstile.plans import attendance, behaviour, cleaning, guests, profiling, rides

JOBS = [
    attendance.daily_performance, attendance.peak_days, attendance.calendar_daily_visits,
    profiling.wait_stats, profiling.null_audit, profiling.satisfaction_by_attraction,
    cleaning.dedup_keep_first, cleaning.orphan_audit, guests.rfm_clv_rank, guests.clv_by_state,
    guests.guest_value_segments, behaviour.spend_delta, behaviour.ticket_switch_share,
    rides.attraction_popularity, rides.approx_wait_percentiles,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(profiling.wait_stats(spark, sf0001))
    scans = re.findall(r"FileScan parquet [^\n]*", plan)
    assert scans and all("wait_minutes" in s and "ride_time" not in s and "visit_id" not in s for s in scans)


def test_purchase_jobs_prune_text_columns(spark, sf0001):
    plan = _plan(guests.guest_value_segments(spark, sf0001))
    assert "item_name" not in plan and "payment_method" not in plan


def test_calendar_is_broadcast(spark, sf0001):
    plan = _plan(attendance.daily_performance(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_copy_dedup_stays_in_hash_aggregate(spark, sf0001):
    plan = _plan(cleaning.dedup_keep_first(spark, sf0001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
