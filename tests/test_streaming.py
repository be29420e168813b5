"""Streaming loaders and incremental loads: exact results and restarts.

The landing files are small tables built here; each file is one arrival.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from turnstile.operators.cleaning import clean_purchases, clean_visits
from turnstile.sources.schemas import FACT_PURCHASES, FACT_VISITS
from turnstile.streaming import incremental

T0 = dt.datetime(2024, 5, 1, 10, 0, tzinfo=dt.timezone.utc)


def _ts(hours):
    return T0 + dt.timedelta(hours=hours)


def _land(spark, landing, schema, arrivals, start=0):
    """Write each arrival as its own file, dated in arrival order."""
    for i, rows in enumerate(arrivals, start=start):
        path = os.path.join(landing, f"arrival={i:04d}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_600_000_000 + i * 60,) * 2)


def _rides():
    # Copies share the six copy columns; 3 and 4 copy 1 (4 arrives later), 6 copies 5 with a NULL wait.
    return [
        [(1, 10, 100, "10:00", 5, 4, "Y", _ts(0)), (2, 11, 100, "10:05", None, 3, None, _ts(0))],
        [(3, 10, 100, "10:00", 5, 4, "Y", _ts(5)), (5, 12, 101, "11:00", None, 2, "N", _ts(6))],
        [(6, 12, 101, "11:00", None, 2, "N", _ts(30)), (4, 10, 100, "10:00", 5, 4, "Y", _ts(30))],
        [(7, None, None, None, None, None, None, _ts(40)), (8, None, None, None, None, None, None, _ts(41))],
    ]


def _ids(df, col="ride_event_id"):
    return sorted(r[0] for r in df.select(col).collect())


def _purchases():
    # Re-delivered purchase 2 is an identical row; amounts are money text.
    p1 = (1, 10, " Food ", "Corn Dog", "$1,250", " card", _ts(0))
    p2 = (2, 10, "Merch", "Hat", "usd 900", "CASH ", _ts(1))
    p3 = (3, 11, None, None, "n/a", None, _ts(2))
    return [[p1, p2], [p2, p3], [p2]]


def _visit(vid, day, spend, hours):
    return (vid, 1, 1, day, 2, "09:00", "17:00", spend, None, _ts(hours))


def test_incremental_visit_load_equals_one_full_clean_and_resumes(spark, scratch_dir):
    d = dt.date(2024, 5, 1)
    raw = spark.createDataFrame(
        [_visit(1, d, "10", 0), _visit(2, d, "$1,000", 30), _visit(3, None, " ", 60),
         _visit(4, dt.date(2024, 4, 30), "5", 90), _visit(5, d, "n/a", 91)], FACT_VISITS)
    table, progress = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "p")
    incremental.upsert_visits_by_arrival_day(spark, raw, table, progress, days_per_batch=1, max_batches=2)
    out = incremental.upsert_visits_by_arrival_day(spark, raw, table, progress, days_per_batch=1)
    want = clean_visits(raw)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, want.collect()))
    again = incremental.upsert_visits_by_arrival_day(spark, raw, table, progress)
    assert again.count() == 5
    # The layout has one folder per visit month, in the newest version that touched it.
    assert set(incremental.month_versions(spark, progress)) == {"2024-04", "2024-05", None}
    folders = {os.path.basename(os.path.dirname(f)) for f in out.inputFiles()}
    assert folders == {"visit_month=2024-04", "visit_month=2024-05", "visit_month=__HIVE_DEFAULT_PARTITION__"}


def test_a_stop_before_the_switch_to_new_months_loses_nothing(spark, scratch_dir):
    d = dt.date(2024, 5, 1)
    raw = spark.createDataFrame([_visit(1, d, "10", 0), _visit(2, d, "20", 60 * 24), _visit(3, None, "5", 60 * 48)], FACT_VISITS)
    table, progress = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "p")
    load = lambda **options: incremental.upsert_visits_by_arrival_day(spark, raw, table, progress, **options)
    assert load(max_batches=1).count() == 1
    # New versions of the months are written, and the load stops before it records them.
    rest = clean_visits(raw.where("visit_id > 1"))
    incremental.merge_visit_batch(spark, rest, table, incremental.month_versions(spark, progress), "version=stopped")
    assert incremental.read_visits_table(spark, table, progress, rest.schema).count() == 1
    assert sorted(r.visit_id for r in load().collect()) == [1, 2, 3]


def test_purchase_merge_is_idempotent_and_equals_full_clean(spark, scratch_dir):
    raw = spark.createDataFrame([r for a in _purchases() for r in a], FACT_PURCHASES)
    before, batch = incremental.cutoff_split(raw, F.lit(_ts(1)))
    target = clean_purchases(before)
    once = incremental.merge_purchases(target, batch)
    twice = incremental.merge_purchases(once, batch)
    full = clean_purchases(raw)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, full.collect()))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, full.collect()))


def test_arrival_ranges_select_the_same_rows_as_arrival_days(spark, sf001):
    import random

    visits = spark.read.parquet(os.path.join(sf001, "fact_visits.parquet"))
    all_days = sorted(r[0] for r in visits.select(incremental.arrival_day(F.col("loaded_at"))).distinct().collect())
    rnd = random.Random(5)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for size in (1, 3, 40):
            start = rnd.randrange(len(all_days) - size)
            # A run of consecutive days plus scattered single days.
            days = all_days[start:start + size] + rnd.sample(all_days, 3)
            ranged = visits.where(incremental.arrival_in_days(F.col("loaded_at"), days))
            by_day = visits.where(incremental.arrival_day(F.col("loaded_at")).isin(days))
            assert ranged.count() == by_day.count() > 0
            assert ranged.exceptAll(by_day).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_purchase_merge_writes_only_touched_blocks_and_survives_a_stop(spark, scratch_dir, monkeypatch):
    # Ids 1..35 in blocks of 10; the batch re-delivers 12 unchanged, updates 13 and adds 41.
    rows = [(i, i, "Food", "Item", f"${i}", "card", _ts(0)) for i in range(1, 36)]
    batch_rows = [rows[11], rows[11], (13, 13, " Merch ", "Hat", "usd 99", "CASH ", _ts(5)),
                  (41, 40, "Food", "Pie", "n/a", None, _ts(5))]
    before = spark.createDataFrame(rows, FACT_PURCHASES)
    batch = spark.createDataFrame(batch_rows, FACT_PURCHASES)
    table = os.path.join(scratch_dir, "purchases")
    incremental.write_purchase_table(clean_purchases(before), table, block_ids=10)
    first = incremental.purchase_versions(spark, table)
    assert set(first) == {0, 1, 2, 3}

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(incremental, "_record_purchase_version", stop)
        incremental.merge_purchases_in_place(spark, batch, table, block_ids=10)
    schema = clean_purchases(before).schema
    assert sorted(map(tuple, incremental.read_purchase_table(spark, table, schema).collect())) == sorted(map(tuple, clean_purchases(before).collect()))

    once = incremental.merge_purchases_in_place(spark, batch, table, block_ids=10)
    want = incremental.merge_purchases(clean_purchases(before), batch)
    once_rows = sorted(map(tuple, once.collect()))
    assert once_rows == sorted(map(tuple, want.select(*once.columns).collect()))
    assert [r for r in once_rows if r[0] == 13][0][-1] == 99
    second = incremental.purchase_versions(spark, table)
    assert {b for b in second if second[b] != first.get(b)} == {1, 4}
    again = incremental.merge_purchases_in_place(spark, batch, table, block_ids=10)
    assert sorted(map(tuple, again.collect())) == once_rows == sorted(map(tuple, once.collect()))
    incremental.write_purchase_table(clean_purchases(batch), table, block_ids=10)
    assert incremental.read_purchase_table(spark, table, schema).count() == 3
