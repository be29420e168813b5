"""Writers and table maintenance: round trips, idempotence and layouts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from turnstile.operators import cleaning
from turnstile.operators.calendar import date_dimension
from turnstile.plans import prepare, reports
from turnstile.plans.common import CleanStar
from turnstile.sources import tables, writes
from turnstile.sources.tables import Star
from turnstile.sources.schemas import DIM_DATE, FACT_VISITS


def test_create_table_if_absent_creates_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "cal")
    first = writes.create_table_if_absent(spark, None, DIM_DATE, path)
    assert first.count() == 0 and first.columns == DIM_DATE.fieldNames()
    date_dimension(spark, "2025-07-01", "2025-07-02").write.mode("overwrite").parquet(path)
    again = writes.create_table_if_absent(spark, None, DIM_DATE, path)
    assert again.count() == 2


def test_create_table_if_absent_by_name(spark, scratch_dir):
    name = "cal_" + os.path.basename(scratch_dir).replace("-", "_")
    t = writes.create_table_if_absent(spark, name, DIM_DATE, os.path.join(scratch_dir, "t"))
    assert t.count() == 0 and spark.catalog.tableExists(name)
    assert writes.create_table_if_absent(spark, name, DIM_DATE, "/nowhere").count() == 0


def test_insert_or_ignore_existing_rows_win(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    batch = spark.createDataFrame([(1, "b"), (2, "c"), (2, "d"), (None, "e"), (3, None)], "k int, v string")
    out = writes.insert_or_ignore(target, batch, key="k", required=("k", "v"), order_by=("v",))
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (2, "c")]
    assert sorted(map(tuple, writes.insert_or_ignore(out, batch, "k", ("k", "v"), ("v",)).collect())) == [
        (1, "a"), (2, "c")]


def test_add_column_update_where_and_lookup(spark):
    df = spark.createDataFrame([(1, "  "), (2, " VIPDAY"), (3, None)], "id long, code string")
    once = writes.add_column(df, "Extra", "bigint")
    assert writes.add_column(once, "extra", "bigint").columns == ["id", "code", "Extra"]
    upd = writes.update_where(df, {"code": F.lit(None).cast("string")}, F.trim("code") == "")
    assert [r.code for r in upd.orderBy("id").collect()] == [None, " VIPDAY", None]
    lookup = spark.createDataFrame([(1, 10), (2, None)], "id long, v long")
    filled = writes.update_from_lookup(writes.add_column(df, "x", "bigint").withColumn("x", F.lit(5).cast("bigint")),
                                       lookup, "id", "x", "v")
    assert [r.x for r in filled.orderBy("id").collect()] == [10, 5, 5]


def test_create_view_replaces_definition(spark):
    writes.create_view(spark.range(3), "tiny_view")
    assert writes.create_view(spark.range(5), "tiny_view").count() == 5
    assert spark.table("tiny_view").count() == 5


def test_date_clustered_write_round_trip_and_month_read(spark, scratch_dir, sf0001):
    from turnstile.operators.cleaning import clean_visits

    clean = clean_visits(tables.read_table(spark, sf0001, "fact_visits"))
    path = os.path.join(scratch_dir, "by_month")
    writes.date_clustered_write(clean, path)
    back = spark.read.parquet(path)
    assert back.drop("visit_month").exceptAll(clean.select(back.drop("visit_month").columns)).count() == 0
    assert back.count() == clean.count()
    july = back.where(F.col("visit_month") == "2024-07")
    assert july.count() == clean.where(F.date_format("visit_date", "yyyy-MM") == "2024-07").count()
    assert "PartitionFilters: [isnotnull(visit_month" in july._jdf.queryExecution().executedPlan().toString()


def test_export_report_csv_round_trip_keeps_order_and_nulls(spark, scratch_dir):
    report = spark.createDataFrame(
        [(None, None, 3, 10, False), (dt.date(2024, 1, 1), "Monday", 5, None, True),
         (dt.date(2024, 1, 2), "", 1, 7, False)],
        "date_iso date, day_name string, daily_visits long, daily_spend_cents long, is_peak boolean")
    for fmt in ("csv", "parquet"):
        path = os.path.join(scratch_dir, fmt)
        writes.export_report(report, path, fmt)
        writes.export_report(report, path, fmt)
        back = writes.read_report(spark, path, report.schema, fmt).collect()
        want = report.collect()
        if fmt == "csv":
            # CSV cannot tell an empty string from NULL.
            want = [r if r.day_name != "" else r.asDict() | {"day_name": None} for r in want]
            want = [tuple(r.values()) if isinstance(r, dict) else tuple(r) for r in want]
            assert [tuple(r) for r in back] == want
        else:
            assert back == want


def test_table_scan_rejects_unknown_columns(spark, sf0001):
    import pytest

    sub = tables.table_scan(spark, sf0001, "fact_visits", ["loaded_at", "visit_id"])
    assert sub.columns == ["loaded_at", "visit_id"]
    assert tables.table_scan(spark, sf0001, "fact_visits").columns == FACT_VISITS.fieldNames()
    with pytest.raises(ValueError):
        tables.table_scan(spark, sf0001, "fact_visits", ["nope"])
    preview = tables.table_preview(tables.read_table(spark, sf0001, "fact_purchases"), 0)
    assert preview.count() == 0


def test_prepared_rides_reports_equal_a_separate_grouping_and_keep_the_surplus_law(spark, scratch_dir):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    out = prepare.prepare_ride_events(spark, path, scratch_dir)
    raw = Star(spark, path).rides
    groups = spark.read.parquet(os.path.join(scratch_dir, "_reports", "ride_copy_groups"))
    surplus = spark.read.parquet(os.path.join(scratch_dir, "_reports", "ride_copy_surplus")).first()[0]
    want = cleaning.duplicate_groups(raw)
    assert sorted(map(tuple, groups.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert surplus == cleaning.duplicate_surplus(raw).first()[0] > 0
    assert raw.count() - out.count() == surplus
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, cleaning.clean_rides(raw).collect()), key=str)


def test_quarantine_splits_every_clean_visit_row_into_passed_or_reasoned(spark, scratch_dir):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    reasons = reports.visits_quarantine(spark, path, scratch_dir)
    passed = spark.read.parquet(os.path.join(scratch_dir, "visits_passed"))
    star = CleanStar(spark, path)
    clean = star.clean_visits
    # Passed rows meet every key check on their own.
    assert passed.join(star.guests.select("guest_id"), "guest_id", "left_anti").count() == 0
    assert passed.join(star.tickets.select("ticket_type_id"), "ticket_type_id", "left_anti").count() == 0
    assert passed.join(star.dates.select("date_id"), "date_id", "left_anti").count() == 0
    assert passed.where(F.col("total_spend_cents").isNotNull() & F.col("spend_cents_clean").isNull()).count() == 0
    # No clean row is lost or invented, and every row left out has a reason for its visit id.
    assert passed.select(*clean.columns).exceptAll(clean).count() == 0
    left_out = clean.exceptAll(passed.select(*clean.columns))
    assert left_out.count() > 0
    assert left_out.join(reasons, "visit_id", "left_anti").count() == 0
