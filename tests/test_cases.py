"""Hand-computed cases of the operators, including row order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from turnstile.operators import analytics, calendar, cleaning, features, profiling
from turnstile.sources.schemas import DIM_TICKET, FACT_RIDE_EVENTS

D = dt.date


def _tickets(spark, rows):
    return spark.createDataFrame(rows, DIM_TICKET)


def _dates(spark):
    return calendar.date_dimension(spark, "2025-07-01", "2025-07-08")


def test_calendar_dimension_eight_days(spark):
    rows = _dates(spark).orderBy("date_id").collect()
    assert len(rows) == 8
    assert rows[0].day_name == "Tuesday" and rows[-1].day_name == "Tuesday"
    assert [r.is_weekend for r in rows] == [0, 0, 0, 0, 1, 1, 0, 0]
    assert {r.season for r in rows} == {"Summer"}


def test_calendar_daily_visits_keeps_empty_days(spark):
    dates = _dates(spark)
    visits = calendar.date_key(spark.createDataFrame(
        [(1, D(2025, 7, 1)), (2, D(2025, 7, 1)), (3, D(2025, 7, 3)), (4, None), (5, D(2025, 8, 1))],
        "visit_id long, visit_date date"))
    daily = {r.date_iso: r.daily_visits for r in calendar.calendar_daily_visits(dates, visits).collect()}
    assert daily[D(2025, 7, 1)] == 2 and daily[D(2025, 7, 2)] == 0 and len(daily) == 8
    assert calendar.visits_without_date(visits, dates).first()[0] == 2


def test_peak_days_ranks_and_running_totals(spark):
    daily = spark.createDataFrame(
        [(D(2025, 7, i + 1), "x", 1, s) for i, s in enumerate([10, 50, 50, 40, 30])],
        "date_iso date, day_name string, daily_visits long, daily_spend_cents long")
    rows = analytics.peak_days(daily, 3, "spend").collect()
    assert [r.visit_date.day for r in rows] == [2, 3, 4, 5]
    assert [r.rank_by_spend for r in rows] == [1, 1, 2, 3]
    assert [r.spend_cumulative for r in rows] == [60, 110, 150, 180]


def test_rfm_rank_with_ties_and_guest_without_visits(spark):
    guests = spark.createDataFrame([(1, "CA"), (2, "CA"), (3, "CA"), (4, "CA"), (5, None)],
                                   "guest_id long, home_state string")
    visits = spark.createDataFrame(
        [(10, 1, D(2025, 7, 1), 100), (11, 2, D(2025, 7, 2), 100), (12, 3, D(2025, 7, 5), 50),
         (13, 5, D(2025, 7, 3), None)],
        "visit_id long, guest_id long, visit_date date, spend_cents_clean long")
    for opts in ({}, {"force_blocked": True, "blocks": 3}):
        out = {r.guest_id: r for r in analytics.rfm_clv_rank(guests, visits, **opts).collect()}
        assert [out[g].clv_rank_in_state for g in (1, 2, 3, 4)] == [1, 1, 3, 4]
        assert (out[4].monetary_cents, out[4].frequency, out[4].recency_days) == (None, None, None)
        assert out[3].recency_days == 0 and out[1].recency_days == 4
        assert out[5].monetary_cents is None and out[5].clv_rank_in_state == 1


def test_spend_increase_share_counts_null_current_as_not_increased(spark):
    visits = spark.createDataFrame(
        [(i, 7, 1, D(2025, 7, i), s) for i, s in enumerate([100, 200, None, 300, 300], start=1)],
        "visit_id long, guest_id long, ticket_type_id long, visit_date date, spend_cents_clean long",
    ).withColumns({"date_id": F.lit(None).cast("int"), "party_size": F.lit(1)})
    tickets = _tickets(spark, [(1, "Day Pass", 8000, "none")])
    deltas = analytics.spend_delta(visits, tickets, _dates(spark))
    share = analytics.spend_increase_share(deltas).first()
    assert (share.previous_visit_spends, share.delta_visits_spend, share.share_repeat_visit_pct) == (3, 1, 33.3)


def test_ticket_switch_flags_and_share(spark):
    names = {1: "A", 2: "B"}
    histories = {1: [1, 2, 1], 2: [1, 1], 3: [1], 4: [None, 1]}
    rows, vid = [], 0
    for g, tickets in histories.items():
        for day, t in enumerate(tickets, start=1):
            vid += 1
            rows.append((vid, g, t, D(2025, 7, day)))
    visits = spark.createDataFrame(rows, "visit_id long, guest_id long, ticket_type_id long, visit_date date")
    tickets = _tickets(spark, [(k, v, 100, None) for k, v in names.items()])
    flags = analytics.ticket_switch_flags(visits, tickets).orderBy("guest_id", "visit_date").collect()
    by_guest = {}
    for r in flags:
        by_guest.setdefault(r.guest_id, []).append(r.switched_flag)
    assert by_guest == {1: [0, 1, 0], 2: [0, 0], 3: [0], 4: [0, 1]}
    share = analytics.ticket_switch_share(visits, tickets).first()
    assert (share.potential_switchers, share.guest_switched, share.share_switched_pct) == (3, 2, 66.7)


def test_flag_peak_marks_the_first_of_tied_maxima(spark):
    report = spark.createDataFrame([("a", 5), ("b", 9), ("c", 9), ("d", None)], "k string, m long")
    out = {r.k: r.is_peak for r in analytics.flag_peak(report, "m", ["k"]).collect()}
    assert out == {"a": False, "b": True, "c": False, "d": False}
    empty = spark.createDataFrame([("a", None)], "k string, m long")
    assert analytics.flag_peak(empty, "m", ["k"]).first().is_peak is False


def test_duplicates_and_keep_first(spark):
    rides = spark.createDataFrame(
        [(7, 1, 1, "10:00", None, 3, "Y", None), (3, 1, 1, "10:00", None, 3, "Y", None),
         (9, 1, 1, "10:00", None, 3, "Y", None), (5, 1, 1, "10:00", 5, 3, "Y", None)],
        FACT_RIDE_EVENTS)
    groups = cleaning.duplicate_groups(rides).collect()
    assert [g.duplicate_count for g in groups] == [3]
    assert cleaning.duplicate_surplus(rides).first()[0] == 2
    kept = cleaning.dedup_keep_first(rides)
    assert sorted(r.ride_event_id for r in kept.collect()) == [3, 5]
    assert cleaning.duplicate_groups(kept).count() == 0
    assert sorted(r.ride_event_id for r in cleaning.dedup_keep_first(kept).collect()) == [3, 5]


def test_orphans_count_null_keys(spark):
    child = spark.createDataFrame([(1,), (99,), (None,), (99,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    assert cleaning.orphan_rows(child, "k", parent, "k").first()[0] == 3


def test_wait_histogram_order_and_counts(spark):
    rides = spark.createDataFrame([(w,) for w in [0, 15, 16, 30, 31, 60, 61, None, -1]], "wait_minutes int")
    rows = [(r.wait_bins, r.num_events) for r in profiling.wait_histogram(rides).collect()]
    assert rows == [(None, 1), ("0-15", 2), ("16-30", 2), ("31-60", 2), ("60+", 1), ("NULL", 1)]


def test_satisfaction_mean_rounds_exact_half_up(spark):
    rides = spark.createDataFrame([(1, 1)] * 199 + [(1, 2)], "attraction_id long, satisfaction_rating int")
    attractions = spark.createDataFrame([(1, "Comet", "Coaster")], "attraction_id long, attraction_name string, "
                                                                    "category string")
    assert profiling.satisfaction_by_attraction(rides, attractions).first().avg_ratings == 1.01


def test_value_segments_boundaries(spark):
    purchases = spark.createDataFrame(
        [(1, 1999), (2, 2000), (3, 4999), (4, 5000), (5, None), (6, 1000), (6, -1500)],
        "visit_id long, amount_cents_clean long")
    out = {r.visit_id: r.value_segment for r in features.value_segments(purchases).collect()}
    assert out == {1: "LOW", 2: "MEDIUM", 3: "MEDIUM", 4: "HIGH", 6: "LOW"}


def test_standardize_and_state(spark):
    p = spark.createDataFrame([(" card", " food ", " Corn  Dog ")], "payment_method string, category string, "
                                                                    "item_name string")
    r = cleaning.standardize_text(p).first()
    assert (r.payment_method, r.category, r.item_name) == ("CARD", "food", "Corn  Dog")
