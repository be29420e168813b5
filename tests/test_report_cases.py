"""Reports on tickets, spend, promotions and attendance, worked out by hand from small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from turnstile.functions.clock import clock_hour
from turnstile.operators import analytics, calendar, profiling
from turnstile.sources.schemas import DIM_TICKET

D = dt.date


@pytest.fixture(scope="module")
def tickets(spark):
    return spark.createDataFrame([(1, "Day", 100, None), (2, "Plus", 200, None), (3, "Family", 100, None), (4, "Pass", None, None)], DIM_TICKET)


@pytest.fixture(scope="module")
def histories(spark):
    """Each guest's tickets on successive days."""
    tickets_of = {1: [1, 2, 1], 2: [1, 3, 3], 3: [2, 4], 4: [None, None], 5: [9, 1], 6: [1], None: [1, 2]}
    rows = [(guest, ticket, D(2025, 7, day)) for guest, used in tickets_of.items() for day, ticket in enumerate(used, start=1)]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "visit_id long, guest_id long, ticket_type_id long, visit_date date")


def test_moves_between_tickets_by_price(histories, tickets):
    found = {tuple(r)[:3]: r.n for r in analytics.ticket_transitions(histories, tickets).select("prev_ticket", "current_ticket", "direction", "n").collect()}
    assert found == {
        ("Day", "Plus", "upgrade"): 1, ("Plus", "Day", "downgrade"): 1, ("Day", "Family", "lateral"): 1, ("Family", "Family", "same"): 1,
        ("Plus", "Pass", "unknown"): 1, (None, None, "same"): 1, (None, "Day", "unknown"): 1,
    }


def test_switchers_by_first_ticket(histories, tickets):
    found = {r.first_ticket: (r.potential_switchers, r.guest_switched) for r in analytics.switch_share_by_first_ticket(histories, tickets).collect()}
    assert found["Day"] == (2, 2) and found["Plus"] == (1, 1) and found[None][0] == 2 and len(found) == 3


def test_spend_increases_by_weekday_and_party(spark):
    rows = [("Monday", 2, None, 5), ("Monday", 2, 5, 6), ("Monday", None, 6, 6), ("Sunday", 2, 6, None), (None, 3, 1, 2)]
    deltas = spark.createDataFrame(rows, "day_name string, party_size int, prev_spend long, curr_spend long")
    found = {(r.factor, r.level): (r.comparable_visits, r.increased_visits, r.share_increased_pct) for r in analytics.spend_increase_by_factor(deltas).collect()}
    assert found == {
        ("day_name", "Monday"): (2, 1, 50), ("day_name", "Sunday"): (1, 0, 0), ("day_name", None): (1, 1, 100),
        ("party_size", "2"): (2, 1, 50), ("party_size", "3"): (1, 1, 100), ("party_size", None): (1, 0, 0),
    }


def test_spend_by_category_and_promotion(spark):
    rows = [("Food", "CARD", 5), ("Food", "CARD", None), ("Food", None, -2), (None, "CASH", None)]
    found = analytics.purchase_category_spend(spark.createDataFrame(rows, "category string, payment_method string, amount_cents_clean long"))
    assert {tuple(r) for r in found.collect()} == {("Food", "CARD", 2, 5, 1), ("Food", None, 1, -2, 0), (None, "CASH", 1, 0, 1)}
    rows = [("VIPDAY", 10), ("VIPDAY", 5), ("VIPDAY", None), ("", None), (None, 3)]
    found = analytics.promo_code_performance(spark.createDataFrame(rows, "promotion_code string, spend_cents_clean long"))
    assert {r.promotion_code: (r.visits, r.spend_cents, r.avg_spend_cents) for r in found.collect()} == {"VIPDAY": (3, 15, 7.5), "": (1, 0, None)}


def test_weekdays_in_order_with_undated_visits_first(spark):
    dates = calendar.date_dimension(spark, "2025-07-01", "2025-07-08")  # two Tuesdays
    rows = [(1, D(2025, 7, 1), 2), (2, D(2025, 7, 1), 3), (3, D(2025, 7, 8), None), (4, D(2025, 7, 7), 1), (5, None, 9)]
    visits = calendar.date_key(spark.createDataFrame(rows, "visit_id long, visit_date date, party_size int"))
    party = [tuple(r) for r in profiling.party_size_by_weekday(visits, dates).collect()]
    assert party == [(9, None), (1, "Monday"), (2.5, "Tuesday")]
    found = [tuple(r) for r in analytics.weekday_attendance(calendar.calendar_daily_visits(dates, visits)).collect()]
    assert found[:3] == [("Monday", 1, 1, 1), ("Tuesday", 2, 3, 1.5), ("Wednesday", 1, 0, 0)] and len(found) == 7


def test_lifetime_value_by_state_highest_first(spark):
    guests = spark.createDataFrame([(1, "NY"), (2, "NY"), (3, "CA"), (4, None), (5, "TX")], "guest_id long, home_state string")
    visits = spark.createDataFrame([(1, 100), (1, 50), (2, None), (3, 500), (9, 70), (None, 80), (4, 150)], "guest_id long, spend_cents_clean long")
    found = [tuple(r) for r in analytics.clv_by_state(guests, visits).collect()]
    assert found == [("CA", 500, 5.0), (None, 150, 1.5), ("NY", 150, 1.5), ("TX", 0, 0.0)]


def test_a_clock_time_ends_with_its_last_digit(spark):
    times = spark.createDataFrame([("09:00\n",), ("09:00",)], "t string")
    assert [r[0] for r in times.select(clock_hour(times.t)).collect()] == [None, 9]
