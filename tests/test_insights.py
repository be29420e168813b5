"""Occupancy, bundles, sequences, recommendations and return times on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from turnstile.operators import baskets, crowds, recommend, returns, visit_table
from turnstile.plans import insights

D = dt.date
RNG = random.Random(11)
VISIT = "visit_id long, guest_id long, ticket_type_id long, visit_date date"
TICKET = "ticket_type_id long, ticket_type_name string"


def test_occupancy_past_midnight_and_at_equal_times(spark):
    rows = [
        (D(2025, 7, 5), "22:30", "00:00", 2), (D(2025, 7, 5), "22:30", "00:10", 3), (D(2025, 7, 5), "9:00", "9:00", None),
        (D(2025, 7, 5), " 2024-01-01 09:30:59 ", "10:00", 1), (D(2025, 7, 5), "10:00", "9:59", 10), (None, "09:00", "10:00", 1),
        (D(2025, 7, 7), "24:00", "10:00", 1), (D(2025, 7, 7), "9:00:00", "10:00", 1), (D(2025, 7, 7), "12:00", None, 1),
    ]
    visits = spark.createDataFrame(rows, "visit_date date, entry_time string, exit_time string, party_size int")
    found = {(r.park_date.day, r.park_hour): (r.visits, r.people) for r in crowds.park_occupancy_by_hour(visits).collect()}
    expected = {(5, 9): (2, 1), **{(5, h): (1, 10) for h in range(10, 22)}, (5, 22): (3, 15), (5, 23): (3, 15), (6, 0): (2, 13)}
    assert found == expected | {(6, h): (1, 10) for h in range(1, 10)}


def test_change_drivers_agree_on_every_day(spark, sf0001):
    drivers = insights.attendance_change_drivers(spark, sf0001)
    sums = drivers.groupBy("visit_date").pivot("factor", ["home_state", "promotion_code", "ticket"]).agg(F.sum("excess_visits")).collect()
    assert len(sums) > 900 and all(r.home_state == r.promotion_code == r.ticket for r in sums)


@pytest.mark.parametrize("large_basket", [200, 3])
def test_item_pairs_equal_brute_force(spark, large_basket):
    rows = [(RNG.choice([None, *range(1, 9)]), RNG.choice(["a", "A", "bé", "c", "d", "e", "", None])) for _ in range(60)] + [(0, f"i{i}") for i in range(30)]
    held = defaultdict(set)
    for visit, item in rows:
        if visit is not None and item:
            held[visit].add(item)
    single = Counter(i for items in held.values() for i in items)
    both = Counter(p for items in held.values() for p in itertools.combinations(sorted(items), 2))
    found = baskets.items_bought_together(spark.createDataFrame(rows, "visit_id long, item_name string"), large_basket, parts=4).collect()
    assert {(r.item_a, r.item_b): (r.baskets_both, r.baskets_a, r.baskets_b) for r in found} == {(a, b): (n, single[a], single[b]) for (a, b), n in both.items()}
    assert all(r.lift == pytest.approx(r.baskets_both * len(held) / (r.baskets_a * r.baskets_b)) for r in found) and len(found) == len(both)


def test_ride_sequences_equal_brute_force(spark):
    rows = [(visit, RNG.randint(1, 4), f"{RNG.choice([9, 10, 11])}:0{RNG.randint(0, 3)}") for visit in range(12) for _ in range(5)]
    rows += [(0, 99, "12:00"), (77, 1, "12:00"), (1, 1, "25:00"), (1, 2, None), (None, 1, "09:00")]
    rides = spark.createDataFrame(rows, "visit_id long, attraction_id long, ride_time string")
    visits = spark.range(12).withColumnRenamed("id", "visit_id")
    attractions = spark.range(1, 5).withColumnRenamed("id", "attraction_id")
    counts = Counter()
    for visit in range(12):
        day = [(int(t.split(":")[0]) * 60 + int(t.split(":")[1]), a) for v, a, t in rows if v == visit and t and t[:2] != "25" and a < 5]
        followed = set()
        for n in range(2, len(day) + 1):
            for chosen in itertools.permutations(day, n):
                if all(x[0] < y[0] for x, y in itertools.pairwise(chosen)):
                    followed.add(tuple(a for _, a in chosen))
        counts.update(followed)
    for share, least in ((0.0, 2), (0.4, 5)):
        found = {tuple(r["sequence"]): r.visits for r in baskets.ride_sequences(rides, visits, attractions, share).collect()}
        assert found == {s: n for s, n in counts.items() if n >= least} and found
    assert baskets.ride_sequences(rides.limit(0), visits, attractions).count() == 0


def test_return_curve_by_hand(spark):
    day = lambda n: D(2025, 7, 1 + n)
    rows = [(1, 1, 1, day(0)), (2, 1, 2, day(2)), (3, 2, 1, day(1)), (4, 2, 2, day(1)), (5, 3, 3, day(0)), (6, 3, 1, day(4)), (7, 4, 9, day(3)), (8, None, 1, day(4)), (9, 5, 1, None)]
    tickets = spark.createDataFrame([(1, "Day"), (2, "Year"), (3, "Day")], TICKET)
    found = returns.time_to_return(spark.createDataFrame(rows, VISIT), tickets).orderBy("first_ticket", "days").collect()
    # "Day": one guest back after 2 days, one not back within 3, one back after 4; no name: one guest seen for 1 day.
    curve = [(0, 3, 0, 1), (1, 3, 0, 1), (2, 3, 1, 2 / 3), (3, 2, 0, 2 / 3), (4, 1, 1, 0)]
    expected = [(None, 0, 1, 0, 1), (None, 1, 1, 0, 1), *(("Day", *r) for r in curve)]
    assert [tuple(r)[:4] for r in found] == [r[:4] for r in expected]
    assert [r.share_not_back for r in found] == pytest.approx([r[4] for r in expected])


def test_missing_spend_takes_the_closest_mean(spark):
    rows = [(1, 1, 2, 100), (2, 1, 2, 201), (3, 1, 2, None), (4, 1, 5, None), (5, 2, 2, None), (6, None, None, 0), (7, None, None, None), (8, 1, None, None)]
    visits = spark.createDataFrame(rows, "visit_id long, ticket_type_id long, party_size int, spend_cents_clean long")
    found = {r.visit_id: (r.spend_filled_cents, r.basis) for r in visit_table.missing_spend_filled(visits).collect()}
    ticket, everyone = (150.5, "ticket"), (pytest.approx(301 / 3), "all")
    assert found == {1: (100, "recorded"), 2: (201, "recorded"), 3: (150.5, "ticket_and_party"), 4: ticket, 5: everyone, 6: (0, "recorded"), 7: (0, "ticket_and_party"), 8: ticket}
    assert {tuple(r)[1:] for r in visit_table.missing_spend_filled(visits.where("visit_id = 3")).collect()} == {(None, None)}


def test_unified_table_is_replaced_and_read_without_a_shuffle(spark, sf0001, scratch_dir):
    for _ in range(2):
        table = insights.unified_visit_table(spark, sf0001, scratch_dir, "unified_visits_rerun")
    assert table.count() == spark.read.parquet(f"{sf0001}/fact_visits.parquet").count()
    with_self = table.groupBy("visit_id").agg(F.max("rides").alias("most")).join(table.hint("merge"), "visit_id")
    assert with_self.count() == table.count()
    assert "Exchange hashpartitioning" not in with_self._jdf.queryExecution().executedPlan().toString()


def test_recommendations_keep_their_laws_and_beat_the_mean(spark, scratch_dir):
    # Invented tastes: guests of even number like even attractions.
    rows = [(g, a, 1 + 4 * int(g % 2 == a % 2) if RNG.random() < 0.9 else None) for g in range(60) for a in RNG.sample(range(12), 8)]
    rows += [(1 << 40, a, 3) for a in range(12)] + [(70, 3, None)]
    rides = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "ride_event_id long, guest_id long, attraction_id long, satisfaction_rating int")
    cells = recommend.rating_cells(rides)
    error = recommend.rating_error(recommend.learn_ratings(cells, "train_total", "train"), cells).first()
    assert error.held_out_ratings > 50 and error.rmse < 0.7 * error.mean_rating_rmse
    found = defaultdict(list)
    for r in recommend.recommend(recommend.learn_ratings(cells, "total", "ratings"), cells).orderBy("guest_id", "rank").collect():
        found[r.guest_id].append(r)
    ridden = defaultdict(set)
    for g, a, _ in rows:
        ridden[g].add(a)
    assert set(found) == set(range(60))
    for guest, best in found.items():
        assert [r["rank"] for r in best] == [1, 2, 3, 4] and not ridden[guest] & {r.attraction_id for r in best}
        assert all(x.predicted_rating >= y.predicted_rating for x, y in itertools.pairwise(best))
    assert sum(r.attraction_id % 2 == g % 2 for g, best in found.items() for r in best[:1] if {x.attraction_id % 2 for x in best} == {0, 1}) > 40


def test_guests_are_scored_where_their_rows_lie(spark):
    rows = [(1, 1, 10, 5), (2, 1, 11, None), (3, 2, 11, 3), (4, 3, 12, None), (5, 2, 11, 2)]
    schema = "ride_event_id long, guest_id long, attraction_id long, satisfaction_rating int"
    cells = recommend.rating_cells(spark.createDataFrame(rows, schema))
    best = recommend.recommend(recommend.learn_ratings(cells, "total", "ratings"), cells)
    # Guest 1 has ridden all that are rated, and guest 3 rated nothing.
    assert [(r.guest_id, r.rank, r.attraction_id) for r in best.collect()] == [(2, 1, 10)]
    assert "Exchange" not in best._jdf.queryExecution().executedPlan().toString()
    cells = recommend.rating_cells(spark.createDataFrame([], schema))
    model = recommend.learn_ratings(cells, "total", "ratings")
    assert recommend.recommend(model, cells).count() == 0 and recommend.rating_error(model, cells).first().held_out_ratings == 0


def test_recommendation_job_reports_its_error(spark, sf0001, scratch_dir):
    assert insights.attraction_recommendations(spark, sf0001, scratch_dir).where("isnan(predicted_rating) or predicted_rating is null").count() == 0
    error = spark.read.parquet(os.path.join(scratch_dir, "_reports", "rating_error")).first()
    assert 0 < error.rmse < 1.1 * error.mean_rating_rmse


def test_campaign_groups_are_even_and_fixed_by_the_seed(spark):
    rows = [(i, ["CA", None, "NY"][i % 3], ["Y", " yes ", "N", None][i % 4]) for i in range(900)]
    guests = spark.createDataFrame(rows, "guest_id long, home_state string, marketing_opt_in string")
    segments = spark.createDataFrame([(i, "HIGH") for i in range(0, 900, 5)], "guest_id long, value_segment string")
    split = lambda df, seed: {r.guest_id: (r.home_state, r.value_segment, r.test_group) for r in returns.campaign_test_groups(df, segments, seed).collect()}
    first = split(guests, 1)
    assert set(first) == {i for i, _, opt in rows if opt in ("Y", " yes ")} and first == split(guests.repartition(7), 1)
    sizes = Counter(first.values())
    assert all(abs(sizes[s, v, "campaign"] - sizes[s, v, "control"]) <= 1 for s, v, _ in first.values())
    other = split(guests, 2)
    assert 0.4 < sum(first[i] == other[i] for i in first) / len(first) < 0.6
