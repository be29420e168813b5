"""Model jobs: held-out quality against simple baselines, and output shape."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from turnstile.operators import analytics, future_value, models
from turnstile.plans import models as model_jobs
from turnstile.plans.common import CleanStar


def test_repeat_visit_model_beats_chance_on_held_out_guests(spark, sf001):
    star = CleanStar(spark, sf001)
    scores, auc = models.repeat_visit_model(star.clean_visits, star.clean_purchases, star.guests)
    assert auc > 0.55
    assert scores.count() == star.guests.count()
    assert scores.where((F.col("return_probability") < 0) | (F.col("return_probability") > 1)).count() == 0


def test_satisfaction_model_beats_the_mean_on_held_out_rides(spark, sf001):
    star = CleanStar(spark, sf001)
    preds, rmse, baseline = models.satisfaction_model(star.clean_rides, star.attractions)
    assert rmse <= baseline
    assert preds.count() == star.clean_rides.where(F.col("satisfaction_rating").isNull()).count()
    assert preds.where((F.col("predicted_rating") < 1) | (F.col("predicted_rating") > 5)).count() == 0


def test_guest_segments_cover_every_visiting_guest(spark, sf001):
    star = CleanStar(spark, sf001)
    rfm = analytics.guest_rfm(star.clean_visits).where(F.col("guest_id").isNotNull())
    seg = models.guest_segments(rfm, k=4)
    assert seg.count() == rfm.count()
    assert sorted(r[0] for r in seg.select("segment").distinct().collect()) == [0, 1, 2, 3]
    # Segments are numbered by spend: mean spend rises with the segment number.
    means = [r[1] for r in seg.groupBy("segment").agg(F.avg("monetary_cents")).orderBy("segment").collect()]
    assert means == sorted(means)


def test_forecast_covers_the_days_after_the_last_visit(spark, sf001):
    out = model_jobs.daily_visits_forecast(spark, sf001)
    rows = out.orderBy("date_iso").collect()
    assert len(rows) == 28
    last = CleanStar(spark, sf001).visits.agg(F.max("visit_date")).first()[0]
    assert (rows[0].date_iso - last).days == 1
    assert all(r.forecast_visits >= 0 and r.forecast_spend_cents >= 0 for r in rows)


def test_future_spend_beats_repeating_the_past_year(spark, sf001):
    star = CleanStar(spark, sf001)
    predicted, error = future_value.future_spend(star.clean_visits)
    found = error.first()
    assert found.guests > 1000 and found.rmse < found.repeated_rmse and found.mean_error < found.repeated_mean_error
    rows = model_jobs.guest_future_value(spark, sf001).collect()
    expected = star.visits.where("visit_date IS NOT NULL").select("guest_id").distinct().join(star.guests, "guest_id", "left_semi")
    assert len(rows) == expected.count() == len({r.guest_id for r in rows})
    assert all(0 <= r.predicted_spend_cents < math.inf for r in rows)
    assert predicted.count() >= len(rows)


def test_guest_years_know_nothing_of_the_days_after(spark):
    """Made-up visits around a day: the day itself is past, the horizon's last day counts, the one after it doesn't."""
    day = dt.date(2024, 6, 1)
    visits = [(1, 0, 5), (1, -364, 7), (1, -365, 11), (1, 1, 13), (1, 365, 17), (1, 366, 19), (2, 1, 23), (3, -400, 29), (4, -10, None), (None, 0, 1)]
    rows = [(g, day + dt.timedelta(days=n), s) for g, n, s in visits] + [(1, None, 31)]
    frame = spark.createDataFrame(rows, "guest_id long, visit_date date, spend_cents_clean long")
    found = {r.guest_id: (r.visits, r.spend, r.recent_visits, r.days_away, r.label) for r in future_value.guest_years(frame, day, 365).collect()}
    assert found == {1: (2, 12, 1, 0, 30), 3: (0, 0, 0, 365, 0), 4: (1, 0, 1, 10, 0)}


def test_future_spend_without_enough_history(spark):
    """Made-up visits of a few days: spend so far is repeated, and nothing is learned from an empty table."""
    frame = spark.createDataFrame([(1, dt.date(2024, 6, 1), 5), (1, dt.date(2024, 6, 9), 7), (2, dt.date(2024, 6, 2), -3)], "guest_id long, visit_date date, spend_cents_clean long")
    predicted, error = future_value.future_spend(frame)
    assert {r.guest_id: r.predicted_spend_cents for r in predicted.collect()} == {1: 12, 2: 0} and error is None
    assert future_value.future_spend(frame.limit(0))[0].count() == 0
