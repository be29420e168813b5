"""Model jobs: guest segments, return-visit scores, future spend, rating predictions and a daily forecast."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import analytics, future_value, models
from turnstile.plans.common import CleanStar
from turnstile.session import checkpoint_dir, new_run_dir
from turnstile.sources.writes import write_table


def guest_segments_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests with visits in k-means segments of recency, frequency and lifetime spend."""
    star = CleanStar(spark, data_dir)
    return models.guest_segments(analytics.guest_rfm(star.clean_visits).join(star.guests.select("guest_id"), "guest_id", "left_semi"))


def repeat_visit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dimension guest with the modelled probability of visiting again."""
    star = CleanStar(spark, data_dir)
    scores, _auc = models.repeat_visit_model(star.clean_visits, star.clean_purchases, star.guests)
    return scores


def guest_future_value(spark: SparkSession, data_dir: str, out_dir: str | None = None, horizon_days: int = 365) -> DataFrame:
    """Expected spend of every dimension guest with a dated visit in the year after the latest visit.

    The error on a year held out of a first model is written to
    ``_reports/future_spend_error`` beside that of repeating each guest's
    spend of the year before.
    """
    checkpoint_dir(spark)
    star = CleanStar(spark, data_dir)
    predicted, error = future_value.future_spend(star.clean_visits, horizon_days)
    if error is not None:
        write_table(error, os.path.join(out_dir or new_run_dir(spark, "future-value"), "_reports", "future_spend_error"))
    return predicted.join(star.guests.select("guest_id"), "guest_id", "left_semi")


def satisfaction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings of the de-duplicated rides that have none."""
    star = CleanStar(spark, data_dir)
    preds, _rmse, _base = models.satisfaction_model(star.clean_rides, star.attractions)
    return preds


def daily_totals(visits: DataFrame) -> DataFrame:
    """Visits and clean spend for every day from the first visit to the last (0 for empty days)."""
    per_day = (
        visits.where(F.col("visit_date").isNotNull())
        .groupBy(F.col("visit_date").alias("date_iso"))
        .agg(F.count("visit_id").alias("v"), F.sum(F.coalesce(F.col("spend_cents_clean"), F.lit(0))).alias("s"))
    )
    days = per_day.agg(F.explode(F.sequence(F.min("date_iso"), F.max("date_iso"))).alias("date_iso"))
    return days.join(per_day, "date_iso", "left").select(
        "date_iso",
        F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("daily_visits"),
        F.coalesce(F.col("s"), F.lit(0)).cast("bigint").alias("daily_spend_cents"),
    )


def daily_visits_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast visits and spend for the four weeks after the last visit."""
    return models.daily_visits_forecast(daily_totals(CleanStar(spark, data_dir).clean_visits))
