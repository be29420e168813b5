"""Ride, purchase and dashboard jobs, including approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import analytics, approx, features
from turnstile.plans.common import CleanStar
from turnstile.plans.sql_parts import CLEAN_PURCHASES_CTE, CLEAN_RIDES_CTE, rounded_sql


def attraction_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per attraction, most ridden first, unknown attractions pooled."""
    star = CleanStar(spark, data_dir)
    return features.attraction_popularity(star.rides, star.attractions)


def hourly_ride_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and mean queue wait per attraction and hour of the day (de-duplicated rides)."""
    return features.hourly_ride_load(CleanStar(spark, data_dir).clean_rides)


def photo_purchase_rate_by_attraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of answered rides with a photo bought, per attraction (de-duplicated rides)."""
    star = CleanStar(spark, data_dir)
    return features.photo_purchase_rate(star.clean_rides, star.attractions)


def purchase_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and clean spend per category and payment method."""
    star = CleanStar(spark, data_dir)
    return analytics.purchase_category_spend(star.clean_purchase_columns("category", "payment_method", "amount_cents"))


def approx_distinct_guests_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct guests and exact visits per visit day."""
    visits = CleanStar(spark, data_dir).visits
    return approx.approx_distinct_per(visits, "visit_date", "guest_id", "approx_guests", "approx_visits")


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of known, non-negative waits per attraction."""
    rides = CleanStar(spark, data_dir).rides.where(F.col("wait_minutes") >= 0)
    return approx.approx_percentiles_per(
        rides, "attraction_id", "wait_minutes", [0.5, 0.9], ["p50_wait", "p90_wait"], "n_waits"
    )


def approx_spend_percentiles_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of clean visit spend per ticket name."""
    star = CleanStar(spark, data_dir)
    per_ticket = features.dimension_lookup(
        star.clean_visits.where(F.col("spend_cents_clean").isNotNull()).select("ticket_type_id", "spend_cents_clean"),
        star.tickets, "ticket_type_id", ["ticket_type_name"],
    )
    return approx.approx_percentiles_per(
        per_ticket, "ticket_type_name", "spend_cents_clean", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], "n_visits"
    )


ATTRACTION_POPULARITY_SQL = """
SELECT a.attraction_id, a.attraction_name, a.category, CAST(count(*) AS BIGINT) AS count_attraction
FROM fact_ride_events r LEFT JOIN dim_attraction a ON a.attraction_id = r.attraction_id
GROUP BY a.attraction_id, a.attraction_name, a.category ORDER BY count_attraction DESC"""

HOURLY_RIDE_LOAD_SQL = f"""
WITH {CLEAN_RIDES_CTE},
h AS (SELECT attraction_id, wait_minutes,
             CASE WHEN regexp_matches(trim(ride_time, ' '), '^([0-9]{{1,2}}):([0-5][0-9])$')
                   AND CAST(regexp_extract(trim(ride_time, ' '), '^([0-9]{{1,2}}):', 1) AS INTEGER) <= 23
                  THEN CAST(regexp_extract(trim(ride_time, ' '), '^([0-9]{{1,2}}):', 1) AS INTEGER) END AS ride_hour
      FROM clean_rides)
SELECT attraction_id, ride_hour, CAST(count(*) AS BIGINT) AS rides,
       CAST(avg(CASE WHEN wait_minutes >= 0 THEN wait_minutes END) AS DOUBLE) AS avg_wait
FROM h GROUP BY attraction_id, ride_hour"""

PURCHASE_CATEGORY_SPEND_SQL = f"""
WITH {CLEAN_PURCHASES_CTE}
SELECT category, payment_method, CAST(count(*) AS BIGINT) AS purchases,
       CAST(coalesce(sum(amount_cents_clean), 0) AS BIGINT) AS spend_cents,
       CAST(count(*) FILTER (WHERE amount_cents_clean IS NULL) AS BIGINT) AS unpriced
FROM clean_purchases GROUP BY category, payment_method"""


def ride_wait_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and median known wait per attraction, visit weekday and ride hour (de-duplicated rides)."""
    star = CleanStar(spark, data_dir)
    return analytics.ride_wait_by_weekday_hour(star.clean_rides, star.visits)


def attraction_wait_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and median known wait per attraction and visit week (de-duplicated rides)."""
    star = CleanStar(spark, data_dir)
    return analytics.attraction_wait_trend(star.clean_rides, star.visits)


RIDE_WAIT_BY_WEEKDAY_HOUR_SQL = f"""
WITH {CLEAN_RIDES_CTE},
r AS (SELECT r.attraction_id, dayname(v.visit_date) AS weekday,
             CASE WHEN regexp_matches(trim(r.ride_time, ' '), '^([0-9]{{1,2}}):([0-5][0-9])$')
                   AND CAST(regexp_extract(trim(r.ride_time, ' '), '^([0-9]{{1,2}}):', 1) AS INTEGER) <= 23
                  THEN CAST(regexp_extract(trim(r.ride_time, ' '), '^([0-9]{{1,2}}):', 1) AS INTEGER) END AS ride_hour,
             CASE WHEN r.wait_minutes >= 0 THEN r.wait_minutes END AS wait
      FROM clean_rides r JOIN fact_visits v ON v.visit_id = r.visit_id)
SELECT attraction_id, weekday, ride_hour, CAST(count(*) AS BIGINT) AS rides,
       CAST(quantile_cont(wait, 0.5) AS DOUBLE) AS median_wait
FROM r GROUP BY attraction_id, weekday, ride_hour"""

PHOTO_PURCHASE_RATE_BY_ATTRACTION_SQL = f"""
WITH {CLEAN_RIDES_CTE},
p AS (SELECT a.attraction_id, a.attraction_name, a.category, upper(trim(r.photo_purchase, ' ')) AS ph
      FROM clean_rides r LEFT JOIN dim_attraction a ON a.attraction_id = r.attraction_id),
c AS (SELECT attraction_id, attraction_name, category, count(*) AS rides,
             count(*) FILTER (WHERE ph IN ('Y', 'YES', 'N', 'NO')) AS answered_rides,
             count(*) FILTER (WHERE ph IN ('Y', 'YES')) AS photo_rides
      FROM p GROUP BY attraction_id, attraction_name, category)
SELECT attraction_id, attraction_name, category, CAST(rides AS BIGINT) AS rides,
       CAST(answered_rides AS BIGINT) AS answered_rides, CAST(photo_rides AS BIGINT) AS photo_rides,
       {rounded_sql('100 * photo_rides', 'answered_rides', 1)} AS photo_share_pct
FROM c"""

ATTRACTION_WAIT_TREND_SQL = f"""
WITH {CLEAN_RIDES_CTE},
r AS (SELECT r.attraction_id, CAST(date_trunc('week', v.visit_date) AS DATE) AS week_start,
             CASE WHEN r.wait_minutes >= 0 THEN r.wait_minutes END AS wait
      FROM clean_rides r JOIN fact_visits v ON v.visit_id = r.visit_id)
SELECT attraction_id, week_start, CAST(count(*) AS BIGINT) AS rides, CAST(count(wait) AS BIGINT) AS known_waits,
       CAST(quantile_cont(wait, 0.5) AS DOUBLE) AS median_wait
FROM r GROUP BY attraction_id, week_start"""
