"""Attendance jobs: the day key, calendar coverage, daily performance and peak days.

Every job takes ``(spark, data_dir)``: the Spark session and the folder that
holds the star tables as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import analytics, calendar, profiling
from turnstile.plans.common import CleanStar
from turnstile.plans.sql_parts import CLEAN_VISITS_CTE, rounded_sql


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw visit with its integer YYYYMMDD day key."""
    return calendar.date_key(CleanStar(spark, data_dir).visits)


def calendar_daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visits for every calendar day, 0 where nobody came."""
    star = CleanStar(spark, data_dir)
    return calendar.calendar_daily_visits(star.dates, calendar.date_key(star.visits))


def visits_without_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits that have no calendar row (a calendar coverage check)."""
    star = CleanStar(spark, data_dir)
    return calendar.visits_without_date(calendar.date_key(star.visits), star.dates)


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visits and clean spend per visit day."""
    star = CleanStar(spark, data_dir)
    return analytics.daily_performance(star.clean_visits, star.dates)


def peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top three spend days (ties kept) with running totals and both ranks."""
    star = CleanStar(spark, data_dir)
    return analytics.peak_days(analytics.daily_performance(star.clean_visits, star.dates), 3, "spend")


def busiest_days_by_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top three days by distinct visits (ties kept), for staff scheduling."""
    star = CleanStar(spark, data_dir)
    return analytics.peak_days(analytics.daily_performance(star.clean_visits, star.dates), 3, "visits")


def weekday_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average distinct visits per calendar day for each weekday."""
    star = CleanStar(spark, data_dir)
    daily = calendar.calendar_daily_visits(star.dates, calendar.date_key(star.visits))
    return analytics.weekday_attendance(daily)


def party_size_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean party size per weekday; undated visits form their own group."""
    star = CleanStar(spark, data_dir)
    return profiling.party_size_by_weekday(calendar.date_key(star.visits), star.dates)


DATE_KEY_SQL = """
SELECT *, CAST(year(visit_date) * 10000 + month(visit_date) * 100 + day(visit_date) AS INTEGER) AS date_id
FROM fact_visits"""

CALENDAR_DAILY_VISITS_SQL = f"""
WITH {CLEAN_VISITS_CTE}
SELECT d.date_iso, d.day_name, d.is_weekend,
       CAST(count(DISTINCT v.visit_id) AS BIGINT) AS daily_visits
FROM dim_date d LEFT JOIN clean_visits v ON v.date_id = d.date_id
GROUP BY d.date_id, d.date_iso, d.day_name, d.is_weekend"""

VISITS_WITHOUT_DATE_SQL = f"""
WITH {CLEAN_VISITS_CTE}
SELECT CAST(count(*) AS BIGINT) AS visits_without_date
FROM clean_visits v
WHERE v.date_id IS NULL OR v.date_id NOT IN (SELECT date_id FROM dim_date)"""

DAILY_PERFORMANCE_SQL = f"""
WITH {CLEAN_VISITS_CTE}
SELECT d.date_iso, d.day_name,
       CAST(count(DISTINCT v.visit_id) AS BIGINT) AS daily_visits,
       CAST(sum(coalesce(v.spend_cents_clean, 0)) AS BIGINT) AS daily_spend_cents
FROM clean_visits v LEFT JOIN dim_date d ON d.date_id = v.date_id
GROUP BY d.date_iso, d.day_name"""


def _ranked_days_sql(rank_col: str) -> str:
    return f"""
WITH daily AS ({DAILY_PERFORMANCE_SQL}),
ranked AS (
  SELECT date_iso AS visit_date, day_name AS weekday, daily_visits AS visits_today,
         daily_spend_cents AS spend_on_that_day,
         CAST(sum(daily_visits) OVER (ORDER BY date_iso ASC NULLS FIRST
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS visits_cumulative,
         CAST(sum(daily_spend_cents) OVER (ORDER BY date_iso ASC NULLS FIRST
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS spend_cumulative,
         CAST(dense_rank() OVER (ORDER BY daily_spend_cents DESC NULLS LAST) AS INTEGER) AS rank_by_spend,
         CAST(dense_rank() OVER (ORDER BY daily_visits DESC NULLS LAST) AS INTEGER) AS rank_by_visits
  FROM daily)
SELECT * FROM ranked WHERE {rank_col} <= 3 ORDER BY visit_date ASC NULLS FIRST"""


PEAK_DAYS_SQL = _ranked_days_sql("rank_by_spend")
BUSIEST_DAYS_BY_VISITS_SQL = _ranked_days_sql("rank_by_visits")

WEEKDAY_ATTENDANCE_SQL = f"""
WITH cal AS ({CALENDAR_DAILY_VISITS_SQL}),
agg AS (SELECT day_name, CAST(count(*) AS BIGINT) AS days, CAST(sum(daily_visits) AS BIGINT) AS total_visits
        FROM cal GROUP BY day_name)
SELECT day_name, days, total_visits, {rounded_sql('total_visits', 'days', 2)} AS avg_daily_visits FROM agg"""

PARTY_SIZE_BY_WEEKDAY_SQL = f"""
WITH {CLEAN_VISITS_CTE}
SELECT {rounded_sql('sum(v.party_size)', 'count(v.party_size)', 2)} AS avg_party_size, d.day_name
FROM clean_visits v LEFT JOIN dim_date d ON d.date_id = v.date_id
GROUP BY d.day_name"""


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """A generated calendar covering every day from the first to the last visit date."""
    visits = CleanStar(spark, data_dir).visits
    first, last = visits.agg(F.min("visit_date"), F.max("visit_date")).first()
    if first is None:
        return calendar.date_dimension(spark, "2000-01-01", "1999-12-31")
    return calendar.date_dimension(spark, first, last)


DATE_DIMENSION_SQL = """
WITH bounds AS (SELECT min(visit_date) AS lo, max(visit_date) AS hi FROM fact_visits),
days AS (SELECT CAST(d AS DATE) AS date_iso
         FROM bounds, range(bounds.lo, bounds.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT CAST(year(date_iso) * 10000 + month(date_iso) * 100 + day(date_iso) AS INTEGER) AS date_id, date_iso,
       dayname(date_iso) AS day_name, CAST(isodow(date_iso) >= 6 AS INTEGER) AS is_weekend,
       CASE WHEN month(date_iso) IN (12, 1, 2) THEN 'Winter' WHEN month(date_iso) IN (3, 4, 5) THEN 'Spring'
            WHEN month(date_iso) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
FROM days"""
