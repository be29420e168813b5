"""Guest-level jobs: visit counts, recency / frequency / monetary value, value tiers, lifetime spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import analytics, features
from turnstile.plans.common import CleanStar
from turnstile.plans.sql_parts import CLEAN_GUESTS_CTE, CLEAN_PURCHASES_CTE, CLEAN_VISITS_CTE, rounded_sql


def guest_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per guest id; guests without visits are absent."""
    return features.guest_visit_counts(CleanStar(spark, data_dir).visits)


def repeat_guest_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests flagged 1 when they visited more than once."""
    return features.repeat_guest_flag(CleanStar(spark, data_dir).visits)


def guest_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each guest's last visit to the latest visit date of the data."""
    return analytics.guest_recency(CleanStar(spark, data_dir).visits)


def rfm_clv_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and lifetime spend of every guest, ranked by spend within state."""
    star = CleanStar(spark, data_dir)
    return analytics.rfm_clv_rank(star.clean_guests, star.clean_visits)


def clv_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime visit spend per cleaned home state, in cents and dollars."""
    star = CleanStar(spark, data_dir)
    return analytics.clv_by_state(star.clean_guests, star.clean_visits)


def flag_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """``clv_by_state`` with its top state flagged."""
    return analytics.flag_peak(clv_by_state(spark, data_dir), "clv_cents", ["home_state"])


def value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchase spend per visit and its value tier."""
    return features.value_segments(CleanStar(spark, data_dir).clean_purchase_columns("visit_id", "amount_cents"), "visit_id")


def guest_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchase spend per guest and its value tier."""
    star = CleanStar(spark, data_dir)
    return features.guest_value_segments(star.clean_purchase_columns("visit_id", "amount_cents"), star.visits)


def spend_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean visit spend divided by party size."""
    return features.spend_per_person(CleanStar(spark, data_dir).clean_visits)


def promo_code_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and clean spend per normalised promotion code."""
    return analytics.promo_code_performance(CleanStar(spark, data_dir).clean_visits)


def promo_code_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clean spend per promotion code against no-code visits of the same weekday and ticket."""
    return analytics.promo_code_uplift(CleanStar(spark, data_dir).clean_visits)


GUEST_VISIT_COUNTS_SQL = """
SELECT guest_id, CAST(count(visit_id) AS BIGINT) AS visit_count FROM fact_visits GROUP BY guest_id"""

REPEAT_GUEST_FLAG_SQL = """
SELECT guest_id, CAST(count(visit_id) AS BIGINT) AS visit_count,
       CAST(count(visit_id) > 1 AS INTEGER) AS is_repeat_guest
FROM fact_visits GROUP BY guest_id"""

GUEST_RECENCY_SQL = """
SELECT guest_id, max(visit_date) AS last_visit, (SELECT max(visit_date) FROM fact_visits) AS anchor_date,
       CAST((SELECT max(visit_date) FROM fact_visits) - max(visit_date) AS INTEGER) AS recency_days
FROM fact_visits GROUP BY guest_id"""

RFM_CLV_RANK_SQL = f"""
WITH {CLEAN_VISITS_CTE}, {CLEAN_GUESTS_CTE},
rfm AS (
  SELECT guest_id, CAST(count(*) AS BIGINT) AS frequency, CAST(sum(spend_cents_clean) AS BIGINT) AS monetary_cents,
         CAST((SELECT max(visit_date) FROM fact_visits) - max(visit_date) AS INTEGER) AS recency_days
  FROM clean_visits WHERE guest_id IS NOT NULL GROUP BY guest_id)
SELECT g.home_state, g.guest_id, r.monetary_cents, r.frequency, r.recency_days,
       CAST(rank() OVER (PARTITION BY g.home_state ORDER BY r.monetary_cents DESC NULLS LAST) AS INTEGER)
         AS clv_rank_in_state
FROM clean_guests g LEFT JOIN rfm r ON r.guest_id = g.guest_id"""

CLV_BY_STATE_SQL = f"""
WITH {CLEAN_VISITS_CTE}, {CLEAN_GUESTS_CTE}
SELECT g.home_state, CAST(sum(coalesce(v.spend_cents_clean, 0)) AS BIGINT) AS clv_cents,
       CAST(sum(coalesce(v.spend_cents_clean, 0)) AS DOUBLE) / 100 AS clv_dollars
FROM clean_guests g LEFT JOIN clean_visits v ON v.guest_id = g.guest_id
GROUP BY g.home_state ORDER BY clv_cents DESC"""

FLAG_PEAK_SQL = f"""
WITH s AS ({CLV_BY_STATE_SQL})
SELECT home_state, clv_cents, clv_dollars,
       coalesce(row_number() OVER (ORDER BY clv_cents DESC NULLS LAST, home_state ASC NULLS FIRST) = 1
                AND clv_cents IS NOT NULL, false) AS is_peak
FROM s"""

_TIER = """CASE WHEN total_spend >= 5000 THEN 'HIGH' WHEN total_spend >= 2000 THEN 'MEDIUM' ELSE 'LOW' END"""

VALUE_SEGMENTS_SQL = f"""
WITH {CLEAN_PURCHASES_CTE},
t AS (SELECT visit_id, CAST(sum(amount_cents_clean) AS BIGINT) AS total_spend
      FROM clean_purchases WHERE amount_cents_clean IS NOT NULL GROUP BY visit_id)
SELECT visit_id, total_spend, {_TIER} AS value_segment FROM t"""

GUEST_VALUE_SEGMENTS_SQL = f"""
WITH {CLEAN_PURCHASES_CTE},
t AS (SELECT v.guest_id, CAST(sum(p.amount_cents_clean) AS BIGINT) AS total_spend
      FROM clean_purchases p JOIN fact_visits v ON v.visit_id = p.visit_id
      WHERE p.amount_cents_clean IS NOT NULL GROUP BY v.guest_id)
SELECT guest_id, total_spend, {_TIER} AS value_segment FROM t"""

SPEND_PER_PERSON_SQL = f"""
WITH {CLEAN_VISITS_CTE}
SELECT visit_id, CASE WHEN party_size <> 0 THEN CAST(spend_cents_clean AS DOUBLE) / CAST(party_size AS DOUBLE) END
       AS spend_per_person_cents
FROM clean_visits"""


PROMO_CODE_PERFORMANCE_SQL = f"""
WITH {CLEAN_VISITS_CTE}
SELECT promotion_code, CAST(count(*) AS BIGINT) AS visits,
       CAST(sum(coalesce(spend_cents_clean, 0)) AS BIGINT) AS spend_cents,
       {rounded_sql('sum(spend_cents_clean)', 'count(spend_cents_clean)', 2)} AS avg_spend_cents
FROM clean_visits WHERE promotion_code IS NOT NULL GROUP BY promotion_code"""


def guest_churn_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests, visitors and visitors inactive for 180 days or more, per cleaned home state."""
    star = CleanStar(spark, data_dir)
    return analytics.guest_churn_by_state(star.clean_guests, star.clean_visits)


def ticket_price_realisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clean visit spend per ticket product against its list price."""
    star = CleanStar(spark, data_dir)
    return analytics.ticket_price_realisation(star.clean_visits, star.tickets)


GUEST_CHURN_BY_STATE_SQL = f"""
WITH {CLEAN_VISITS_CTE}, {CLEAN_GUESTS_CTE},
last AS (SELECT guest_id, CAST((SELECT max(visit_date) FROM fact_visits) - max(visit_date) AS INTEGER) AS recency
         FROM clean_visits WHERE guest_id IS NOT NULL GROUP BY guest_id),
s AS (SELECT g.home_state, count(*) AS guests, count(l.recency) AS visitors,
             count(*) FILTER (WHERE l.recency >= 180) AS inactive_visitors
      FROM clean_guests g LEFT JOIN last l ON l.guest_id = g.guest_id GROUP BY g.home_state)
SELECT home_state, CAST(guests AS BIGINT) AS guests, CAST(visitors AS BIGINT) AS visitors,
       CAST(inactive_visitors AS BIGINT) AS inactive_visitors,
       {rounded_sql('100 * inactive_visitors', 'visitors', 1)} AS inactive_share_pct
FROM s"""

TICKET_PRICE_REALISATION_SQL = f"""
WITH {CLEAN_VISITS_CTE},
p AS (SELECT ticket_type_id, count(*) AS v, count(spend_cents_clean) AS k, sum(spend_cents_clean) AS s
      FROM clean_visits GROUP BY ticket_type_id)
SELECT t.ticket_type_id, t.ticket_type_name, t.base_price_cents, CAST(p.v AS BIGINT) AS visits,
       CAST(p.k AS BIGINT) AS priced_visits, {rounded_sql('p.s', 'p.k', 2)} AS avg_spend_cents,
       {rounded_sql('p.s', 'p.k * t.base_price_cents', 3)} AS spend_to_price
FROM p JOIN dim_ticket t ON t.ticket_type_id = p.ticket_type_id"""


def guest_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active guests, visits and clean spend per first-visit month cohort and month since first visit."""
    return analytics.guest_cohort_retention(CleanStar(spark, data_dir).clean_visits)


GUEST_COHORT_RETENTION_SQL = f"""
WITH {CLEAN_VISITS_CTE},
pm AS (SELECT guest_id, date_trunc('month', visit_date) AS month, count(*) AS v,
              sum(coalesce(spend_cents_clean, 0)) AS s
       FROM clean_visits WHERE guest_id IS NOT NULL AND visit_date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT guest_id, min(month) AS cohort_month FROM pm GROUP BY 1),
a AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, pm.month) AS INTEGER) AS months_since_first,
             count(*) AS active_guests, sum(pm.v) AS visits, sum(pm.s) AS spend_cents
      FROM pm JOIN f USING (guest_id) GROUP BY 1, 2),
z AS (SELECT cohort_month, count(*) AS cohort_guests FROM f GROUP BY 1)
SELECT CAST(a.cohort_month AS DATE) AS cohort_month, a.months_since_first, CAST(z.cohort_guests AS BIGINT) AS cohort_guests,
       CAST(a.active_guests AS BIGINT) AS active_guests, CAST(a.visits AS BIGINT) AS visits,
       CAST(a.spend_cents AS BIGINT) AS spend_cents
FROM a JOIN z USING (cohort_month)"""
