"""Visit-to-visit behaviour jobs: spend changes, ticket switching and stay lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.clock import minutes_between
from turnstile.operators import analytics, features
from turnstile.plans.common import CleanStar
from turnstile.plans.sql_parts import (
    SPEND_DELTA_CTE,
    STAY_MINUTES_EXPR_SQL,
    SWITCH_FLAGS_CTE,
    pct_sql,
    rounded_sql,
)


def _deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    star = CleanStar(spark, data_dir)
    return analytics.spend_delta(star.clean_visits, star.tickets, star.dates)


def spend_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit's clean spend against the same guest's previous visit."""
    return _deltas(spark, data_dir)


def spend_increase_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of comparable visits that spent more than the guest's previous visit."""
    return analytics.spend_increase_share(_deltas(spark, data_dir))


def spend_increase_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend-increase counts and share per ticket of the later visit."""
    return analytics.spend_increase_by_ticket(_deltas(spark, data_dir))


def spend_increase_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend-increase counts and share by weekday and by party size of the later visit."""
    return analytics.spend_increase_by_factor(_deltas(spark, data_dir))


def ticket_switch_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and previous ticket of every visit and whether the ticket differs from the first."""
    star = CleanStar(spark, data_dir)
    return analytics.ticket_switch_flags(star.visits, star.tickets)


def ticket_switch_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of repeat guests who ever used a ticket other than their first."""
    star = CleanStar(spark, data_dir)
    return analytics.ticket_switch_share(star.visits, star.tickets)


def switch_share_by_first_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket switching share per ticket of the guest's first visit."""
    star = CleanStar(spark, data_dir)
    return analytics.switch_share_by_first_ticket(star.visits, star.tickets)


def ticket_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from the previous ticket to the current one, by price direction."""
    star = CleanStar(spark, data_dir)
    return analytics.ticket_transitions(star.visits, star.tickets)


def stay_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visit's stay in whole minutes."""
    return features.stay_minutes(CleanStar(spark, data_dir).visits)


def stay_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, known stays and mean stay per ticket name."""
    star = CleanStar(spark, data_dir)
    stays = star.visits.select(
        "ticket_type_id", minutes_between(F.col("entry_time"), F.col("exit_time")).alias("stay_minutes")
    )
    return analytics.stay_by_ticket(stays, star.tickets)


def return_gap_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a guest's consecutive visits, per ticket name of the later visit."""
    star = CleanStar(spark, data_dir)
    return analytics.return_gap_by_ticket(star.visits, star.tickets)


SPEND_DELTA_SQL = f"""
WITH {SPEND_DELTA_CTE}
SELECT visit_id, guest_id, visit_date, curr_spend, prev_spend, curr_spend - prev_spend AS delta_spend,
       day_name, party_size, ticket_type_name
FROM spend_delta"""

_COMPARABLE = "count(*) FILTER (WHERE prev_spend IS NOT NULL)"
_INCREASED = "count(*) FILTER (WHERE prev_spend IS NOT NULL AND curr_spend IS NOT NULL AND curr_spend > prev_spend)"

SPEND_INCREASE_SHARE_SQL = f"""
WITH {SPEND_DELTA_CTE}
SELECT CAST({_COMPARABLE} AS BIGINT) AS previous_visit_spends, CAST({_INCREASED} AS BIGINT) AS delta_visits_spend,
       {rounded_sql(f'100 * {_INCREASED}', _COMPARABLE, 1)} AS share_repeat_visit_pct
FROM spend_delta"""

SPEND_INCREASE_BY_TICKET_SQL = f"""
WITH {SPEND_DELTA_CTE}
SELECT ticket_type_name, CAST({_COMPARABLE} AS BIGINT) AS comparable_visits,
       CAST({_INCREASED} AS BIGINT) AS increased_visits, {pct_sql(_INCREASED, _COMPARABLE)} AS share_increased_pct
FROM spend_delta GROUP BY ticket_type_name ORDER BY share_increased_pct DESC NULLS LAST"""

SPEND_INCREASE_BY_FACTOR_SQL = f"""
WITH {SPEND_DELTA_CTE},
stacked AS (
  SELECT 'day_name' AS factor, day_name AS level, prev_spend, curr_spend FROM spend_delta
  UNION ALL
  SELECT 'party_size', CAST(party_size AS VARCHAR), prev_spend, curr_spend FROM spend_delta)
SELECT factor, level, CAST({_COMPARABLE} AS BIGINT) AS comparable_visits,
       CAST({_INCREASED} AS BIGINT) AS increased_visits, {pct_sql(_INCREASED, _COMPARABLE)} AS share_increased_pct
FROM stacked GROUP BY factor, level"""

TICKET_SWITCH_FLAGS_SQL = f"WITH {SWITCH_FLAGS_CTE} SELECT * FROM flags"

_PER_GUEST = """per_guest AS (
  SELECT guest_id, count(*) AS visits, max(switched_flag) AS switched, max(first_ticket) AS first_ticket
  FROM flags WHERE guest_id IS NOT NULL GROUP BY guest_id)"""

_POTENTIAL = "count(*) FILTER (WHERE visits >= 2)"
_SWITCHED = "count(*) FILTER (WHERE visits >= 2 AND switched = 1)"

TICKET_SWITCH_SHARE_SQL = f"""
WITH {SWITCH_FLAGS_CTE}, {_PER_GUEST}
SELECT CAST({_POTENTIAL} AS BIGINT) AS potential_switchers, CAST({_SWITCHED} AS BIGINT) AS guest_switched,
       {rounded_sql(f'100 * {_SWITCHED}', _POTENTIAL, 1)} AS share_switched_pct
FROM per_guest"""

SWITCH_SHARE_BY_FIRST_TICKET_SQL = f"""
WITH {SWITCH_FLAGS_CTE}, {_PER_GUEST}
SELECT first_ticket, CAST({_POTENTIAL} AS BIGINT) AS potential_switchers, CAST({_SWITCHED} AS BIGINT) AS guest_switched,
       {rounded_sql(f'100 * {_SWITCHED}', _POTENTIAL, 1)} AS share_switched_pct
FROM per_guest WHERE visits >= 2 GROUP BY first_ticket"""

TICKET_TRANSITIONS_SQL = """
WITH named AS (
  SELECT v.guest_id, v.visit_id, v.visit_date, v.ticket_type_id, t.ticket_type_name, t.base_price_cents
  FROM fact_visits v LEFT JOIN dim_ticket t ON t.ticket_type_id = v.ticket_type_id
  WHERE v.guest_id IS NOT NULL),
moves AS (
  SELECT ticket_type_id, ticket_type_name, base_price_cents,
         lag(ticket_type_id) OVER w AS prev_id, lag(ticket_type_name) OVER w AS prev_name,
         lag(base_price_cents) OVER w AS prev_price, row_number() OVER w AS rn
  FROM named WINDOW w AS (PARTITION BY guest_id ORDER BY visit_date ASC NULLS FIRST, visit_id))
SELECT prev_name AS prev_ticket, ticket_type_name AS current_ticket,
       CASE WHEN ticket_type_id IS NOT DISTINCT FROM prev_id THEN 'same'
            WHEN base_price_cents IS NULL OR prev_price IS NULL THEN 'unknown'
            WHEN base_price_cents > prev_price THEN 'upgrade'
            WHEN base_price_cents < prev_price THEN 'downgrade'
            ELSE 'lateral' END AS direction,
       CAST(count(*) AS BIGINT) AS n
FROM moves WHERE rn > 1 GROUP BY 1, 2, 3"""


_STAY = STAY_MINUTES_EXPR_SQL

STAY_MINUTES_SQL = f"SELECT visit_id, guest_id, entry_time, exit_time, {_STAY} AS stay_minutes FROM fact_visits"

STAY_BY_TICKET_SQL = f"""
WITH s AS (SELECT t.ticket_type_name, {_STAY} AS stay_minutes
           FROM fact_visits v LEFT JOIN dim_ticket t ON t.ticket_type_id = v.ticket_type_id)
SELECT ticket_type_name, CAST(count(*) AS BIGINT) AS visits, CAST(count(stay_minutes) AS BIGINT) AS known_stays,
       {rounded_sql('sum(stay_minutes)', 'count(stay_minutes)', 2)} AS avg_stay_minutes
FROM s GROUP BY ticket_type_name"""

RETURN_GAP_BY_TICKET_SQL = f"""
WITH o AS (SELECT ticket_type_id, visit_date,
                  lag(visit_date) OVER (PARTITION BY guest_id ORDER BY visit_date NULLS FIRST, visit_id NULLS FIRST) AS prev_date,
                  row_number() OVER (PARTITION BY guest_id ORDER BY visit_date NULLS FIRST, visit_id NULLS FIRST) AS rn
           FROM fact_visits WHERE guest_id IS NOT NULL),
g AS (SELECT t.ticket_type_name, date_diff('day', o.prev_date, o.visit_date) AS gap
      FROM o LEFT JOIN dim_ticket t ON t.ticket_type_id = o.ticket_type_id WHERE o.rn > 1)
SELECT ticket_type_name, CAST(count(*) AS BIGINT) AS return_visits, CAST(count(gap) AS BIGINT) AS known_gaps,
       {rounded_sql('sum(gap)', 'count(gap)', 2)} AS avg_gap_days, CAST(quantile_cont(gap, 0.5) AS DOUBLE) AS median_gap_days
FROM g GROUP BY ticket_type_name"""
