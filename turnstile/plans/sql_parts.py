"""SQL fragments shared by the result statements used to test the jobs.

Each job module keeps, next to its code, a plain SQL statement (over views
named like the raw tables) that states what the job returns.  The tests run
those statements in DuckDB and compare the results with the Spark jobs.
These fragments spell the cleaning rules once, in SQL.
"""

from __future__ import annotations


def money_sql(col: str) -> str:
    """Leading-integer money rule in SQL."""
    rest = f"replace(replace(replace(replace(upper({col}), 'USD', ''), '$', ''), ',', ''), ' ', '')"
    lead = f"regexp_extract({rest}, '^[+-]?[0-9]+')"
    return (
        f"(CASE WHEN {col} IS NULL THEN NULL WHEN {rest} = '' THEN NULL "
        f"WHEN {lead} = '' THEN CAST(0 AS BIGINT) ELSE TRY_CAST({lead} AS BIGINT) END)"
    )


def rounded_sql(a: str, b: str, places: int) -> str:
    """``a / b`` rounded half away from zero, in integer arithmetic."""
    s = 10**places
    return (
        f"(CASE WHEN CAST({b} AS HUGEINT) <> 0 THEN CAST(sign(CAST({a} AS HUGEINT)) * "
        f"((2 * abs(CAST({a} AS HUGEINT)) * {s} + CAST({b} AS HUGEINT)) // (2 * CAST({b} AS HUGEINT))) AS DOUBLE) / {s} END)"
    )


def pct_sql(a: str, b: str) -> str:
    """Unrounded ``100 * a / b`` as DOUBLE, NULL when ``b`` is 0."""
    return f"(CASE WHEN {b} <> 0 THEN (CAST(100 AS DOUBLE) * CAST({a} AS DOUBLE)) / CAST({b} AS DOUBLE) END)"


CLEAN_VISITS_CTE = f"""clean_visits AS (
  SELECT visit_id, guest_id, ticket_type_id, visit_date, party_size, entry_time, exit_time,
         total_spend_cents,
         CASE WHEN promotion_code IS NULL OR trim(promotion_code, ' ') = '' THEN NULL
              ELSE replace(upper(trim(promotion_code, ' ')), '-', '') END AS promotion_code,
         loaded_at,
         CAST(year(visit_date) * 10000 + month(visit_date) * 100 + day(visit_date) AS INTEGER) AS date_id,
         {money_sql('total_spend_cents')} AS spend_cents_clean
  FROM fact_visits)"""

CLEAN_PURCHASES_CTE = f"""clean_purchases AS (
  SELECT purchase_id, visit_id, trim(category, ' ') AS category, trim(item_name, ' ') AS item_name,
         amount_cents, upper(trim(payment_method, ' ')) AS payment_method, loaded_at,
         {money_sql('amount_cents')} AS amount_cents_clean
  FROM (SELECT DISTINCT * FROM fact_purchases))"""

CLEAN_GUESTS_CTE = """clean_guests AS (
  SELECT guest_id, birthdate,
         CASE upper(trim(home_state, ' '))
              WHEN 'CALIFORNIA' THEN 'CA' WHEN 'NEW YORK' THEN 'NY' WHEN 'FLORIDA' THEN 'FL'
              ELSE upper(trim(home_state, ' ')) END AS home_state,
         marketing_opt_in
  FROM dim_guest)"""

CLEAN_RIDES_CTE = """clean_rides AS (
  SELECT ride_event_id, visit_id, attraction_id, ride_time, wait_minutes, satisfaction_rating,
         photo_purchase, loaded_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY visit_id, attraction_id, ride_time, wait_minutes, satisfaction_rating, photo_purchase
          ORDER BY ride_event_id) AS rn
        FROM fact_ride_events)
  WHERE rn = 1)"""

# The previous visit of the same guest (NULL guest one guest), by date (NULL first) then id.
SPEND_DELTA_CTE = f"""{CLEAN_VISITS_CTE},
spend_delta AS (
  SELECT v.visit_id, v.guest_id, v.visit_date, v.spend_cents_clean AS curr_spend,
         lag(v.spend_cents_clean) OVER (PARTITION BY v.guest_id
              ORDER BY v.visit_date ASC NULLS FIRST, v.visit_id) AS prev_spend,
         d.day_name, v.party_size, t.ticket_type_name
  FROM clean_visits v
  LEFT JOIN dim_date d ON d.date_id = v.date_id
  LEFT JOIN dim_ticket t ON t.ticket_type_id = v.ticket_type_id)"""

SWITCH_FLAGS_CTE = """named AS (
  SELECT v.guest_id, t.ticket_type_name AS current_ticket, v.visit_id, v.visit_date
  FROM fact_visits v LEFT JOIN dim_ticket t ON t.ticket_type_id = v.ticket_type_id),
flags AS (
  SELECT guest_id, current_ticket, visit_id, visit_date,
         first_value(current_ticket) OVER w AS first_ticket,
         lag(current_ticket) OVER w AS prev_ticket,
         CAST(current_ticket IS DISTINCT FROM first_value(current_ticket) OVER w AS INTEGER) AS switched_flag
  FROM named
  WINDOW w AS (PARTITION BY guest_id ORDER BY visit_date ASC NULLS FIRST, visit_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

WAIT_BIN_SQL = """CASE WHEN wait_minutes IS NULL THEN 'NULL'
         WHEN wait_minutes BETWEEN 0 AND 15 THEN '0-15'
         WHEN wait_minutes BETWEEN 16 AND 30 THEN '16-30'
         WHEN wait_minutes BETWEEN 31 AND 60 THEN '31-60'
         WHEN wait_minutes >= 61 THEN '60+' END"""


def _clock_sql(col: str) -> str:
    """Seconds since 2000-01-01 of a clock text, by the same rule as the Spark expression."""
    t = f"trim({col}, ' ')"
    pat = r"'^(?:([0-9]{4}-[0-9]{2}-[0-9]{2}) )?([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?$'"
    day = f"regexp_extract({t}, {pat}, 1)"
    hh = f"TRY_CAST(regexp_extract({t}, {pat}, 2) AS INTEGER)"
    mm = f"TRY_CAST(regexp_extract({t}, {pat}, 3) AS INTEGER)"
    ss_txt = f"regexp_extract({t}, {pat}, 4)"
    ss = f"(CASE WHEN {ss_txt} = '' THEN 0 ELSE TRY_CAST({ss_txt} AS INTEGER) END)"
    d = f"(CASE WHEN {day} = '' THEN DATE '2000-01-01' ELSE TRY_CAST({day} AS DATE) END)"
    return (
        f"(CASE WHEN regexp_matches({t}, {pat}) AND {hh} <= 23 AND {mm} <= 59 AND {ss} <= 59 AND {d} IS NOT NULL "
        f"THEN CAST(({d} - DATE '2000-01-01') AS BIGINT) * 86400 + {hh} * 3600 + {mm} * 60 + {ss} END)"
    )


# Whole minutes from entry to exit, truncated toward zero.
STAY_MINUTES_EXPR_SQL = f"CAST(trunc(({_clock_sql('exit_time')} - {_clock_sql('entry_time')}) / 60.0) AS BIGINT)"
