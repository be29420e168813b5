"""Jobs for staffing, offers and marketing: occupancy, drivers of attendance, bundles, recommendations, return times."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import baskets, crowds, features, recommend, returns, visit_table
from turnstile.plans.common import CleanStar
from turnstile.plans.sql_parts import CLEAN_GUESTS_CTE, CLEAN_PURCHASES_CTE, CLEAN_RIDES_CTE, CLEAN_VISITS_CTE, STAY_MINUTES_EXPR_SQL
from turnstile.session import checked_broadcast, checkpoint_dir, new_run_dir
from turnstile.sources.writes import write_table


def park_occupancy_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and people inside the park in every hour, to staff the peak hours."""
    return crowds.park_occupancy_by_hour(CleanStar(spark, data_dir).visits)


def attendance_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which promotions, tickets and home states make a day busier or quieter than the same weekday before."""
    star = CleanStar(spark, data_dir)
    return crowds.attendance_change_drivers(star.clean_visits, star.tickets, star.clean_guests)


def week_to_date_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and spend since Monday beside the same point last week."""
    return crowds.week_to_date_pace(CleanStar(spark, data_dir).clean_visits)


def experience_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether dearer tickets bring more rides, shorter waits and better ratings."""
    star = CleanStar(spark, data_dir)
    return crowds.experience_by_ticket(star.clean_visits, star.clean_rides, star.tickets)


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items bought on the same visit more often than chance, to design bundles."""
    checkpoint_dir(spark)
    return baskets.items_bought_together(CleanStar(spark, data_dir).clean_purchase_columns("visit_id", "item_name"))


def ride_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in which one visit in 500 or more rides the attractions."""
    checkpoint_dir(spark)
    star = CleanStar(spark, data_dir)
    return baskets.ride_sequences(star.clean_rides, star.visits, star.attractions)


def time_to_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many guests have come back after each number of days, per first ticket."""
    star = CleanStar(spark, data_dir)
    return returns.time_to_return(star.visits, star.tickets)


def campaign_test_groups(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Campaign and control group of equal make-up among the guests who accept marketing."""
    checkpoint_dir(spark)
    star = CleanStar(spark, data_dir)
    segments = features.guest_value_segments(star.clean_purchase_columns("visit_id", "amount_cents"), star.visits)
    return returns.campaign_test_groups(star.clean_guests, segments, seed)


def missing_spend_filled(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every visit's spend, estimated where none is recorded."""
    checkpoint_dir(spark)
    path = os.path.join(out_dir or new_run_dir(spark, "filled-spend"), "visit_spend_filled")
    write_table(visit_table.missing_spend_filled(CleanStar(spark, data_dir).clean_visits), path)
    return spark.read.parquet(path)


def unified_visit_table(spark: SparkSession, data_dir: str, out_dir: str | None = None, table: str | None = None) -> DataFrame:
    """Write the wide visit table, bucketed by visit id, and return it.

    ``table`` is its name in the catalog; a rerun with the same name and
    ``out_dir`` replaces it.  By default both are new for each run.
    """
    star = CleanStar(spark, data_dir)
    wide = visit_table.unified_visits(star.clean_visits, star.clean_purchase_columns("visit_id", "amount_cents"), star.clean_rides, star.clean_guests, star.tickets, star.dates)
    path = os.path.join(out_dir or new_run_dir(spark, "unified-visits"), "unified_visits")
    return visit_table.write_bucketed(wide, table or f"unified_visits_{uuid.uuid4().hex}", path)


def attraction_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Up to five attractions for every guest who rated a ride, from those not ridden yet.

    The error on a fifth of the ratings, held out of a first model, is written
    to ``_reports/rating_error`` beside that of always predicting the mean.
    """
    checkpoint_dir(spark)
    star = CleanStar(spark, data_dir)
    visits = star.visits.select("visit_id", "guest_id").join(star.guests.select("guest_id"), "guest_id", "left_semi")
    known = checked_broadcast(star.attractions.select("attraction_id"))
    rides = star.clean_rides.join(known, "attraction_id", "left_semi").join(visits, "visit_id")
    cells = recommend.rating_cells(rides)
    error = recommend.rating_error(recommend.learn_ratings(cells, "train_total", "train"), cells)
    write_table(error, os.path.join(out_dir or new_run_dir(spark, "recommendations"), "_reports", "rating_error"))
    return recommend.recommend(recommend.learn_ratings(cells, "total", "ratings"), cells)


def _second_of_day_sql(column: str) -> str:
    text = f"regexp_replace(trim({column}, ' '), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ', '')"
    known = f"regexp_full_match({text}, '[0-9]:[0-5][0-9]|([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')"
    part = lambda i: f"TRY_CAST(split_part({text}, ':', {i}) AS INTEGER)"
    return f"(CASE WHEN {known} THEN {part(1)} * 3600 + {part(2)} * 60 + coalesce({part(3)}, 0) END)"


PARK_OCCUPANCY_BY_HOUR_SQL = f"""
WITH t AS (SELECT visit_date, coalesce(party_size, 0) AS people, {_second_of_day_sql('entry_time')} AS i, {_second_of_day_sql('exit_time')} AS o
           FROM fact_visits),
s AS (SELECT visit_date, people, i, CASE WHEN o < i THEN o + 86400 ELSE o END AS o FROM t WHERE visit_date IS NOT NULL AND i IS NOT NULL AND o IS NOT NULL),
h AS (SELECT s.*, unnest(range(0, 48)) AS hour FROM s)
SELECT CAST(visit_date + CAST(hour // 24 AS INTEGER) AS DATE) AS park_date, CAST(hour % 24 AS INTEGER) AS park_hour,
       CAST(count(*) AS BIGINT) AS visits, CAST(sum(people) AS BIGINT) AS people
FROM h WHERE (i < (hour + 1) * 3600 AND o > hour * 3600 AND o > i) OR (o = i AND i // 3600 = hour) GROUP BY 1, 2"""

ATTENDANCE_CHANGE_DRIVERS_SQL = f"""
WITH {CLEAN_VISITS_CTE}, {CLEAN_GUESTS_CTE},
v AS (SELECT v.visit_date, v.promotion_code, t.ticket_type_name, g.home_state FROM clean_visits v
      LEFT JOIN dim_ticket t USING (ticket_type_id) LEFT JOIN clean_guests g USING (guest_id) WHERE visit_date IS NOT NULL),
f AS (SELECT visit_date, 'promotion_code' AS factor, promotion_code AS level FROM v UNION ALL
      SELECT visit_date, 'ticket', ticket_type_name FROM v UNION ALL SELECT visit_date, 'home_state', home_state FROM v),
days AS (SELECT CAST(unnest(generate_series(min(visit_date) + 28, max(visit_date), INTERVAL 1 DAY)) AS DATE) AS d FROM v),
m AS (SELECT d, factor, level, count(*) FILTER (WHERE visit_date = d) AS visits, count(*) FILTER (WHERE visit_date < d) / 4.0 AS usual
      FROM days JOIN f ON visit_date IN (d, d - 7, d - 14, d - 21, d - 28) GROUP BY ALL)
SELECT d AS visit_date, factor, level, CAST(visits AS BIGINT) AS visits, CAST(usual AS DOUBLE) AS usual_visits, CAST(visits - usual AS DOUBLE) AS excess_visits FROM m"""

WEEK_TO_DATE_PACE_SQL = f"""
WITH {CLEAN_VISITS_CTE},
days AS (SELECT CAST(unnest(generate_series(min(visit_date), max(visit_date), INTERVAL 1 DAY)) AS DATE) AS d FROM fact_visits),
p AS (SELECT d, count(visit_id) AS v, coalesce(sum(spend_cents_clean), 0) AS s FROM days
      LEFT JOIN clean_visits ON visit_date BETWEEN date_trunc('week', d) AND d GROUP BY d)
SELECT p.d AS visit_date, CAST(p.v AS BIGINT) AS visits_to_date, CAST(p.s AS BIGINT) AS spend_to_date,
       CAST(b.v AS BIGINT) AS last_week_visits, CAST(b.s AS BIGINT) AS last_week_spend
FROM p LEFT JOIN p b ON b.d = p.d - 7 ORDER BY 1"""

_RIDE_MEANS_SQL = """CAST(avg(wait_minutes) FILTER (WHERE wait_minutes >= 0) AS DOUBLE) AS avg_wait,
       CAST(avg(satisfaction_rating) AS DOUBLE) AS avg_rating"""

EXPERIENCE_BY_TICKET_SQL = f"""
WITH {CLEAN_VISITS_CTE}, {CLEAN_RIDES_CTE},
v AS (SELECT visit_id, ticket_type_name, spend_cents_clean FROM clean_visits LEFT JOIN dim_ticket USING (ticket_type_id)),
s AS (SELECT ticket_type_name, count(*) AS visits, CAST(avg(spend_cents_clean) AS DOUBLE) AS avg_spend_cents FROM v GROUP BY ALL),
r AS (SELECT ticket_type_name, count(*) AS rides, {_RIDE_MEANS_SQL} FROM v JOIN clean_rides USING (visit_id) GROUP BY ALL)
SELECT s.ticket_type_name, CAST(visits AS BIGINT) AS visits, avg_spend_cents, CAST(coalesce(rides, 0) / visits AS DOUBLE) AS rides_per_visit, avg_wait, avg_rating
FROM s LEFT JOIN r ON s.ticket_type_name IS NOT DISTINCT FROM r.ticket_type_name"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH {CLEAN_PURCHASES_CTE},
b AS (SELECT DISTINCT visit_id, item_name AS i FROM clean_purchases WHERE visit_id IS NOT NULL AND item_name <> ''),
n AS (SELECT i, count(*) AS n FROM b GROUP BY i),
p AS (SELECT x.i AS a, y.i AS b, count(*) AS n FROM b x JOIN b y ON x.visit_id = y.visit_id AND x.i < y.i GROUP BY ALL)
SELECT a AS item_a, p.b AS item_b, CAST(p.n AS BIGINT) AS baskets_both, CAST(m.n AS BIGINT) AS baskets_a, CAST(o.n AS BIGINT) AS baskets_b,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT visit_id) FROM b) / (CAST(m.n AS DOUBLE) * o.n) AS lift
FROM p JOIN n m ON m.i = a JOIN n o ON o.i = p.b"""

TIME_TO_RETURN_SQL = """
WITH v AS (SELECT guest_id, visit_date, visit_id, ticket_type_name FROM fact_visits LEFT JOIN dim_ticket USING (ticket_type_id)
           WHERE guest_id IS NOT NULL AND visit_date IS NOT NULL),
f AS (SELECT DISTINCT ON (guest_id) guest_id, visit_date AS d, ticket_type_name AS first_ticket FROM v ORDER BY guest_id, visit_date, visit_id),
t AS (SELECT f.guest_id, first_ticket, min(v.visit_date) IS NOT NULL AS back,
             coalesce(min(v.visit_date), (SELECT max(visit_date) FROM fact_visits)) - d AS days
      FROM f LEFT JOIN v ON v.guest_id = f.guest_id AND v.visit_date > d GROUP BY f.guest_id, first_ticket, d),
g AS (SELECT first_ticket, unnest(range(0, max(days) + 1)) AS day FROM t GROUP BY first_ticket),
r AS (SELECT g.first_ticket, day, count(*) AS at_risk, count(*) FILTER (WHERE back AND days = day) AS returned
      FROM g JOIN t ON g.first_ticket IS NOT DISTINCT FROM t.first_ticket AND days >= day GROUP BY ALL)
SELECT first_ticket, CAST(day AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, CAST(returned AS BIGINT) AS returned,
       CAST(product(1 - returned / at_risk) OVER (PARTITION BY first_ticket ORDER BY day) AS DOUBLE) AS share_not_back FROM r"""

MISSING_SPEND_FILLED_SQL = f"""
WITH {CLEAN_VISITS_CTE},
m AS (SELECT visit_id, CAST(spend_cents_clean AS DOUBLE) AS s, CAST(avg(spend_cents_clean) OVER (PARTITION BY ticket_type_id, party_size) AS DOUBLE) AS p,
             CAST(avg(spend_cents_clean) OVER (PARTITION BY ticket_type_id) AS DOUBLE) AS t, CAST(avg(spend_cents_clean) OVER () AS DOUBLE) AS a FROM clean_visits)
SELECT visit_id, coalesce(s, p, t, a) AS spend_filled_cents,
       CASE WHEN s IS NOT NULL THEN 'recorded' WHEN p IS NOT NULL THEN 'ticket_and_party' WHEN t IS NOT NULL THEN 'ticket' WHEN a IS NOT NULL THEN 'all' END AS basis
FROM m"""

UNIFIED_VISIT_TABLE_SQL = f"""
WITH {CLEAN_VISITS_CTE}, {CLEAN_GUESTS_CTE}, {CLEAN_PURCHASES_CTE}, {CLEAN_RIDES_CTE},
p AS (SELECT visit_id, count(*) AS purchases, coalesce(sum(amount_cents_clean), 0) AS cents FROM clean_purchases GROUP BY visit_id),
r AS (SELECT visit_id, count(*) AS rides, {_RIDE_MEANS_SQL} FROM clean_rides GROUP BY visit_id)
SELECT v.visit_id, v.guest_id, g.home_state, v.visit_date, d.day_name, d.season, t.ticket_type_name, v.party_size, v.promotion_code,
       {STAY_MINUTES_EXPR_SQL} AS stay_minutes, v.spend_cents_clean, CAST(coalesce(purchases, 0) AS BIGINT) AS purchases,
       CAST(coalesce(cents, 0) AS BIGINT) AS purchase_cents, CAST(coalesce(rides, 0) AS BIGINT) AS rides, avg_wait, avg_rating
FROM clean_visits v LEFT JOIN clean_guests g ON g.guest_id = v.guest_id LEFT JOIN dim_date d ON d.date_id = v.date_id
LEFT JOIN dim_ticket t ON t.ticket_type_id = v.ticket_type_id LEFT JOIN p ON p.visit_id = v.visit_id LEFT JOIN r ON r.visit_id = v.visit_id"""
