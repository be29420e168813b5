"""Profiling jobs over the raw star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import profiling
from turnstile.operators.analytics import satisfaction_by_wait_bin as _satisfaction_by_wait_bin
from turnstile.plans.common import CleanStar
from turnstile.plans.sql_parts import WAIT_BIN_SQL, rounded_sql
from turnstile.sources.schemas import RAW_SCHEMAS

# The six raw tables whose rows are counted (the calendar is left out).
COUNTED_TABLES = ("dim_guest", "dim_ticket", "dim_attraction", "fact_visits", "fact_purchases", "fact_ride_events")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw star table other than the calendar."""
    star = CleanStar(spark, data_dir)
    return profiling.row_counts({t: star.table(t) for t in COUNTED_TABLES})


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last visit date and the number of distinct visit dates."""
    return profiling.date_coverage(CleanStar(spark, data_dir).visits)


def visits_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows per observed visit date."""
    return profiling.visits_per_date(CleanStar(spark, data_dir).visits)


def visits_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per ticket name, most used first."""
    star = CleanStar(spark, data_dir)
    return profiling.visits_by_ticket(star.visits, star.tickets)


def wait_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest, smallest and mean queue wait over all raw ride events."""
    return profiling.wait_stats(CleanStar(spark, data_dir).rides)


def wait_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events with and without a recorded queue wait."""
    return profiling.wait_completeness(CleanStar(spark, data_dir).rides)


def wait_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events per queue-wait bin."""
    return profiling.wait_histogram(CleanStar(spark, data_dir).rides)


def satisfaction_by_attraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean satisfaction per attraction name and category."""
    star = CleanStar(spark, data_dir)
    return profiling.satisfaction_by_attraction(star.rides, star.attractions)


def satisfaction_by_wait_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride count and mean satisfaction per queue-wait bin."""
    return _satisfaction_by_wait_bin(CleanStar(spark, data_dir).rides)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every source column of the seven raw tables."""
    star = CleanStar(spark, data_dir)
    return profiling.null_audit({t: (star.table(t), s.fieldNames()) for t, s in RAW_SCHEMAS.items()})


ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n FROM {t}" for t in COUNTED_TABLES
)

DATE_COVERAGE_SQL = """
SELECT min(visit_date) AS first_date, max(visit_date) AS last_date,
       CAST(count(DISTINCT visit_date) AS BIGINT) AS distinct_dates
FROM fact_visits"""

VISITS_PER_DATE_SQL = """
SELECT visit_date, CAST(count(*) AS BIGINT) AS num_of_visits
FROM fact_visits GROUP BY visit_date ORDER BY visit_date ASC NULLS FIRST"""

VISITS_BY_TICKET_SQL = """
SELECT t.ticket_type_name, CAST(count(v.visit_id) AS BIGINT) AS num_of_visits
FROM fact_visits v JOIN dim_ticket t ON t.ticket_type_id = v.ticket_type_id
GROUP BY t.ticket_type_name ORDER BY num_of_visits DESC"""

WAIT_STATS_SQL = """
SELECT max(wait_minutes) AS max_wait, min(wait_minutes) AS min_wait, CAST(avg(wait_minutes) AS DOUBLE) AS avg_wait
FROM fact_ride_events"""

WAIT_COMPLETENESS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(wait_minutes) AS BIGINT) AS non_null_rows,
       CAST(count(*) FILTER (WHERE wait_minutes IS NULL) AS BIGINT) AS null_rows
FROM fact_ride_events"""

WAIT_HISTOGRAM_SQL = f"""
SELECT {WAIT_BIN_SQL} AS wait_bins, CAST(count(*) AS BIGINT) AS num_events
FROM fact_ride_events GROUP BY 1 ORDER BY 1 ASC NULLS FIRST"""

SATISFACTION_BY_WAIT_BIN_SQL = f"""
SELECT {WAIT_BIN_SQL} AS wait_bins, CAST(count(*) AS BIGINT) AS num_events,
       CAST(avg(satisfaction_rating) AS DOUBLE) AS avg_rating
FROM fact_ride_events GROUP BY 1"""

SATISFACTION_BY_ATTRACTION_SQL = f"""
SELECT {rounded_sql('sum(r.satisfaction_rating)', 'count(r.satisfaction_rating)', 2)} AS avg_ratings,
       a.attraction_name, a.category
FROM fact_ride_events r LEFT JOIN dim_attraction a ON a.attraction_id = r.attraction_id
GROUP BY a.attraction_name, a.category
ORDER BY a.category ASC NULLS FIRST, a.attraction_name ASC NULLS FIRST"""


def _null_audit_sql() -> str:
    parts = []
    for t, schema in RAW_SCHEMAS.items():
        for c in schema.fieldNames():
            nulls = f"count(*) FILTER (WHERE {c} IS NULL)"
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
                f"CAST({nulls} AS BIGINT) AS null_rows, {rounded_sql(f'100 * {nulls}', 'count(*)', 2)} AS pct_null "
                f"FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_AUDIT_SQL = _null_audit_sql()
