"""Table access and maintenance jobs: scans, previews, schema changes, updates, views and layouts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.money import clean_money_col
from turnstile.operators.calendar import date_dimension
from turnstile.plans.common import CleanStar
from turnstile.plans.prepare import BUILD_CALENDAR_SQL, CALENDAR_END, CALENDAR_START
from turnstile.plans.sql_parts import CLEAN_RIDES_CTE, CLEAN_VISITS_CTE, money_sql
from turnstile.session import new_run_dir
from turnstile.sources import tables, writes
from turnstile.sources.schemas import DIM_DATE


def _out(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_run_dir(spark, "tables")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored visit row, all ten source columns, read with the declared schema."""
    return tables.table_scan(spark, data_dir, "fact_visits")


def table_preview(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The first ``n`` raw purchases in purchase id order."""
    purchases = tables.read_table(spark, data_dir, "fact_purchases")
    return tables.table_preview(purchases, n, ["purchase_id", "loaded_at"])


def create_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored calendar, untouched: it exists, so nothing is created."""
    return writes.create_table_if_absent(spark, None, DIM_DATE, tables.table_path(data_dir, "dim_date"))


def insert_or_ignore(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored calendar plus generated rows for its missing days, written to a new table."""
    star = CleanStar(spark, data_dir)
    grown = writes.insert_or_ignore(star.dates, date_dimension(spark, CALENDAR_START, CALENDAR_END))
    path = os.path.join(_out(spark, out_dir), "dim_date_grown")
    writes.write_table(grown, path)
    return spark.read.schema(DIM_DATE).parquet(path)


def add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw visits with an all-NULL ``spend_cents_clean BIGINT`` column added."""
    return writes.add_column(CleanStar(spark, data_dir).visits, "spend_cents_clean", "bigint")


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw visits with blank promotion codes set to NULL, other rows unchanged."""
    visits = CleanStar(spark, data_dir).visits
    return writes.update_where(
        visits, {"promotion_code": F.lit(None).cast("string")}, F.trim(F.col("promotion_code")) == ""
    )


def update_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchases with ``amount_cents_clean`` filled from a per-purchase lookup of parsed amounts."""
    purchases = writes.add_column(CleanStar(spark, data_dir).purchases, "amount_cents_clean", "bigint")
    lookup = purchases.select(
        "purchase_id", clean_money_col(F.col("amount_cents")).alias("cleaned_value")
    ).distinct()
    return writes.update_from_lookup(purchases, lookup, "purchase_id", "amount_cents_clean", "cleaned_value")


def create_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated ride events registered as ``fact_ride_events_dedup`` and read back by name."""
    return writes.create_view(CleanStar(spark, data_dir).clean_rides, "fact_ride_events_dedup")


def date_clustered_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean visits written one folder per visit month, read back with the month column."""
    clean = CleanStar(spark, data_dir).clean_visits
    path = os.path.join(_out(spark, out_dir), "fact_visits_by_month")
    writes.date_clustered_write(clean, path)
    return spark.read.parquet(path).select(*clean.columns, F.col("visit_month").cast("string"))


TABLE_SCAN_SQL = "SELECT * FROM fact_visits"

TABLE_PREVIEW_SQL = "SELECT * FROM fact_purchases ORDER BY purchase_id, loaded_at LIMIT 15"

CREATE_TABLE_IF_ABSENT_SQL = "SELECT * FROM dim_date"

# The stored calendar plus the generated rows of its missing days.
INSERT_OR_IGNORE_SQL = BUILD_CALENDAR_SQL

ADD_COLUMN_SQL = "SELECT *, CAST(NULL AS BIGINT) AS spend_cents_clean FROM fact_visits"

UPDATE_WHERE_SQL = """
SELECT visit_id, guest_id, ticket_type_id, visit_date, party_size, entry_time, exit_time, total_spend_cents,
       CASE WHEN trim(promotion_code, ' ') = '' THEN NULL ELSE promotion_code END AS promotion_code, loaded_at
FROM fact_visits"""

UPDATE_FROM_LOOKUP_SQL = f"SELECT *, {money_sql('amount_cents')} AS amount_cents_clean FROM fact_purchases"

CREATE_VIEW_SQL = f"WITH {CLEAN_RIDES_CTE} SELECT * FROM clean_rides"

DATE_CLUSTERED_WRITE_SQL = f"""
WITH {CLEAN_VISITS_CTE}
SELECT *, strftime(visit_date, '%Y-%m') AS visit_month FROM clean_visits"""
