"""Preparation jobs: raw star tables in, clean tables written out.

Each job reads the raw table with its declared schema, applies one cleaning
definition from ``turnstile.operators.cleaning``, writes the clean table
(replacing an earlier run's) and returns the written rows read back.  Side
reports (copy groups, visits without a calendar day) are written next to the
table under ``_reports``.

``out_dir`` defaults to the session's shared output folder
(``turnstile.session.new_run_dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import cleaning
from turnstile.operators.calendar import date_dimension
from turnstile.plans.common import CleanStar
from turnstile.plans.sql_parts import (
    CLEAN_GUESTS_CTE,
    CLEAN_PURCHASES_CTE,
    CLEAN_RIDES_CTE,
    CLEAN_VISITS_CTE,
)
from turnstile.session import checked_broadcast, checkpoint_dir, new_run_dir
from turnstile.sources import writes
from turnstile.sources.schemas import DIM_DATE, RIDE_COPY_COLUMNS

# Day range the calendar must cover by default: the span of the visit data.
CALENDAR_START = "2023-01-01"
CALENDAR_END = "2025-12-31"


def _out(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_run_dir(spark, "prepared")


def prepare_visits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean visits table, laid out by visit month and day key.

    Also writes the visits whose day key has no calendar row to
    ``_reports/visits_without_date``.
    """
    star = CleanStar(spark, data_dir)
    out = _out(spark, out_dir)
    clean = star.clean_visits
    path = os.path.join(out, "fact_visits")
    writes.date_clustered_write(clean, path)
    written = spark.read.parquet(path).drop("visit_month").select(*clean.columns)
    missing = written.join(checked_broadcast(star.dates.select("date_id")), "date_id", "left_anti").select(
        "visit_id", "visit_date", "date_id"
    )
    writes.write_table(missing, os.path.join(out, "_reports", "visits_without_date"))
    return written


def prepare_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean purchases table: one row per purchase id, parsed amount, standard text."""
    star = CleanStar(spark, data_dir)
    path = os.path.join(_out(spark, out_dir), "fact_purchases")
    clean = star.clean_purchases
    writes.write_table(clean, path)
    return spark.read.parquet(path).select(*clean.columns)


def prepare_guests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean guest dimension with canonical home states."""
    star = CleanStar(spark, data_dir)
    path = os.path.join(_out(spark, out_dir), "dim_guest")
    clean = star.clean_guests
    writes.write_table(clean, path)
    return spark.read.parquet(path).select(*clean.columns)


def prepare_ride_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the de-duplicated ride table, with a copy report before and a check after.

    ``_reports/ride_copy_groups`` lists the copy groups and their sizes;
    ``_reports/ride_copy_surplus`` holds the number of rows removed.  All
    three come from one grouping of the raw rides on the copy columns, which
    is checkpointed (reliably, in the session's shared folder) so the raw
    table is read and shuffled once.  After the write the table is checked
    to hold no copy group.
    """
    star = CleanStar(spark, data_dir)
    out = _out(spark, out_dir)
    raw = star.rides
    checkpoint_dir(spark)
    groups = cleaning.copy_groups(raw, RIDE_COPY_COLUMNS, "ride_event_id").checkpoint(eager=True)
    writes.write_table(
        groups.where(F.col("duplicate_count") > 1).select(*RIDE_COPY_COLUMNS, "duplicate_count"),
        os.path.join(out, "_reports", "ride_copy_groups"),
    )
    writes.write_table(
        groups.agg(F.coalesce(F.sum(F.col("duplicate_count") - 1), F.lit(0)).cast("bigint").alias("total_duplicate_rows")),
        os.path.join(out, "_reports", "ride_copy_surplus"),
    )
    path = os.path.join(out, "fact_ride_events")
    writes.write_table(groups.select(*raw.columns), path)
    written = spark.read.parquet(path).select(*raw.columns)
    left = cleaning.duplicate_groups(written, RIDE_COPY_COLUMNS).limit(1).count()
    if left:
        raise RuntimeError("ride events still hold copy groups after de-duplication")
    return written


def build_calendar(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
    table_name: str | None = None,
) -> DataFrame:
    """Create the calendar table if absent and fill in the missing days of ``start``..``end``.

    The table lives at ``<out_dir>/dim_date`` (and is registered in the
    catalog as ``table_name`` when one is given).  Its rows are the stored
    calendar rows (or, on first creation, the raw ``dim_date`` rows) plus
    generated rows for missing days; existing rows always win.  The grown
    calendar is checkpointed before it replaces the stored table.
    """
    star = CleanStar(spark, data_dir)
    path = os.path.join(_out(spark, out_dir), "dim_date")
    table = writes.create_table_if_absent(spark, table_name, DIM_DATE, path)
    existing = writes.insert_or_ignore(table, star.dates.select(*table.columns))
    grown = writes.insert_or_ignore(existing, date_dimension(spark, start, end))
    writes.rewrite_in_place(grown, path)
    if table_name is not None:
        spark.catalog.refreshTable(table_name)
    return spark.read.schema(DIM_DATE).parquet(path)


PREPARE_VISITS_SQL = f"WITH {CLEAN_VISITS_CTE} SELECT * FROM clean_visits"
PREPARE_PURCHASES_SQL = f"WITH {CLEAN_PURCHASES_CTE} SELECT * FROM clean_purchases"
PREPARE_GUESTS_SQL = f"WITH {CLEAN_GUESTS_CTE} SELECT * FROM clean_guests"
PREPARE_RIDE_EVENTS_SQL = f"WITH {CLEAN_RIDES_CTE} SELECT * FROM clean_rides"

BUILD_CALENDAR_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS date_iso FROM range(DATE '{CALENDAR_START}', DATE '{CALENDAR_END}' + INTERVAL 1 DAY,
                                          INTERVAL 1 DAY) t(d)),
gen AS (
  SELECT CAST(year(date_iso) * 10000 + month(date_iso) * 100 + day(date_iso) AS INTEGER) AS date_id, date_iso,
         dayname(date_iso) AS day_name, CAST(isodow(date_iso) >= 6 AS INTEGER) AS is_weekend,
         CASE WHEN month(date_iso) IN (12, 1, 2) THEN 'Winter' WHEN month(date_iso) IN (3, 4, 5) THEN 'Spring'
              WHEN month(date_iso) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
  FROM days)
SELECT * FROM dim_date
UNION ALL
SELECT * FROM gen WHERE date_id NOT IN (SELECT date_id FROM dim_date)"""
