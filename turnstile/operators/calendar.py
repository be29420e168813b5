"""Calendar dimension and the visit day key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import date_key_col, day_name_col, season_col
from turnstile.session import checked_broadcast

CALENDAR_COLUMNS = ("date_id", "date_iso", "day_name", "is_weekend", "season")


def date_dimension(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One calendar row per day from ``start`` to ``end`` inclusive.

    Rows are generated with ``spark.range`` so a long range is produced in
    parallel.  Saturday and Sunday are the weekend; seasons are meteorological.
    """
    s = dt.date.fromisoformat(str(start))
    e = dt.date.fromisoformat(str(end))
    n = (e - s).days + 1
    if n <= 0:
        return spark.range(0).select(*_calendar_cols(F.lit(None).cast("date")))
    day = F.date_add(F.lit(s.isoformat()).cast("date"), F.col("id").cast("int"))
    return spark.range(n).select(*_calendar_cols(day))


def _calendar_cols(day):
    return [
        date_key_col(day).alias("date_id"),
        day.alias("date_iso"),
        day_name_col(day).alias("day_name"),
        F.when(F.weekday(day) >= 5, 1).otherwise(0).cast("int").alias("is_weekend"),
        season_col(day).alias("season"),
    ]


def date_key(visits: DataFrame, date_col: str = "visit_date", out: str = "date_id") -> DataFrame:
    """Add the integer YYYYMMDD day key of ``date_col`` (NULL for a NULL date)."""
    return visits.withColumn(out, date_key_col(F.col(date_col)))


def calendar_daily_visits(dates: DataFrame, visits: DataFrame) -> DataFrame:
    """Visits for every calendar day, 0 for days without visits; ``visit_id`` is unique.

    The fact is aggregated to one row per day key first, so the calendar (the
    preserved side) joins a small aggregate instead of the raw fact.
    """
    per_day = (
        visits.where(F.col("date_id").isNotNull())
        .groupBy("date_id")
        .agg(F.count("visit_id").alias("n"))
    )
    return (
        dates.join(per_day, "date_id", "left")
        .select(
            "date_iso",
            "day_name",
            "is_weekend",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("daily_visits"),
        )
    )


def visits_without_date(visits: DataFrame, dates: DataFrame) -> DataFrame:
    """Number of visits whose day key is NULL or has no calendar row."""
    keys = checked_broadcast(dates.select("date_id"))
    return visits.select("date_id").join(keys, "date_id", "left_anti").agg(
        F.count(F.lit(1)).cast("bigint").alias("visits_without_date")
    )
