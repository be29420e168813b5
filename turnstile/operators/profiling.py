"""Profiling operators: counts, coverage, distributions and NULL audits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.bins import WAIT_BINS, wait_bin_col
from turnstile.functions.dates import weekday_order_col
from turnstile.functions.ratio import ratio_pct, rounded_mean, rounded_ratio
from turnstile.session import checked_broadcast


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Rows of all frames, matched by column name."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count per table in long form: ``table_name, n`` (0 for an empty table)."""
    return union_all(
        [df.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(F.lit(name).alias("table_name"), "n")
         for name, df in tables.items()]
    )


def date_coverage(visits: DataFrame, date_col: str = "visit_date") -> DataFrame:
    """First date, last date and number of distinct dates (NULL dates ignored)."""
    return visits.agg(
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count_distinct(F.col(date_col)).cast("bigint").alias("distinct_dates"),
    )


def visits_per_date(visits: DataFrame, date_col: str = "visit_date") -> DataFrame:
    """Rows per observed date, NULL its own row, in date order (NULL first)."""
    return (
        visits.groupBy(date_col)
        .agg(F.count(F.lit(1)).cast("bigint").alias("num_of_visits"))
        .orderBy(F.col(date_col).asc_nulls_first())
    )


def visits_by_ticket(visits: DataFrame, tickets: DataFrame) -> DataFrame:
    """Visits per ticket name, most first; NULL, unknown and unused tickets drop out.

    Visits are counted per ticket id first, so the join touches one row per id.
    """
    per_id = (
        visits.where(F.col("ticket_type_id").isNotNull())
        .groupBy("ticket_type_id")
        .agg(F.count("visit_id").alias("n"))
    )
    t = checked_broadcast(tickets.select("ticket_type_id", "ticket_type_name"))
    return (
        per_id.join(t, "ticket_type_id", "inner")
        .groupBy("ticket_type_name")
        .agg(F.sum("n").cast("bigint").alias("num_of_visits"))
        .orderBy(F.col("num_of_visits").desc(), F.col("ticket_type_name").asc_nulls_first())
    )


def wait_stats(rides: DataFrame, col: str = "wait_minutes") -> DataFrame:
    """Largest, smallest and unrounded mean of a column, NULLs skipped."""
    return rides.agg(
        F.max(col).alias("max_wait"),
        F.min(col).alias("min_wait"),
        F.avg(col).cast("double").alias("avg_wait"),
    )


def wait_completeness(rides: DataFrame, col: str = "wait_minutes") -> DataFrame:
    """Total rows, rows with a value and rows without one."""
    return rides.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count(F.col(col)).cast("bigint").alias("non_null_rows"),
        F.count_if(F.col(col).isNull()).cast("bigint").alias("null_rows"),
    )


def wait_histogram(rides: DataFrame, col: str = "wait_minutes", bins=WAIT_BINS) -> DataFrame:
    """Row counts per wait bin, label order with the real-NULL label first."""
    return (
        rides.groupBy(wait_bin_col(F.col(col), bins).alias("wait_bins"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("num_events"))
        .orderBy(F.col("wait_bins").asc_nulls_first())
    )


def satisfaction_by_attraction(rides: DataFrame, attractions: DataFrame) -> DataFrame:
    """Mean rating to 2 places per (attraction name, category), by category then name.

    Ratings are summed per attraction id before the dimension lookup, so a
    very popular attraction is combined map-side.
    """
    per_id = rides.groupBy("attraction_id").agg(
        F.sum("satisfaction_rating").alias("s"), F.count("satisfaction_rating").alias("c")
    )
    a = checked_broadcast(attractions.select("attraction_id", "attraction_name", "category"))
    return (
        per_id.join(a, "attraction_id", "left")
        .groupBy("attraction_name", "category")
        .agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
        .select(
            rounded_ratio(F.col("s"), F.col("c"), 2).alias("avg_ratings"),
            "attraction_name",
            "category",
        )
        .orderBy(F.col("category").asc_nulls_first(), F.col("attraction_name").asc_nulls_first())
    )


def null_audit(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """NULL counts of chosen columns, one row per table and column.

    Each table is scanned once: one aggregation computes the row count and
    every column's NULL count, then the wide row is unpivoted.
    """
    parts = []
    for name, (df, cols) in tables.items():
        wide = df.agg(
            F.count(F.lit(1)).cast("bigint").alias("_total"),
            *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"n{i}") for i, c in enumerate(cols)],
        )
        long = wide.select(
            "_total",
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"))
                          for i, c in enumerate(cols)])
            ).alias("e"),
        )
        parts.append(
            long.select(
                F.lit(name).alias("table_name"),
                F.col("e.column_name").alias("column_name"),
                F.col("_total").alias("total_rows"),
                F.col("e.null_rows").alias("null_rows"),
                ratio_pct(F.col("e.null_rows"), F.col("_total"), 2).alias("pct_null"),
            )
        )
    return union_all(parts)


def party_size_by_weekday(visits: DataFrame, dates: DataFrame) -> DataFrame:
    """Mean party size to 2 places per weekday; undated visits form a NULL group first."""
    d = checked_broadcast(dates.select("date_id", "day_name"))
    return (
        visits.select("date_id", "party_size")
        .join(d, "date_id", "left")
        .groupBy("day_name")
        .agg(rounded_mean(F.col("party_size"), 2).alias("avg_party_size"))
        .orderBy(F.col("day_name").isNotNull(), weekday_order_col(F.col("day_name")), F.col("day_name"))
        .select("avg_party_size", "day_name")
    )
