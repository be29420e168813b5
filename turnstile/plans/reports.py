"""Report jobs: finished tables written for their consumers, plus audits and feature tables.

Reports are small (one row per day, state or ticket) and are written as one
ordered file; audit and feature tables are written by many tasks.  Every job
returns the rows it wrote, read back with the report's schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.clock import minutes_between
from turnstile.functions.money import money_has_leading_number
from turnstile.functions.ratio import rounded_ratio
from turnstile.operators import analytics, features
from turnstile.operators.profiling import union_all
from turnstile.plans.cleaning import EDGE_CHILDREN, star_edges
from turnstile.plans.common import CleanStar
from turnstile.plans.sql_parts import (
    CLEAN_GUESTS_CTE,
    CLEAN_PURCHASES_CTE,
    CLEAN_VISITS_CTE,
    SPEND_DELTA_CTE,
    STAY_MINUTES_EXPR_SQL,
    pct_sql,
    rounded_sql,
)
from turnstile.session import checked_broadcast, checkpoint_dir, new_run_dir
from turnstile.sources import writes
from turnstile.sources.schemas import RAW_SCHEMAS, RIDE_COPY_COLUMNS


def _out(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_run_dir(spark, "reports")


def _write_report(report: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    writes.export_report(report, path, fmt)
    return writes.read_report(report.sparkSession, path, report.schema, fmt)


def daily_performance_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             fmt: str = "parquet") -> DataFrame:
    """Daily visits and spend with the busiest day flagged, written in date order."""
    star = CleanStar(spark, data_dir)
    daily = analytics.daily_performance(star.clean_visits, star.dates)
    report = analytics.flag_peak(daily, "daily_visits", ["date_iso"]).orderBy(F.col("date_iso").asc_nulls_first())
    return _write_report(report, os.path.join(_out(spark, out_dir), "reports", "daily_performance"), fmt)


def clv_by_state_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lifetime spend per home state with the top state flagged, highest first."""
    star = CleanStar(spark, data_dir)
    clv = analytics.clv_by_state(star.clean_guests, star.clean_visits)
    report = analytics.flag_peak(clv, "clv_cents", ["home_state"]).orderBy(
        F.col("clv_cents").desc(), F.col("home_state").asc_nulls_first()
    )
    return _write_report(report, os.path.join(_out(spark, out_dir), "reports", "clv_by_state"))


def spend_increase_by_ticket_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Spend-increase share per ticket with the top ticket flagged, highest share first."""
    star = CleanStar(spark, data_dir)
    deltas = analytics.spend_delta(star.clean_visits, star.tickets, star.dates)
    by_ticket = analytics.spend_increase_by(deltas, "ticket_type_name")
    report = analytics.flag_peak(by_ticket, "share_increased_pct", ["ticket_type_name"]).orderBy(
        F.col("share_increased_pct").desc_nulls_last(), F.col("ticket_type_name").asc_nulls_first()
    )
    return _write_report(report, os.path.join(_out(spark, out_dir), "reports", "spend_increase_by_ticket"))


def export_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily performance report written as CSV with a header and read back."""
    return daily_performance_report(spark, data_dir, out_dir, fmt="csv")


# ---------------------------------------------------------------------------
# Data quality
# ---------------------------------------------------------------------------


def _check_row(check: str, table: str, subject, counts: DataFrame) -> DataFrame:
    """One audit row from a one-row frame of ``total``/``flagged`` counts."""
    return counts.select(
        F.lit(check).alias("check"),
        F.lit(table).alias("table_name"),
        (F.lit(subject) if subject is not None else F.lit(None).cast("string")).alias("subject"),
        F.col("total").cast("bigint").alias("total_rows"),
        F.col("flagged").cast("bigint").alias("flagged_rows"),
    )


def _keyed_counts(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Total child rows and rows whose key is NULL or has no parent, in one pass.

    The child is reduced to one row per key value before the join, so a hot
    key value costs one row in the shuffle.
    """
    per_key = child.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn(
        "_hit", F.lit(True)
    )
    return per_key.join(parents, "_k", "left").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).alias("flagged"),
    )


def quality_checks(star: CleanStar) -> DataFrame:
    """All audit rows of the raw star schema, before percentages."""
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        cols = [c for c in schema.fieldNames() if c != "loaded_at"]
        df = star.table(table)
        wide = df.agg(
            F.count(F.lit(1)).alias("total"),
            *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
        )
        if table != "dim_date":
            parts.append(_check_row("row_count", table, None, wide.withColumn("flagged", F.col("total"))))
        long = wide.select(
            "total",
            F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"n{i}").alias("n")) for i, c in enumerate(cols)]))
            .alias("e"),
        )
        parts.append(
            long.select(
                F.lit("null_count").alias("check"),
                F.lit(table).alias("table_name"),
                F.col("e.c").alias("subject"),
                F.col("total").cast("bigint").alias("total_rows"),
                F.col("e.n").cast("bigint").alias("flagged_rows"),
            )
        )
    for name, child, ck, parent, pk in star_edges(star):
        parts.append(_check_row("orphan", EDGE_CHILDREN[name], name, _keyed_counts(child, ck, parent, pk)))
    copies = star.rides.groupBy(*RIDE_COPY_COLUMNS).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("flagged")
    )
    parts.append(_check_row("ride_copies", "fact_ride_events", None, copies))
    undated = _keyed_counts(star.clean_visits, "date_id", star.dates, "date_id")
    parts.append(_check_row("visits_without_date", "fact_visits", None, undated))
    return union_all(parts)


def data_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One long audit of the raw star: row counts, NULLs, orphans, ride copies, undated visits."""
    star = CleanStar(spark, data_dir)
    report = quality_checks(star).withColumn(
        "pct_flagged", rounded_ratio(F.col("flagged_rows") * 100, F.col("total_rows"), 2)
    )
    path = os.path.join(_out(spark, out_dir), "reports", "data_quality")
    writes.write_table(report, path)
    return spark.read.schema(report.schema).parquet(path)


# Reasons a raw visit is set aside.
QUARANTINE_REASONS = ("guest_missing", "ticket_missing", "date_missing", "spend_unreadable")


def quarantine_flags(star: CleanStar) -> DataFrame:
    """Clean visits, every column kept, with one boolean column per check the raw row fails."""
    visits = star.clean_visits
    # Guest ids used by visits but absent from the dimension: the distinct ids are
    # matched first (one row per id, so the walk-up guest is no hot key), and the
    # unmatched ids are broadcast back when their number allows it.
    known = star.guests.select("guest_id").where(F.col("guest_id").isNotNull()).distinct()
    used = visits.select("guest_id").where(F.col("guest_id").isNotNull()).distinct()
    unknown = checked_broadcast(used.join(known, "guest_id", "left_anti")).withColumn("_unknown", F.lit(True))
    tickets = checked_broadcast(
        star.tickets.select("ticket_type_id").where(F.col("ticket_type_id").isNotNull()).distinct()
    ).withColumn("_t", F.lit(True))
    dates = checked_broadcast(star.dates.select("date_id").where(F.col("date_id").isNotNull()).distinct()).withColumn(
        "_d", F.lit(True)
    )
    j = visits.join(unknown, "guest_id", "left").join(tickets, "ticket_type_id", "left").join(dates, "date_id", "left")
    raw = F.col("total_spend_cents")
    return j.select(
        *visits.columns,
        (F.col("guest_id").isNull() | F.col("_unknown").isNotNull()).alias("guest_missing"),
        F.col("_t").isNull().alias("ticket_missing"),
        (F.col("visit_date").isNull() | F.col("_d").isNull()).alias("date_missing"),
        (raw.isNotNull() & (F.col("spend_cents_clean").isNull() | ~F.coalesce(money_has_leading_number(raw),
                                                                              F.lit(False))))
        .alias("spend_unreadable"),
    )


def visits_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set failing raw visits aside with their reasons; write passing visits to the clean table.

    Writes ``visits_passed`` (clean visit rows that pass every check) and
    ``visits_quarantine`` (visit_id, reason), and returns the latter.  Each
    row is flagged once, in a scan joined only to broadcast key sets, and
    both tables are cut from the flagged rows: no join of the visits with
    their own failing ids.
    """
    star = CleanStar(spark, data_dir)
    out = _out(spark, out_dir)
    checkpoint_dir(spark)
    flags = quarantine_flags(star).checkpoint()  # both tables are cut from it
    failed = F.lit(False)
    for r in QUARANTINE_REASONS:
        failed = failed | F.col(r)
    passed = flags.where(~failed).select(*star.clean_visits.columns)
    writes.write_table(passed, os.path.join(out, "visits_passed"))
    reasons = (
        flags.where(failed)
        .select(
            "visit_id",
            F.explode(F.array(*[F.when(F.col(r), F.lit(r)) for r in QUARANTINE_REASONS])).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
        .distinct()
    )
    qpath = os.path.join(out, "visits_quarantine")
    writes.write_table(reasons, qpath)
    return spark.read.schema(reasons.schema).parquet(qpath)


# ---------------------------------------------------------------------------
# Guest feature table
# ---------------------------------------------------------------------------


def guest_features(star: CleanStar) -> DataFrame:
    """One feature row per dimension guest: visits, repeat flag, spend, recency, tier, mean stay."""
    visits = star.clean_visits
    anchor = analytics.anchor_date(visits)
    per_guest = (
        visits.where(F.col("guest_id").isNotNull())
        .groupBy("guest_id")
        .agg(
            F.count("visit_id").alias("visit_count"),
            F.sum("spend_cents_clean").cast("bigint").alias("monetary_cents"),
            F.max("visit_date").alias("last_visit"),
            F.avg(minutes_between(F.col("entry_time"), F.col("exit_time"))).cast("double").alias("avg_stay_minutes"),
        )
    )
    tiers = features.guest_value_segments(star.clean_purchase_columns("visit_id", "amount_cents"), star.visits).where(F.col("guest_id").isNotNull())
    return (
        star.clean_guests.select("guest_id", "home_state")
        .join(per_guest, "guest_id", "left")
        .join(tiers.select("guest_id", "value_segment"), "guest_id", "left")
        .select(
            "guest_id",
            "home_state",
            F.coalesce(F.col("visit_count"), F.lit(0)).cast("bigint").alias("visit_count"),
            (F.coalesce(F.col("visit_count"), F.lit(0)) > 1).cast("int").alias("is_repeat_guest"),
            "monetary_cents",
            F.datediff(anchor, F.col("last_visit")).cast("int").alias("recency_days"),
            "value_segment",
            "avg_stay_minutes",
        )
    )


def guest_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the guest feature table and return it."""
    feats = guest_features(CleanStar(spark, data_dir))
    path = os.path.join(_out(spark, out_dir), "guest_features")
    writes.write_table(feats, path)
    return spark.read.schema(feats.schema).parquet(path)


# ---------------------------------------------------------------------------
# Result SQL (states what each job returns; used by the tests)
# ---------------------------------------------------------------------------

DAILY_PERFORMANCE_REPORT_SQL = f"""
WITH {CLEAN_VISITS_CTE},
d AS (SELECT dd.date_iso, dd.day_name, CAST(count(DISTINCT v.visit_id) AS BIGINT) AS daily_visits,
             CAST(sum(coalesce(v.spend_cents_clean, 0)) AS BIGINT) AS daily_spend_cents
      FROM clean_visits v LEFT JOIN dim_date dd ON dd.date_id = v.date_id GROUP BY dd.date_iso, dd.day_name)
SELECT *, coalesce(row_number() OVER (ORDER BY daily_visits DESC NULLS LAST, date_iso ASC NULLS FIRST) = 1, false)
          AS is_peak
FROM d ORDER BY date_iso ASC NULLS FIRST"""

EXPORT_REPORT_SQL = DAILY_PERFORMANCE_REPORT_SQL

CLV_BY_STATE_REPORT_SQL = f"""
WITH {CLEAN_VISITS_CTE}, {CLEAN_GUESTS_CTE},
s AS (SELECT g.home_state, CAST(sum(coalesce(v.spend_cents_clean, 0)) AS BIGINT) AS clv_cents,
             CAST(sum(coalesce(v.spend_cents_clean, 0)) AS DOUBLE) / 100 AS clv_dollars
      FROM clean_guests g LEFT JOIN clean_visits v ON v.guest_id = g.guest_id GROUP BY g.home_state)
SELECT *, coalesce(row_number() OVER (ORDER BY clv_cents DESC NULLS LAST, home_state ASC NULLS FIRST) = 1
                   AND clv_cents IS NOT NULL, false) AS is_peak
FROM s ORDER BY clv_cents DESC"""

_COMPARABLE = "count(*) FILTER (WHERE prev_spend IS NOT NULL)"
_INCREASED = "count(*) FILTER (WHERE prev_spend IS NOT NULL AND curr_spend IS NOT NULL AND curr_spend > prev_spend)"

SPEND_INCREASE_BY_TICKET_REPORT_SQL = f"""
WITH {SPEND_DELTA_CTE},
s AS (SELECT ticket_type_name, CAST({_COMPARABLE} AS BIGINT) AS comparable_visits,
             CAST({_INCREASED} AS BIGINT) AS increased_visits,
             {pct_sql(_INCREASED, _COMPARABLE)} AS share_increased_pct
      FROM spend_delta GROUP BY ticket_type_name)
SELECT *, coalesce(share_increased_pct IS NOT NULL AND row_number() OVER (
          ORDER BY share_increased_pct DESC NULLS LAST, ticket_type_name ASC NULLS FIRST) = 1, false) AS is_peak
FROM s ORDER BY share_increased_pct DESC NULLS LAST"""


def _quality_sql() -> str:
    parts = []
    for t, schema in RAW_SCHEMAS.items():
        if t != "dim_date":
            parts.append(f"SELECT 'row_count' AS \"check\", '{t}' AS table_name, CAST(NULL AS VARCHAR) AS subject, "
                         f"count(*) AS total_rows, count(*) AS flagged_rows FROM {t}")
        for c in schema.fieldNames():
            if c == "loaded_at":
                continue
            parts.append(f"SELECT 'null_count' AS \"check\", '{t}' AS table_name, '{c}' AS subject, "
                         f"count(*) AS total_rows, count(*) FILTER (WHERE {c} IS NULL) AS flagged_rows FROM {t}")
    edges = (
        ("visit_guest", "fact_visits", "guest_id", "dim_guest", "guest_id"),
        ("visit_ticket", "fact_visits", "ticket_type_id", "dim_ticket", "ticket_type_id"),
        ("purchase_visit", "fact_purchases", "visit_id", "fact_visits", "visit_id"),
        ("ride_visit", "fact_ride_events", "visit_id", "fact_visits", "visit_id"),
        ("ride_attraction", "fact_ride_events", "attraction_id", "dim_attraction", "attraction_id"),
    )
    for name, child, key, parent, pkey in edges:
        parts.append(
            f"SELECT 'orphan', '{child}', '{name}', count(*), count(*) FILTER (WHERE c.{key} IS NULL OR NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{pkey} = c.{key})) FROM {child} c"
        )
    cols = ", ".join(RIDE_COPY_COLUMNS)
    parts.append(
        f"SELECT 'ride_copies', 'fact_ride_events', NULL, coalesce(sum(n), 0), coalesce(sum(n - 1), 0) "
        f"FROM (SELECT count(*) AS n FROM fact_ride_events GROUP BY {cols})"
    )
    parts.append(
        "SELECT 'visits_without_date', 'fact_visits', NULL, count(*), count(*) FILTER (WHERE v.date_id IS NULL OR "
        "v.date_id NOT IN (SELECT date_id FROM dim_date)) FROM clean_visits v"
    )
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH {CLEAN_VISITS_CTE}, checks AS ({body})
SELECT "check", table_name, subject, CAST(total_rows AS BIGINT) AS total_rows,
       CAST(flagged_rows AS BIGINT) AS flagged_rows, {rounded_sql('100 * flagged_rows', 'total_rows', 2)} AS pct_flagged
FROM checks"""


DATA_QUALITY_REPORT_SQL = _quality_sql()

VISITS_QUARANTINE_SQL = f"""
WITH {CLEAN_VISITS_CTE},
f AS (
  SELECT v.visit_id,
         v.guest_id IS NULL OR NOT EXISTS (SELECT 1 FROM dim_guest g WHERE g.guest_id = v.guest_id) AS guest_missing,
         v.ticket_type_id IS NULL OR NOT EXISTS (SELECT 1 FROM dim_ticket t WHERE t.ticket_type_id = v.ticket_type_id)
           AS ticket_missing,
         v.visit_date IS NULL OR NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = v.date_id) AS date_missing,
         v.total_spend_cents IS NOT NULL AND (v.spend_cents_clean IS NULL OR NOT coalesce(regexp_matches(
           replace(replace(replace(replace(upper(v.total_spend_cents), 'USD', ''), '$', ''), ',', ''), ' ', ''),
           '^[-+0-9]'), false)) AS spend_unreadable
  FROM clean_visits v)
SELECT DISTINCT visit_id, 'guest_missing' AS reason FROM f WHERE guest_missing
UNION SELECT DISTINCT visit_id, 'ticket_missing' FROM f WHERE ticket_missing
UNION SELECT DISTINCT visit_id, 'date_missing' FROM f WHERE date_missing
UNION SELECT DISTINCT visit_id, 'spend_unreadable' FROM f WHERE spend_unreadable"""

GUEST_FEATURE_TABLE_SQL = f"""
WITH {CLEAN_VISITS_CTE}, {CLEAN_GUESTS_CTE}, {CLEAN_PURCHASES_CTE},
pg AS (SELECT guest_id, count(visit_id) AS visit_count, CAST(sum(spend_cents_clean) AS BIGINT) AS monetary_cents,
              max(visit_date) AS last_visit, avg(stay) AS avg_stay_minutes
       FROM (SELECT *, {STAY_MINUTES_EXPR_SQL} AS stay FROM clean_visits) WHERE guest_id IS NOT NULL GROUP BY guest_id),
tiers AS (SELECT v.guest_id, sum(p.amount_cents_clean) AS total_spend
          FROM clean_purchases p JOIN fact_visits v ON v.visit_id = p.visit_id
          WHERE p.amount_cents_clean IS NOT NULL GROUP BY v.guest_id)
SELECT g.guest_id, g.home_state, CAST(coalesce(pg.visit_count, 0) AS BIGINT) AS visit_count,
       CAST(coalesce(pg.visit_count, 0) > 1 AS INTEGER) AS is_repeat_guest, pg.monetary_cents,
       CAST((SELECT max(visit_date) FROM fact_visits) - pg.last_visit AS INTEGER) AS recency_days,
       CASE WHEN t.total_spend >= 5000 THEN 'HIGH' WHEN t.total_spend >= 2000 THEN 'MEDIUM'
            WHEN t.total_spend IS NOT NULL THEN 'LOW' END AS value_segment,
       CAST(pg.avg_stay_minutes AS DOUBLE) AS avg_stay_minutes
FROM clean_guests g LEFT JOIN pg ON pg.guest_id = g.guest_id LEFT JOIN tiers t ON t.guest_id = g.guest_id"""
