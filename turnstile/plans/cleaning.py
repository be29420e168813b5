"""Cleaning and data-quality jobs that return cleaned rows or audit counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import cleaning
from turnstile.plans.common import CleanStar
from turnstile.plans.sql_parts import CLEAN_PURCHASES_CTE, CLEAN_RIDES_CTE, CLEAN_VISITS_CTE, money_sql
from turnstile.sources.schemas import RIDE_COPY_COLUMNS


def clean_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw purchase with its amount parsed to integer cents."""
    return cleaning.clean_money(CleanStar(spark, data_dir).purchases, "amount_cents", "amount_cents_clean")


def cents_to_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean purchase's amount in cents and dollars."""
    p = CleanStar(spark, data_dir).clean_purchase_columns("amount_cents")
    return cleaning.cents_to_dollars(p).select("purchase_id", "amount_cents_clean", "amount_dollars")


def filled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a parsed money value, for visits and for raw purchases."""
    star = CleanStar(spark, data_dir)
    visits = cleaning.filled_rows(star.clean_visits, "spend_cents_clean").select(
        F.lit("fact_visits").alias("table_name"), "filled_rows"
    )
    purchases = cleaning.filled_rows(
        cleaning.clean_money(star.purchases, "amount_cents", "amount_cents_clean"), "amount_cents_clean"
    ).select(F.lit("fact_purchases").alias("table_name"), "filled_rows")
    return visits.unionByName(purchases)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ride events equal on the six copy columns, with their size."""
    return cleaning.duplicate_groups(CleanStar(spark, data_dir).rides, RIDE_COPY_COLUMNS)


def duplicate_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events that de-duplication removes."""
    return cleaning.duplicate_surplus(CleanStar(spark, data_dir).rides, RIDE_COPY_COLUMNS)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events with re-sent copies removed, the lowest event id kept."""
    return cleaning.dedup_keep_first(CleanStar(spark, data_dir).rides, RIDE_COPY_COLUMNS, ("ride_event_id",))


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose foreign key is NULL or has no parent, on five edges of the star."""
    star = CleanStar(spark, data_dir)
    return cleaning.orphan_audit(star_edges(star))


def star_edges(star: CleanStar):
    """The five checked foreign-key edges: (name, child, key, parent, parent key)."""
    visits, rides = star.visits, star.rides
    return [
        ("visit_guest", visits, "guest_id", star.guests, "guest_id"),
        ("visit_ticket", visits, "ticket_type_id", star.tickets, "ticket_type_id"),
        ("purchase_visit", star.purchases, "visit_id", visits, "visit_id"),
        ("ride_visit", rides, "visit_id", visits, "visit_id"),
        ("ride_attraction", rides, "attraction_id", star.attractions, "attraction_id"),
    ]


# Child table of each checked edge.
EDGE_CHILDREN = {
    "visit_guest": "fact_visits",
    "visit_ticket": "fact_visits",
    "purchase_visit": "fact_purchases",
    "ride_visit": "fact_ride_events",
    "ride_attraction": "fact_ride_events",
}


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw visits with empty or space-only promotion codes turned into NULL."""
    return cleaning.blank_to_null(CleanStar(spark, data_dir).visits, ["promotion_code"])


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchases with payment method trimmed and upper-cased, category and item trimmed."""
    return cleaning.standardize_text(CleanStar(spark, data_dir).purchases)


def normalize_promo_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw visits with promotion codes folded into one spelling."""
    return cleaning.normalize_promo_code(CleanStar(spark, data_dir).visits)


def canonicalize_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guests with standardised home state."""
    return cleaning.canonicalize_state(CleanStar(spark, data_dir).guests)


CLEAN_MONEY_SQL = f"SELECT *, {money_sql('amount_cents')} AS amount_cents_clean FROM fact_purchases"

CENTS_TO_DOLLARS_SQL = f"""
WITH {CLEAN_PURCHASES_CTE}
SELECT purchase_id, amount_cents_clean, CAST(amount_cents_clean AS DOUBLE) / 100 AS amount_dollars
FROM clean_purchases"""

FILLED_ROWS_SQL = f"""
WITH {CLEAN_VISITS_CTE}
SELECT 'fact_visits' AS table_name, CAST(count(spend_cents_clean) AS BIGINT) AS filled_rows FROM clean_visits
UNION ALL
SELECT 'fact_purchases', CAST(count({money_sql('amount_cents')}) AS BIGINT) FROM fact_purchases"""

_COPY = ", ".join(RIDE_COPY_COLUMNS)

DUPLICATE_GROUPS_SQL = f"""
SELECT {_COPY}, CAST(count(*) AS BIGINT) AS duplicate_count
FROM fact_ride_events GROUP BY {_COPY} HAVING count(*) > 1"""

DUPLICATE_SURPLUS_SQL = f"""
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS total_duplicate_rows
FROM (SELECT count(*) AS n FROM fact_ride_events GROUP BY {_COPY})"""

DEDUP_KEEP_FIRST_SQL = f"WITH {CLEAN_RIDES_CTE} SELECT * FROM clean_rides"


def _orphan_sql(name: str, child: str, key: str, parent: str, pkey: str) -> str:
    return (
        f"SELECT '{name}' AS relationship, CAST(count(*) AS BIGINT) AS orphan_rows FROM {child} c "
        f"WHERE c.{key} IS NULL OR NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pkey} = c.{key})"
    )


ORPHAN_EDGES_SQL = (
    ("visit_guest", "fact_visits", "guest_id", "dim_guest", "guest_id"),
    ("visit_ticket", "fact_visits", "ticket_type_id", "dim_ticket", "ticket_type_id"),
    ("purchase_visit", "fact_purchases", "visit_id", "fact_visits", "visit_id"),
    ("ride_visit", "fact_ride_events", "visit_id", "fact_visits", "visit_id"),
    ("ride_attraction", "fact_ride_events", "attraction_id", "dim_attraction", "attraction_id"),
)

ORPHAN_AUDIT_SQL = "\nUNION ALL\n".join(_orphan_sql(*e) for e in ORPHAN_EDGES_SQL)

_VISIT_COLS_BEFORE_CODE = "visit_id, guest_id, ticket_type_id, visit_date, party_size, entry_time, exit_time, total_spend_cents"

BLANK_TO_NULL_SQL = f"""
SELECT {_VISIT_COLS_BEFORE_CODE},
       CASE WHEN trim(promotion_code, ' ') = '' THEN NULL ELSE promotion_code END AS promotion_code, loaded_at
FROM fact_visits"""

STANDARDIZE_TEXT_SQL = """
SELECT purchase_id, visit_id, trim(category, ' ') AS category, trim(item_name, ' ') AS item_name, amount_cents,
       upper(trim(payment_method, ' ')) AS payment_method, loaded_at
FROM fact_purchases"""

NORMALIZE_PROMO_CODE_SQL = f"""
SELECT {_VISIT_COLS_BEFORE_CODE},
       replace(upper(trim(promotion_code, ' ')), '-', '') AS promotion_code, loaded_at
FROM fact_visits"""

CANONICALIZE_STATE_SQL = """
SELECT guest_id, birthdate,
       CASE upper(trim(home_state, ' '))
            WHEN 'CALIFORNIA' THEN 'CA' WHEN 'NEW YORK' THEN 'NY' WHEN 'FLORIDA' THEN 'FL'
            ELSE upper(trim(home_state, ' ')) END AS home_state,
       marketing_opt_in
FROM dim_guest"""
