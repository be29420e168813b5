"""Declared schemas of the raw star tables and the clean tables derived from them.

Tables are always read with these schemas, never an inferred one, so a file
with a drifted type fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

DIM_DATE = T.StructType(
    [
        T.StructField("date_id", T.IntegerType(), False),
        T.StructField("date_iso", T.DateType(), False),
        T.StructField("day_name", T.StringType(), True),
        T.StructField("is_weekend", T.IntegerType(), True),
        T.StructField("season", T.StringType(), True),
    ]
)

DIM_GUEST = T.StructType(
    [
        T.StructField("guest_id", T.LongType(), True),
        T.StructField("birthdate", T.DateType(), True),
        T.StructField("home_state", T.StringType(), True),
        T.StructField("marketing_opt_in", T.StringType(), True),
    ]
)

DIM_TICKET = T.StructType(
    [
        T.StructField("ticket_type_id", T.LongType(), True),
        T.StructField("ticket_type_name", T.StringType(), True),
        T.StructField("base_price_cents", T.LongType(), True),
        T.StructField("restrictions", T.StringType(), True),
    ]
)

DIM_ATTRACTION = T.StructType(
    [
        T.StructField("attraction_id", T.LongType(), True),
        T.StructField("attraction_name", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("min_height_cm", T.IntegerType(), True),
        T.StructField("opened_date", T.DateType(), True),
    ]
)

FACT_VISITS = T.StructType(
    [
        T.StructField("visit_id", T.LongType(), True),
        T.StructField("guest_id", T.LongType(), True),
        T.StructField("ticket_type_id", T.LongType(), True),
        T.StructField("visit_date", T.DateType(), True),
        T.StructField("party_size", T.IntegerType(), True),
        T.StructField("entry_time", T.StringType(), True),
        T.StructField("exit_time", T.StringType(), True),
        T.StructField("total_spend_cents", T.StringType(), True),
        T.StructField("promotion_code", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

FACT_PURCHASES = T.StructType(
    [
        T.StructField("purchase_id", T.LongType(), True),
        T.StructField("visit_id", T.LongType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("item_name", T.StringType(), True),
        T.StructField("amount_cents", T.StringType(), True),
        T.StructField("payment_method", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

FACT_RIDE_EVENTS = T.StructType(
    [
        T.StructField("ride_event_id", T.LongType(), True),
        T.StructField("visit_id", T.LongType(), True),
        T.StructField("attraction_id", T.LongType(), True),
        T.StructField("ride_time", T.StringType(), True),
        T.StructField("wait_minutes", T.IntegerType(), True),
        T.StructField("satisfaction_rating", T.IntegerType(), True),
        T.StructField("photo_purchase", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

# Raw tables by name.  The calendar's key columns are declared NOT NULL in the
# table definition but read as nullable: Parquet files carry their own flags.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": DIM_DATE,
    "dim_guest": DIM_GUEST,
    "dim_ticket": DIM_TICKET,
    "dim_attraction": DIM_ATTRACTION,
    "fact_visits": FACT_VISITS,
    "fact_purchases": FACT_PURCHASES,
    "fact_ride_events": FACT_RIDE_EVENTS,
}

# Columns that make two ride events copies of each other.
RIDE_COPY_COLUMNS = (
    "visit_id",
    "attraction_id",
    "ride_time",
    "wait_minutes",
    "satisfaction_rating",
    "photo_purchase",
)

# Primary keys of the star tables.
KEYS: dict[str, str] = {
    "dim_date": "date_id",
    "dim_guest": "guest_id",
    "dim_ticket": "ticket_type_id",
    "dim_attraction": "attraction_id",
    "fact_visits": "visit_id",
    "fact_purchases": "purchase_id",
    "fact_ride_events": "ride_event_id",
}


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every field nullable (how Parquet files are read)."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
