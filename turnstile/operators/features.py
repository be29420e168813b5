"""Guest, visit and attraction features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.bins import value_tier_col
from turnstile.functions.clock import minutes_between
from turnstile.functions.ratio import ratio_pct
from turnstile.functions.text import yes_no_col
from turnstile.session import checked_broadcast


def guest_visit_counts(visits: DataFrame) -> DataFrame:
    """Visits per guest id (NULL one guest); guests without visits are absent."""
    return visits.groupBy("guest_id").agg(F.count("visit_id").cast("bigint").alias("visit_count"))


def repeat_guest_flag(visits: DataFrame) -> DataFrame:
    """``guest_visit_counts`` plus ``is_repeat_guest``: 1 for more than one visit."""
    return guest_visit_counts(visits).withColumn(
        "is_repeat_guest", (F.col("visit_count") > 1).cast("int")
    )


def stay_minutes(visits: DataFrame) -> DataFrame:
    """Whole minutes from entry to exit clock text; NULL when either is unreadable."""
    return visits.select(
        "visit_id",
        "guest_id",
        "entry_time",
        "exit_time",
        minutes_between(F.col("entry_time"), F.col("exit_time")).alias("stay_minutes"),
    )


def value_segments(purchases: DataFrame, by: str = "visit_id") -> DataFrame:
    """Total clean purchase spend per ``by`` and its tier; rows without an amount are ignored."""
    return (
        purchases.where(F.col("amount_cents_clean").isNotNull())
        .groupBy(by)
        .agg(F.sum("amount_cents_clean").cast("bigint").alias("total_spend"))
        .withColumn("value_segment", value_tier_col(F.col("total_spend")))
    )


def guest_value_segments(purchases: DataFrame, visits: DataFrame) -> DataFrame:
    """Total clean purchase spend per guest and its tier.

    Purchases are summed per visit before the join with visits, so the join
    carries one row per visit instead of one per purchase; purchases of NULL
    or unknown visits drop out in the inner join.
    """
    per_visit = (
        purchases.where(F.col("amount_cents_clean").isNotNull() & F.col("visit_id").isNotNull())
        .groupBy("visit_id")
        .agg(F.sum("amount_cents_clean").alias("s"))
    )
    return (
        per_visit.join(visits.select("visit_id", "guest_id"), "visit_id", "inner")
        .groupBy("guest_id")
        .agg(F.sum("s").cast("bigint").alias("total_spend"))
        .withColumn("value_segment", value_tier_col(F.col("total_spend")))
    )


def attraction_popularity(rides: DataFrame, attractions: DataFrame) -> DataFrame:
    """Rides per attraction, most first; NULL and unknown ids pooled into one NULL row.

    Rides are counted per attraction id first (map-side combined, so the
    flagship ride is no hot spot), then looked up in the dimension.
    """
    per_id = rides.groupBy("attraction_id").agg(F.count(F.lit(1)).alias("n"))
    a = checked_broadcast(attractions.select("attraction_id", "attraction_name", "category"))
    return (
        per_id.join(a.withColumnRenamed("attraction_id", "_aid"), F.col("attraction_id") == F.col("_aid"), "left")
        .groupBy(F.col("_aid").alias("attraction_id"), "attraction_name", "category")
        .agg(F.sum("n").cast("bigint").alias("count_attraction"))
        .orderBy(F.col("count_attraction").desc(), F.col("attraction_id").asc_nulls_first())
    )


def photo_purchase_rate(rides: DataFrame, attractions: DataFrame) -> DataFrame:
    """Rides, rides with a yes/no photo answer, photos bought and the share bought, per attraction.

    ``photo_purchase`` reads Y / YES as bought and N / NO as not bought (edge
    spaces and case ignored); anything else, NULL included, is unanswered.
    The share is of answered rides, rounded half away from zero to 1 place.
    Rides are counted per attraction id first (map-side combined), then
    looked up in the dimension; NULL and unknown ids pool into one NULL row.
    """
    answer = yes_no_col(F.col("photo_purchase"))
    per_id = rides.groupBy("attraction_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(answer).alias("k"),
        F.count_if(answer == "yes").alias("y"),
    )
    a = checked_broadcast(attractions.select("attraction_id", "attraction_name", "category"))
    per_row = (
        per_id.join(a.withColumnRenamed("attraction_id", "_aid"), F.col("attraction_id") == F.col("_aid"), "left")
        .groupBy(F.col("_aid").alias("attraction_id"), "attraction_name", "category")
        .agg(
            F.sum("n").cast("bigint").alias("rides"),
            F.sum("k").cast("bigint").alias("answered_rides"),
            F.sum("y").cast("bigint").alias("photo_rides"),
        )
    )
    return per_row.withColumn("photo_share_pct", ratio_pct(F.col("photo_rides"), F.col("answered_rides"), 1))


def spend_per_person(visits: DataFrame) -> DataFrame:
    """Clean visit spend divided by party size, exact; NULL for a missing value or party 0."""
    return visits.select(
        "visit_id",
        F.when(
            F.col("party_size") != 0,
            F.col("spend_cents_clean").cast("double") / F.col("party_size").cast("double"),
        ).alias("spend_per_person_cents"),
    )


def hourly_ride_load(rides: DataFrame) -> DataFrame:
    """Rides and mean non-negative wait per attraction and hour of the ride."""
    from turnstile.functions.clock import clock_hour

    return (
        rides.groupBy("attraction_id", clock_hour(F.col("ride_time")).alias("ride_hour"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rides"),
            F.avg(F.when(F.col("wait_minutes") >= 0, F.col("wait_minutes"))).cast("double").alias("avg_wait"),
        )
    )


def dimension_lookup(df: DataFrame, dim: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Left-join a few columns of a fixed-size dimension by key (size-checked broadcast)."""
    return df.join(checked_broadcast(dim.select(key, *cols)), key, "left")
