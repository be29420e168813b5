"""Visits completed with estimates and with everything known about them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.clock import minutes_between
from turnstile.operators.crowds import mean_of, ride_totals
from turnstile.operators.features import dimension_lookup
from turnstile.session import checked_broadcast

#: Visits that one bucket of the unified table should hold.
BUCKET_VISITS = 2_000_000


def missing_spend_filled(visits: DataFrame) -> DataFrame:
    """``visit_id``, ``spend_filled_cents`` and ``basis``: known spend, or the mean of the most similar visits that have one.

    Similar visits have the same ticket and party size, else the same ticket,
    else are all visits; a missing ticket or party size equals a missing one.
    All three means come from one aggregation by ticket and party size, whose
    result is summed up again for the coarser groups.  Estimates are never
    part of a mean.
    """
    spend = F.col("spend_cents_clean")
    cells = visits.groupBy("ticket_type_id", "party_size").agg(F.sum(spend.cast("decimal(20,0)")).alias("spend"), F.count(spend).alias("n")).checkpoint()
    totals = lambda suffix: (F.sum("spend").alias(f"spend_{suffix}"), F.sum("n").alias(f"n_{suffix}"))
    tickets = cells.groupBy(F.col("ticket_type_id").alias("ticket")).agg(*totals("ticket"))
    means = cells.join(tickets, F.col("ticket_type_id").eqNullSafe(F.col("ticket"))).crossJoin(F.broadcast(cells.agg(*totals("all"))))  # one row
    steps = [("ticket_and_party", "spend", "n"), ("ticket", "spend_ticket", "n_ticket"), ("all", "spend_all", "n_all")]
    basis = F.coalesce(*[F.when(F.col(n) > 0, F.lit(name)) for name, _, n in steps])
    estimates = checked_broadcast(means.select(
        F.col("ticket_type_id").alias("ticket"), F.col("party_size").alias("party"), basis.alias("estimate_basis"), F.coalesce(*[mean_of(s, n) for _, s, n in steps]).alias("estimate"),
    ))
    found = visits.join(estimates, F.col("ticket_type_id").eqNullSafe(F.col("ticket")) & F.col("party_size").eqNullSafe(F.col("party")), "left")
    return found.select(
        "visit_id", F.coalesce(spend.cast("double"), "estimate").alias("spend_filled_cents"), F.when(spend.isNotNull(), "recorded").otherwise(F.col("estimate_basis")).alias("basis")
    )


def unified_visits(visits: DataFrame, purchases: DataFrame, rides: DataFrame, guests: DataFrame, tickets: DataFrame, dates: DataFrame) -> DataFrame:
    """One wide row per visit: guest, ticket, day, purchases and rides.

    All inputs but ``tickets`` and ``dates`` are clean.  Purchases and rides are
    summed per visit before the join, so a placeholder visit that gathers many
    of them is one row.
    """
    bought = purchases.where("visit_id is not null").groupBy("visit_id").agg(
        F.count("*").alias("purchases"), F.sum(F.coalesce("amount_cents_clean", F.lit(0))).alias("purchase_cents")
    )
    known = dimension_lookup(dimension_lookup(visits, tickets, "ticket_type_id", ["ticket_type_name"]), dates, "date_id", ["day_name", "season"])
    joined = known.join(guests.select("guest_id", "home_state"), "guest_id", "left").join(bought, "visit_id", "left").join(ride_totals(rides), "visit_id", "left")

    def none(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)

    return joined.select(
        "visit_id", "guest_id", "home_state", "visit_date", "day_name", "season", "ticket_type_name", "party_size", "promotion_code",
        minutes_between(F.col("entry_time"), F.col("exit_time")).alias("stay_minutes"), "spend_cents_clean",
        none("purchases"), none("purchase_cents"), none("rides"), mean_of("wait", "waits").alias("avg_wait"), mean_of("rating", "ratings").alias("avg_rating"),
    )


def write_bucketed(df: DataFrame, table: str, path: str, key: str = "visit_id", buckets: int | None = None) -> DataFrame:
    """Write the catalog table ``table`` at ``path`` in buckets of ``key``, replacing an earlier one; return it.

    Joins and aggregations by ``key`` read the buckets as they are, without a
    shuffle.  Each bucket is written by one task, as one file sorted by ``key``.
    """
    if buckets is None:
        rows = df.count()
        buckets = 1 << max(3, math.ceil(math.log2(max(1, rows / BUCKET_VISITS))))
    rows = df.repartition(buckets, key)
    rows.write.mode("overwrite").format("parquet").option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return df.sparkSession.table(table)
