"""How many people are in the park, and what moves attendance.

Visits are reduced to one row per day (and hour, or factor level) by map-side
combined aggregations before anything else happens, so all later steps work on
tables whose size the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.clock import second_of_day
from turnstile.operators.features import dimension_lookup

HOUR = 3600
DAY = 86400


def park_occupancy_by_hour(visits: DataFrame) -> DataFrame:
    """Visits and people inside the park per day and hour.

    A visit is inside from its entry up to, not including, its exit; an exit
    before the entry falls on the next day, and equal times count in the
    entry's hour.  Visits without a date or a readable time are left out.

    Each visit adds itself at its first hour and takes itself away after its
    last one; running sums over the hours of a day give the occupancy.  A stay
    past midnight is cut there, so every day is summed on its own.
    """
    entry, exit_ = second_of_day(F.col("entry_time")), second_of_day(F.col("exit_time"))
    stays = visits.select("visit_date", entry.alias("entry"), exit_.alias("exit"), F.coalesce("party_size", F.lit(0)).cast("bigint").alias("people"))
    stays = stays.where("visit_date is not null and entry is not null and exit is not null").select(
        "visit_date", "people", F.floor(F.col("entry") / HOUR).alias("first"),
        F.floor(F.greatest(F.col("entry"), F.col("exit") - 1 + F.when(F.col("exit") < F.col("entry"), DAY).otherwise(0)) / HOUR).alias("last"),
    )
    step = lambda day, hour, sign: F.struct(
        day.alias("park_date"), hour.cast("int").alias("park_hour"), F.lit(sign).cast("bigint").alias("visits"), (sign * F.col("people")).alias("people")
    )
    today, tomorrow = F.col("visit_date"), F.date_add("visit_date", 1)
    steps = F.when(
        F.col("last") < 24, F.array(step(today, F.col("first"), 1), step(today, F.col("last") + 1, -1))
    ).otherwise(F.array(step(today, F.col("first"), 1), step(tomorrow, F.lit(0), 1), step(tomorrow, F.col("last") - 23, -1)))
    changes = stays.select(F.inline(steps)).groupBy("park_date", "park_hour").agg(F.sum("visits").alias("v"), F.sum("people").alias("p"))
    hours = changes.select("park_date").distinct().select("park_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("park_hour"))
    so_far = Window.partitionBy("park_date").orderBy("park_hour")
    inside = hours.join(changes, ["park_date", "park_hour"], "left").select(
        "park_date", "park_hour", F.sum(F.coalesce("v", F.lit(0))).over(so_far).alias("visits"), F.sum(F.coalesce("p", F.lit(0))).over(so_far).alias("people")
    )
    return inside.where("visits > 0")


def attendance_change_drivers(visits: DataFrame, tickets: DataFrame, guests: DataFrame, weeks: int = 4) -> DataFrame:
    """Visits per day and level of promotion, ticket and home state, beside the mean of the same weekday in the ``weeks`` before.

    ``visits`` and ``guests`` are clean.  Every count is added to its own day
    and to the days that refer to it, so no table is joined with itself.  Days
    run from ``weeks`` weeks after the first visit to the last visit.
    """
    # Visits are counted before the guest lookup: the walk-up guest is a few rows a day by then.
    counted = visits.where("visit_date is not null").groupBy("visit_date", "promotion_code", "ticket_type_id", "guest_id").agg(F.count("*").alias("n"))
    named = dimension_lookup(counted, tickets, "ticket_type_id", ["ticket_type_name"]).join(guests.select("guest_id", "home_state"), "guest_id", "left")
    factors = {"promotion_code": "promotion_code", "ticket": "ticket_type_name", "home_state": "home_state"}
    levels = F.array(*[F.struct(F.lit(name).alias("factor"), F.col(column).alias("level")) for name, column in factors.items()])
    daily = named.select("visit_date", "n", F.inline(levels)).groupBy("visit_date", "factor", "level").agg(F.sum("n").alias("n"))
    span = visits.agg(F.date_add(F.min("visit_date"), 7 * weeks).alias("first"), F.max("visit_date").alias("last"))
    shift = F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week")
    spread = daily.select("*", shift).withColumn("visit_date", F.date_add("visit_date", 7 * F.col("week"))).join(
        F.broadcast(span), F.col("visit_date").between(F.col("first"), F.col("last"))  # one row
    )
    own = F.col("week") == 0
    return spread.groupBy("visit_date", "factor", "level").agg(
        F.sum(F.when(own, F.col("n")).otherwise(0)).alias("visits"),
        (F.sum(F.when(own, 0).otherwise(F.col("n"))) / F.lit(float(weeks))).alias("usual_visits"),
    ).withColumn("excess_visits", F.col("visits") - F.col("usual_visits"))


def week_to_date_pace(visits: DataFrame) -> DataFrame:
    """Visits and clean spend from Monday through each day, beside the same figures a week earlier; in date order."""
    daily = visits.where("visit_date is not null").groupBy("visit_date").agg(
        F.count("*").alias("v"), F.sum(F.coalesce("spend_cents_clean", F.lit(0))).alias("s")
    )
    days = daily.agg(F.explode(F.sequence(F.min("visit_date"), F.max("visit_date"))).alias("visit_date")).join(daily, "visit_date", "left")
    so_far = Window.partitionBy(F.trunc("visit_date", "week")).orderBy("visit_date")
    pace = days.select(
        "visit_date", F.sum(F.coalesce("v", F.lit(0))).over(so_far).alias("visits_to_date"), F.sum(F.coalesce("s", F.lit(0))).over(so_far).alias("spend_to_date")
    )
    before = pace.select(
        F.date_add("visit_date", 7).alias("visit_date"), F.col("visits_to_date").alias("last_week_visits"), F.col("spend_to_date").alias("last_week_spend")
    )
    return pace.join(before, "visit_date", "left").orderBy("visit_date")


def experience_by_ticket(visits: DataFrame, rides: DataFrame, tickets: DataFrame) -> DataFrame:
    """Spend, rides per visit, mean wait and mean rating per ticket name; missing names form one row."""
    per_visit = ride_totals(rides)
    joined = visits.select("visit_id", "ticket_type_id", "spend_cents_clean").join(per_visit, "visit_id", "left")
    per_ticket = joined.groupBy("ticket_type_id").agg(
        F.count("*").alias("visits"), F.count("spend_cents_clean").alias("priced"), F.sum(F.col("spend_cents_clean").cast("decimal(20,0)")).alias("spend"),
        *[F.sum(c).alias(c) for c in per_visit.columns[1:]],
    )
    sums = [c for c in per_ticket.columns if c != "ticket_type_id"]
    named = dimension_lookup(per_ticket, tickets, "ticket_type_id", ["ticket_type_name"]).groupBy("ticket_type_name").agg(*[F.sum(c).alias(c) for c in sums])
    return named.select("ticket_type_name", "visits", mean_of("spend", "priced").alias("avg_spend_cents"),
                        (F.coalesce("rides", F.lit(0)) / F.col("visits")).alias("rides_per_visit"), mean_of("wait", "waits").alias("avg_wait"),
                        mean_of("rating", "ratings").alias("avg_rating"))


def ride_totals(rides: DataFrame) -> DataFrame:
    """Per visit: its rides, and sum and number of known waits (0 or more) and of ratings."""
    wait = F.when(F.col("wait_minutes") >= 0, F.col("wait_minutes"))
    return rides.where("visit_id is not null").groupBy("visit_id").agg(
        F.count("*").alias("rides"), F.sum(wait).alias("wait"), F.count(wait).alias("waits"),
        F.sum("satisfaction_rating").alias("rating"), F.count("satisfaction_rating").alias("ratings"),
    )


def mean_of(total: str, count: str):
    """A mean from its sum and count, unrounded; NULL without values."""
    return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count))
