"""When guests come back, and groups to test campaigns on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.text import yes_no_col
from turnstile.operators.features import dimension_lookup


def time_to_return(visits: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per first ticket and number of days, the share of guests that have not come back yet.

    A guest's time runs from the first visit day to the next one, or to the last
    day of the data for those who have not returned: these count as open cases
    until then and never as returned.  The share is the product-limit estimate.

    Visits are reduced to one row per guest and day first, so no guest has more
    rows than the calendar has days.
    """
    known = visits.where("guest_id is not null and visit_date is not null")
    days = known.groupBy("guest_id", "visit_date").agg(F.min_by("ticket_type_id", "visit_id").alias("ticket_type_id"))
    guests = days.groupBy("guest_id").agg(
        F.min("visit_date").alias("first"), F.min_by("ticket_type_id", "visit_date").alias("ticket_type_id"), F.collect_list("visit_date").alias("dates")
    )
    end = visits.select(F.max("visit_date")).scalar()
    again = F.array_min(F.filter("dates", lambda d: d > F.col("first")))
    cases = guests.select("ticket_type_id", F.datediff(F.coalesce(again, end), "first").alias("days"), again.isNotNull().cast("int").alias("back"))
    counted = cases.groupBy("ticket_type_id", "days").agg(F.count("*").alias("n"), F.sum("back").alias("back"))
    named = dimension_lookup(counted, tickets, "ticket_type_id", ["ticket_type_name"]).groupBy(F.col("ticket_type_name").alias("first_ticket"), "days").agg(
        F.sum("n").alias("n"), F.sum("back").alias("back")
    )
    grid = named.groupBy("first_ticket").agg(F.max("days").alias("longest")).select("first_ticket", F.explode(F.sequence(F.lit(0), "longest")).alias("days"))
    filled = grid.alias("g").join(named.alias("c"), F.expr("g.first_ticket <=> c.first_ticket and g.days = c.days"), "left").select(
        "g.first_ticket", "g.days", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("back", F.lit(0)).alias("returned")
    )
    later = Window.partitionBy("first_ticket").orderBy(F.desc("days"))
    risk = filled.withColumn("at_risk", F.sum("n").over(later))
    so_far = Window.partitionBy("first_ticket").orderBy("days")
    return risk.select("first_ticket", "days", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far).alias("share_not_back"))


def campaign_test_groups(guests: DataFrame, segments: DataFrame, seed: int = 0) -> DataFrame:
    """Guests who accept marketing, split at random into ``campaign`` and ``control`` within home state and value segment.

    ``guests`` is clean; ``segments`` has ``guest_id`` and ``value_segment``.
    The two groups of a stratum differ by one guest at most.  A hash of id and
    seed orders each stratum; guests are paired in that order and a second hash
    of the pair says who of the two goes where, so a stratum of any size is
    dealt in ranges of the hash and not in one task.
    """
    willing = guests.where(yes_no_col(F.col("marketing_opt_in")) == "yes").select("guest_id", "home_state")
    joined = willing.join(segments.select("guest_id", "value_segment"), "guest_id", "left")
    text = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit(""))
    digest = lambda *parts: F.conv(F.substring(F.md5(F.concat_ws("|", F.lit(str(seed)), *parts).cast("binary")), 1, 15), 16, 10).cast("bigint")
    drawn = joined.select("*", digest(F.lit("order"), F.col("guest_id").cast("string")).alias("draw")).withColumn("range", F.shiftright("draw", 52)).checkpoint()
    stratum = ["home_state", "value_segment"]
    ranges = drawn.groupBy(*stratum, "range").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(*stratum).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*stratum, "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    same = F.expr("d.home_state <=> r.home_state and d.value_segment <=> r.value_segment and d.range = r.range")
    place = F.row_number().over(Window.partitionBy(*[F.col(f"d.{c}") for c in (*stratum, "range")]).orderBy("d.draw", "d.guest_id")) + F.col("r.before") - 1
    placed = drawn.alias("d").join(ranges.alias("r"), same).select("d.guest_id", "d.home_state", "d.value_segment", place.alias("place"))
    coin = digest(F.lit("coin"), text("home_state"), text("value_segment"), F.floor(F.col("place") / 2).cast("string")) % 2
    group = F.when((F.col("place") + coin) % 2 == 0, "campaign").otherwise("control")
    return placed.select("guest_id", "home_state", "value_segment", group.alias("test_group"))
