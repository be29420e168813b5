"""What guests buy together, and in which order they ride."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.clock import clock_hour
from turnstile.session import checked_broadcast

#: Items of the largest basket whose pairs are formed in one row.
LARGE_BASKET = 200
#: Tasks that share the pairs of a larger basket.
PARTS = 64


def items_bought_together(purchases: DataFrame, large_basket: int = LARGE_BASKET, parts: int = PARTS) -> DataFrame:
    """Pairs of items that share a visit, with their counts and lift (above 1: more often than chance).

    A basket is the set of items of one ``visit_id``; rows without a visit or an
    item name are left out.  Pairs of a normal basket are formed inside its row.
    A basket of more than ``large_basket`` items, such as a placeholder visit
    that gathers many guests' purchases, is joined with itself in ``parts``
    pieces, so its pairs are spread over as many tasks.
    """
    held = purchases.where("visit_id is not null and item_name <> ''").select("visit_id", F.col("item_name").alias("item")).distinct().checkpoint()
    large = checked_broadcast(held.groupBy("visit_id").count().where(F.col("count") > large_basket).select("visit_id"))

    rest = lambda items, i: F.slice(items, i + 2, F.size(items))
    pairs = lambda items: F.flatten(F.transform(items, lambda a, i: F.transform(rest(items, i), lambda b: F.struct(a.alias("item_a"), b.alias("item_b")))))
    baskets = held.join(large, "visit_id", "left_anti").groupBy("visit_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    small_pairs = baskets.where(F.size("items") > 1).select(F.inline(pairs(F.col("items"))))

    crowded = held.join(large, "visit_id")
    left = crowded.select("visit_id", F.col("item").alias("item_a"), F.pmod(F.xxhash64("item"), F.lit(parts)).alias("part"))
    right = crowded.select("visit_id", F.col("item").alias("item_b"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1))).alias("part"))
    large_pairs = left.join(right, ["visit_id", "part"]).where("item_a < item_b").select("item_a", "item_b")

    both = small_pairs.union(large_pairs).groupBy("item_a", "item_b").agg(F.count("*").alias("baskets_both"))
    single = held.groupBy("item").agg(F.count("*").alias("n"))
    named = lambda side: single.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"baskets_{side}"))
    total = held.select(F.count_distinct("visit_id")).scalar()
    number = lambda name: F.col(name).cast("double")
    return both.join(named("a"), "item_a").join(named("b"), "item_b").select(
        "item_a", "item_b", "baskets_both", "baskets_a", "baskets_b",
        (number("baskets_both") * total.cast("double") / (number("baskets_a") * number("baskets_b"))).alias("lift"),
    )


def ride_sequences(rides: DataFrame, visits: DataFrame, attractions: DataFrame, least_share: float = 1 / 500, least_visits: int = 2) -> DataFrame:
    """Orders of two or more attractions that many visits ride, with the number of these visits.

    ``rides`` is clean.  A visit follows a sequence if it has rides on these
    attractions in this order, each at a later minute than the one before;
    others may lie between.  Sequences followed by at least ``least_share`` of
    the visits, and by ``least_visits``, are returned.  Rides of one minute form
    one element of the mined sequence, as they have no order.
    """
    hour = clock_hour(F.col("ride_time"))
    minute = hour * 60 + F.substring_index(F.trim("ride_time"), ":", -1).try_cast("int")
    known = (
        rides.where("visit_id is not null").select("visit_id", "attraction_id", F.when(hour.isNotNull(), minute).alias("minute")).where("minute is not null")
        .join(checked_broadcast(attractions.select("attraction_id")), "attraction_id", "left_semi").join(visits.select("visit_id"), "visit_id", "left_semi")
    )
    together = known.groupBy("visit_id", "minute").agg(F.collect_set("attraction_id").alias("ridden"))
    days = together.groupBy("visit_id").agg(F.sort_array(F.collect_list(F.struct("minute", "ridden"))).alias("day")).select(
        F.col("day.ridden").alias("sequence"), F.size("day").alias("length")
    ).checkpoint()
    n, longest = days.agg(F.count("*"), F.coalesce(F.max("length"), F.lit(0))).first()
    if not n:
        return days.select(F.flatten("sequence").alias("sequence"), F.lit(0).cast("bigint").alias("visits"))
    # Half a visit less than wanted: rounding can't move the least number of visits.
    wanted = max(least_visits, math.ceil(n * least_share - 1e-9))
    found = PrefixSpan(minSupport=(wanted - 0.5) / n, maxPatternLength=max(1, longest), sequenceCol="sequence").findFrequentSequentialPatterns(days)
    ordered = F.forall("sequence", lambda step: F.size(step) == 1) & (F.size("sequence") > 1)
    return found.where(ordered).select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("visits"))
