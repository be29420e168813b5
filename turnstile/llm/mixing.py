"""Mixing text sources to target weights.

Every row gets a hash-random key.  The key's leading bits cut each source into
even ranges; sums per range, added up, give every row the number of words
before it in its source's random order.  A source is then read from the start
of that order until its budget is spent, beginning again when the budget is
larger than the source.  No range depends on how large its source is, so one
dominant source spreads over as many tasks as its size asks for.

Only one row per source reaches the driver, as many as the mixture names.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one range of a source's random order should hold.
RANGE_ROWS = 100_000


def cycled_weights(weights: Sequence[float]) -> Callable[[list[str | None]], list[float]]:
    """Weights that repeat over the sources in code point order, null last."""
    return lambda sources: [float(weights[i % len(weights)]) for i in range(len(sources))]


def source_targets(sizes: list[int], weights: list[float], share: float, most_epochs: float) -> list[float]:
    """Split ``share`` of all words by weight; no source gives more than ``most_epochs`` times its size.

    What a source can't give is shared among the others by weight, again and
    again until every target fits.
    """
    targets = [0.0] * len(sizes)
    left, open_sources = share * sum(sizes), set(range(len(sizes)))
    while open_sources:
        unit = left / (sum(weights[i] for i in open_sources) or 1.0)
        above = [i for i in open_sources if unit * weights[i] > most_epochs * sizes[i]]
        if not above:
            for i in open_sources:
                targets[i] = unit * weights[i]
            break
        for i in above:
            targets[i] = most_epochs * float(sizes[i])
            left -= targets[i]
            open_sources.discard(i)
        left = max(left, 0.0)
    return targets


def mix_sources(
    df: DataFrame,
    source: str,
    size: str,
    key: str,
    weights: Callable[[list[str | None]], list[float]],
    share: float = 1.0,
    most_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Say for every row how much of it the mixture takes.

    Adds ``source_size`` and ``target`` (the source's words and its share of
    the mixture), ``taken`` (words taken of the row, repeats counted) and
    ``copies`` (how often the whole row stands in the mixture).  The words
    taken of a source add up to its target, rounded; the row at the cut gives
    its first words only, and is a whole copy if at least half of it is taken.

    * A null source is a source of its own, last in order; a null or negative size counts as 0.
    * Rows of size 0 cost nothing; they come along where the cut lies behind them.
    * Rows with equal keys are ordered by their content; equal rows are interchangeable.
    * An empty table gives an empty result.
    * Input columns named like an added one are replaced.
    """
    spark = df.sparkSession
    plain = [F.col(f"`{name}`") for name, kind in df.dtypes if "map<" not in kind and kind != "variant"]
    rows = df.select(
        F.struct("*").alias("row"),
        F.col(f"`{source}`").alias("origin"),
        F.greatest(F.coalesce(F.col(f"`{size}`").cast("long"), F.lit(0)), F.lit(0)).cast("long").alias("words"),
        F.xxhash64(F.col(f"`{key}`"), F.lit(seed)).alias("place"),
        F.xxhash64(*plain).alias("content"),
    )
    found = rows.groupBy("origin").agg(F.sum("words").alias("words"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r["origin"] is None, r["origin"] or ""))
    sizes = [r["words"] for r in found]
    targets = source_targets(sizes, weights([r["origin"] for r in found]), share, most_epochs)
    recipe = spark.createDataFrame(
        [(i, r["origin"], r["words"], t, round(t)) for i, (r, t) in enumerate(zip(found, targets, strict=True))],
        "source_id int, name string, source_size long, target double, budget long",
    )
    bits = max(1, (max((r["n"] for r in found), default=1) // RANGE_ROWS).bit_length())
    rows = rows.join(F.broadcast(recipe), F.col("origin").eqNullSafe(F.col("name"))).withColumn(
        "range", F.shiftright("place", 64 - bits)
    )
    ranges = rows.groupBy("source_id", "range").agg(F.sum("words").alias("range_words"))
    earlier = Window.partitionBy("source_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("source_id", "range", F.coalesce(F.sum("range_words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source_id", "range").orderBy("place", "content").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(ranges, ["source_id", "range"]).withColumn(
        "before", F.col("offset") + F.sum("words").over(within) - F.col("words")
    )
    whole = F.expr("if(source_size > 0, budget div source_size, 0)")
    rest = F.expr("if(source_size > 0, budget % source_size, 0)")
    part = F.greatest(F.lit(0), F.least(F.col("words"), rest - F.col("before")))
    added = {
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "taken": (whole * F.col("words") + part).cast("long"),
        "copies": (whole + (2 * F.col("before") + F.col("words") <= 2 * rest).cast("int") * (rest > 0).cast("int")).cast("int"),
    }
    kept = [F.col(f"row.`{name}`") for name in df.columns if name not in added]
    return placed.select(*kept, *[column.alias(name) for name, column in added.items()])
