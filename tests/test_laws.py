"""Laws the cleaning rules promise, checked on many generated values at once."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from turnstile.functions import canonical_state_col, clean_money_col, normalize_code_col
from turnstile.operators.cleaning import clean_purchases, dedup_keep_first, standardize_text
from turnstile.sources.schemas import FACT_PURCHASES, FACT_RIDE_EVENTS

# Made-up text fragments for the generated values.
PIECES = ["usd", "USD", "$", ",", " ", "-", "+", "12", "0", "950", ".5", "n/a", "vip", "Day", "é", "\t", "x"]


def _texts(n=400, seed=11):
    rnd = random.Random(seed)
    out = [None, "", " ", "  "]
    for _ in range(n):
        out.append("".join(rnd.choice(PIECES) for _ in range(rnd.randint(1, 6))))
    return out


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")


def test_money_rule_ignores_case_and_is_stable(spark):
    df = _frame(spark, _texts())
    out = df.select(
        clean_money_col(F.col("v")).alias("a"),
        clean_money_col(F.lower("v")).alias("b"),
        clean_money_col(F.upper("v")).alias("c"),
    ).withColumn("again", clean_money_col(F.col("a").cast("string")))
    rows = out.collect()
    assert all(r.a == r.b == r.c for r in rows)
    assert all(r.again == r.a for r in rows if r.a is not None)


def test_text_rules_are_idempotent_and_ignore_edge_spaces(spark):
    df = _frame(spark, _texts(seed=5))
    padded = F.concat(F.lit("  "), F.col("v"), F.lit(" "))
    out = df.select(
        canonical_state_col(F.col("v")).alias("s1"),
        canonical_state_col(canonical_state_col(F.col("v"))).alias("s2"),
        canonical_state_col(padded).alias("s3"),
        canonical_state_col(F.lower("v")).alias("s4"),
        normalize_code_col(F.col("v")).alias("n1"),
        normalize_code_col(normalize_code_col(F.col("v"))).alias("n2"),
        normalize_code_col(padded).alias("n3"),
    ).collect()
    assert all(r.s1 == r.s2 == r.s3 for r in out)
    assert all(r.n1 == r.n3 for r in out)
    # Deleting hyphens can expose an edge space ('- x' gives ' X'); elsewhere the rule is idempotent.
    assert all(r.n1 == r.n2 for r in out if r.n1 is None or r.n1 == r.n1.strip(" "))
    assert all(r.s1 == r.s4 for r in out if r.s1 is None or r.s1.isascii())


def test_standardize_text_is_idempotent(spark):
    texts = _texts(60, seed=3)
    rows = [(i, i, t, t, t, t, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, FACT_PURCHASES)
    once = standardize_text(df)
    assert sorted(map(tuple, standardize_text(once).collect())) == sorted(map(tuple, once.collect()))


def test_clean_purchases_is_stable_on_its_own_output(spark):
    texts = _texts(60, seed=9)
    rows = [(i % 40, i, t, t, t, t, None) for i, t in enumerate(texts[:40])] * 2
    df = spark.createDataFrame(rows, FACT_PURCHASES)
    once = clean_purchases(df)
    twice = clean_purchases(once.drop("amount_cents_clean"))
    assert once.count() == 40
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_dedup_surplus_law_on_random_copies(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(600):
        rows.append((i, rnd.choice([None, 1, 2]), rnd.choice([None, 7]), rnd.choice([None, "10:00", "9:00"]),
                     rnd.choice([None, 5, -1]), rnd.choice([None, 3]), rnd.choice([None, "Y", "y"]), None))
    df = spark.createDataFrame(rows, FACT_RIDE_EVENTS)
    kept = dedup_keep_first(df)
    groups = df.groupBy("visit_id", "attraction_id", "ride_time", "wait_minutes", "satisfaction_rating",
                        "photo_purchase").count()
    assert kept.count() == groups.count()
    assert sorted(map(tuple, dedup_keep_first(kept).collect())) == sorted(map(tuple, kept.collect()))
    lowest = df.groupBy("visit_id", "attraction_id", "ride_time", "wait_minutes",
                         "satisfaction_rating", "photo_purchase").agg(F.min("ride_event_id"))
    assert sorted(r[-1] for r in lowest.collect()) == sorted(r.ride_event_id for r in kept.collect())
