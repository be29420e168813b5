"""Incremental load jobs over the raw fact tables.

``visits_incremental_upsert`` loads raw visits batch by batch of arrival day
into the clean month-clustered visits table; ``purchases_merge_upsert``
merges the purchases that arrived after a cut-off into the clean table built
from the ones before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.cleaning import clean_purchases
from turnstile.plans.common import CleanStar
from turnstile.plans.sql_parts import CLEAN_PURCHASES_CTE, CLEAN_VISITS_CTE
from turnstile.session import new_run_dir
from turnstile.streaming import incremental

# Arrival days merged per batch by the registered visits load; the final
# table is the same for any value.
VISIT_DAYS_PER_BATCH = 92
# Purchases that arrived in the last this-many days form the merged batch.
PURCHASE_BATCH_DAYS = 90


def visits_incremental_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              days_per_batch: int = VISIT_DAYS_PER_BATCH) -> DataFrame:
    """Load raw visits by arrival day into the clean visits table, recording loaded days."""
    out = out_dir or new_run_dir(spark, "visits-load")
    raw = CleanStar(spark, data_dir).visits
    return incremental.upsert_visits_by_arrival_day(
        spark, raw, os.path.join(out, "visits_incremental"), os.path.join(out, "visits_incremental_progress"),
        days_per_batch=days_per_batch,
    )


def purchases_merge_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean purchases before a cut-off, merged with the batch that arrived after it."""
    out = out_dir or new_run_dir(spark, "purchases-merge")
    raw = CleanStar(spark, data_dir).purchases
    cutoff = raw.select(F.max("loaded_at") - F.expr(f"INTERVAL {PURCHASE_BATCH_DAYS} DAYS")).scalar()
    before, batch = incremental.cutoff_split(raw, cutoff)
    table = os.path.join(out, "purchases_merged")
    incremental.write_purchase_table(clean_purchases(before), table)
    return incremental.merge_purchases_in_place(spark, batch, table)


VISITS_INCREMENTAL_UPSERT_SQL = f"WITH {CLEAN_VISITS_CTE} SELECT * FROM clean_visits"
PURCHASES_MERGE_UPSERT_SQL = f"WITH {CLEAN_PURCHASES_CTE} SELECT * FROM clean_purchases"
