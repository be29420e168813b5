"""Incremental batch loads: arrival-day batches merged into clean tables, with recorded progress.

``upsert_visits_by_arrival_day`` loads raw visits in batches of arrival days
(UTC calendar day of ``loaded_at``) into the clean, month-clustered visits
table.  Each batch is cleaned, merged by ``visit_id`` (the row that arrived
last wins) with the months it touches, which are written as new versions beside
the old ones.  Recording the batch's days in the progress table switches to
these versions in one step: until then readers see the old months, and a
stopped load merges the batch again from them, so no stop can lose a visit.
Months of earlier versions stay on disk until their owner removes them.

``merge_purchases`` merges one batch of raw purchases into the clean
purchase table by ``purchase_id``; merging the same batch twice changes
nothing.  ``merge_purchases_in_place`` applies it to a table laid out in
blocks of purchase ids, writing new versions of the blocks a batch touches and
switching to them in the same way.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.operators.cleaning import clean_purchases, clean_visits
from turnstile.sources.writes import month_col, path_exists

MONTH = "visit_month"
EPOCH_DAY = dt.date(1970, 1, 1)
SECONDS_PER_DAY = 86400
#: A recorded day, the number and folder of the batch that loaded it, and the months of which that folder holds a new version.
PROGRESS_SCHEMA = T.StructType([
    T.StructField("arrival_day", T.DateType(), False), T.StructField("batch", T.IntegerType(), False),
    T.StructField("version", T.StringType(), False), T.StructField("months", T.ArrayType(T.StringType()), False),
])


def arrival_day(ts) -> F.Column:
    """UTC calendar day of an arrival timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def arrival_in_days(ts: F.Column, days: Sequence[dt.date]) -> F.Column:
    """``arrival_day(ts)`` is one of ``days``, written as ranges of ``ts`` itself.

    Consecutive days are merged into one ``[start, end)`` range of UTC
    instants, so the predicate reaches the Parquet scan and row groups of
    other arrival days are skipped instead of every batch reading the whole
    raw table.
    """
    spans: list[list[dt.date]] = []
    for d in sorted(days):
        if spans and (d - spans[-1][1]).days == 1:
            spans[-1][1] = d
        else:
            spans.append([d, d])
    cond = F.lit(False)
    for first, last in spans:
        lo = (first - EPOCH_DAY).days * SECONDS_PER_DAY
        hi = ((last - EPOCH_DAY).days + 1) * SECONDS_PER_DAY
        cond = cond | ((ts >= F.timestamp_seconds(F.lit(lo))) & (ts < F.timestamp_seconds(F.lit(hi))))
    return cond


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the one with the largest ``order`` (an aggregation, combined map-side)."""
    cols = df.columns
    kept = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_r"))
    return kept.select(*[F.col("_r")[c].alias(c) for c in cols])


def _loaded_days(spark: SparkSession, progress_dir: str) -> DataFrame:
    if not path_exists(spark, progress_dir):
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).parquet(progress_dir)


def pending_arrival_days(spark: SparkSession, raw_visits: DataFrame, progress_dir: str) -> list:
    """Arrival days present in the raw table and not yet recorded, oldest first.

    The list has one entry per calendar day, so it stays small whatever the
    size of the table.
    """
    days = raw_visits.select(arrival_day(F.col("loaded_at")).alias("arrival_day")).distinct()
    todo = days.join(_loaded_days(spark, progress_dir), "arrival_day", "left_anti").orderBy("arrival_day")
    return [r[0] for r in todo.collect()]


def month_versions(spark: SparkSession, progress_dir: str) -> dict[str | None, str]:
    """The folder that holds the current version of each visit month; one entry per month of the calendar."""
    months = _loaded_days(spark, progress_dir).select("batch", "version", F.explode("months").alias("month"))
    return {r["month"]: r["version"] for r in months.groupBy("month").agg(F.max_by("version", "batch").alias("version")).collect()}


def _month_path(table_dir: str, version: str, month: str | None) -> str:
    return os.path.join(table_dir, version, f"{MONTH}={'__HIVE_DEFAULT_PARTITION__' if month is None else month}")


def merge_visit_batch(spark: SparkSession, batch: DataFrame, table_dir: str, current: dict[str | None, str], version: str) -> list[str | None]:
    """Write the months that a batch of clean visits touches, merged with it, as ``version``; return these months.

    The latest arrival of a visit wins.  Nothing that readers see is changed.
    """
    months = [r[0] for r in batch.select(month_col(F.col("visit_date"))).distinct().collect()]
    touched = [_month_path(table_dir, current[m], m) for m in months if m in current]
    merged = batch.unionByName(spark.read.schema(batch.schema).parquet(*touched)) if touched else batch
    laid_out = (
        latest_per_key(merged, "visit_id", "loaded_at").withColumn(MONTH, month_col(F.col("visit_date")))
        .repartitionByRange(F.col(MONTH).asc_nulls_first(), F.col("date_id").asc_nulls_first(), F.col("visit_id"))
        .sortWithinPartitions(MONTH, "date_id", "visit_id")
    )
    laid_out.write.partitionBy(MONTH).parquet(os.path.join(table_dir, version))
    return months


def upsert_visits_by_arrival_day(
    spark: SparkSession,
    raw_visits: DataFrame,
    table_dir: str,
    progress_dir: str,
    days_per_batch: int = 1,
    max_batches: int | None = None,
) -> DataFrame:
    """Load pending arrival days into the clean visits table; return the table.

    ``days_per_batch`` groups consecutive arrival days into one merge (the
    result does not depend on it); ``max_batches`` stops early, as a stop
    between batches would.
    """
    days = pending_arrival_days(spark, raw_visits, progress_dir)
    batches = [days[i:i + days_per_batch] for i in range(0, len(days), days_per_batch)]
    if max_batches is not None:
        batches = batches[:max_batches]
    current = month_versions(spark, progress_dir)
    number = _loaded_days(spark, progress_dir).select(F.coalesce(F.max("batch"), F.lit(0))).first()[0]
    for number, group in enumerate(batches, number + 1):
        batch = clean_visits(raw_visits.where(arrival_in_days(F.col("loaded_at"), group)))
        version = f"version={number}-{uuid.uuid4().hex}"
        months = merge_visit_batch(spark, batch, table_dir, current, version)
        # One small file: either all days of the batch are recorded or none.
        recorded = spark.createDataFrame([(d, number, version, months) for d in group], PROGRESS_SCHEMA)
        recorded.coalesce(1).write.mode("append").parquet(progress_dir)
        current |= dict.fromkeys(months, version)
    return read_visits_table(spark, table_dir, progress_dir, clean_visits(raw_visits).schema)


def read_visits_table(spark: SparkSession, table_dir: str, progress_dir: str, schema: T.StructType) -> DataFrame:
    """The current version of every month."""
    current = month_versions(spark, progress_dir)
    if not current:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[_month_path(table_dir, version, month) for month, version in current.items()])


def merge_purchases(target: DataFrame, raw_batch: DataFrame) -> DataFrame:
    """The clean purchase table after merging a batch of raw purchases by purchase id.

    Batch rows are cleaned (re-deliveries collapse to one row); a purchase id
    already in the target takes the batch version, a new one is inserted.
    """
    batch = clean_purchases(raw_batch).select(*target.columns)
    kept = target.join(batch.select("purchase_id"), "purchase_id", "left_anti")
    return kept.unionByName(batch)


PURCHASE_BLOCK = "purchase_block"
#: About a gigabyte of purchases.
DEFAULT_BLOCK_IDS = 1 << 25
#: A write of the purchase table: its number and folder, the blocks in it, and whether it replaces all earlier writes.
PURCHASE_VERSIONS_SCHEMA = T.StructType([
    T.StructField("write", T.IntegerType(), False), T.StructField("version", T.StringType(), False),
    T.StructField("blocks", T.ArrayType(T.LongType()), False), T.StructField("whole", T.BooleanType(), False),
])


def purchase_block_col(block_ids: int = DEFAULT_BLOCK_IDS) -> F.Column:
    """The block of a purchase: ``purchase_id // block_ids``."""
    return F.floor(F.col("purchase_id") / F.lit(block_ids))


def _purchase_writes(spark: SparkSession, table_dir: str) -> DataFrame:
    path = os.path.join(table_dir, "versions")
    return spark.read.schema(PURCHASE_VERSIONS_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], PURCHASE_VERSIONS_SCHEMA)


def purchase_versions(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The folder that holds the current version of each block; one entry per gigabyte or so of the table."""
    writes = _purchase_writes(spark, table_dir)
    start = writes.where("whole").select(F.coalesce(F.max("write"), F.lit(0))).first()[0]
    blocks = writes.where(F.col("write") >= start).select("write", "version", F.explode("blocks").alias("block"))
    return {r["block"]: r["version"] for r in blocks.groupBy("block").agg(F.max_by("version", "write").alias("version")).collect()}


def _write_purchase_version(purchases: DataFrame, blocks: list[int], table_dir: str, block_ids: int, whole: bool) -> None:
    """Write ``blocks`` as a new version, then switch to it by recording it."""
    spark, version = purchases.sparkSession, f"version-{uuid.uuid4().hex}"
    blocked = purchases.withColumn(PURCHASE_BLOCK, purchase_block_col(block_ids))
    # Ranges of ids, so that several tasks share a large block.
    blocked.repartitionByRange(PURCHASE_BLOCK, "purchase_id").write.partitionBy(PURCHASE_BLOCK).parquet(os.path.join(table_dir, version))
    _record_purchase_version(spark, table_dir, version, blocks, whole)


def _record_purchase_version(spark: SparkSession, table_dir: str, version: str, blocks: list[int], whole: bool) -> None:
    number = _purchase_writes(spark, table_dir).select(F.coalesce(F.max("write"), F.lit(0))).first()[0] + 1
    recorded = spark.createDataFrame([(number, version, blocks, whole)], PURCHASE_VERSIONS_SCHEMA)
    recorded.coalesce(1).write.mode("append").parquet(os.path.join(table_dir, "versions"))  # one small file


def _blocks_of(purchases: DataFrame, block_ids: int) -> list[int]:
    return [r[0] for r in purchases.select(purchase_block_col(block_ids)).distinct().collect()]


def write_purchase_table(df: DataFrame, table_dir: str, block_ids: int = DEFAULT_BLOCK_IDS) -> None:
    """Write clean purchases in blocks of purchase ids; they replace what the table held."""
    _write_purchase_version(df, _blocks_of(df, block_ids), table_dir, block_ids, whole=True)


def read_purchase_table(spark: SparkSession, table_dir: str, schema: T.StructType, blocks: list[int] | None = None) -> DataFrame:
    """The current version of every block, or of ``blocks`` only."""
    current = purchase_versions(spark, table_dir)
    paths = [os.path.join(table_dir, version, f"{PURCHASE_BLOCK}={block}") for block, version in current.items() if blocks is None or block in blocks]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_purchases_in_place(
    spark: SparkSession, raw_batch: DataFrame, table_dir: str, block_ids: int = DEFAULT_BLOCK_IDS
) -> DataFrame:
    """Merge a batch of raw purchases into the table at ``table_dir``; return the table.

    Only the blocks holding a purchase id of the batch are read, and written
    anew beside the old ones, so a merge costs the size of the batch and the
    blocks it touches, not of the whole table.  Recording the write switches
    to it in one step: a stop before that leaves the table as it was.  Merging
    the same batch again changes nothing.
    """
    schema = clean_purchases(raw_batch).schema
    blocks = _blocks_of(raw_batch, block_ids)
    merged = merge_purchases(read_purchase_table(spark, table_dir, schema, blocks), raw_batch)
    _write_purchase_version(merged, blocks, table_dir, block_ids, whole=False)
    return read_purchase_table(spark, table_dir, schema)


def cutoff_split(raw: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """Rows that arrived before ``cutoff`` and the batch at or after it."""
    return raw.where(F.col("loaded_at") < cutoff), raw.where(F.col("loaded_at") >= cutoff)

