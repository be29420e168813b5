"""Per-batch tables: the idempotent sink behind the streaming loaders.

A streaming query's ``foreachBatch`` may run a batch again after a failure.
Writing each batch's rows into its own ``batch=<id>`` folder with overwrite
makes the replay replace, never add; reading "every batch before this one"
gives the state the batch must be merged against.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.sources.writes import path_exists

BATCH_COL = "batch"


class BatchStore:
    """A Parquet table partitioned by micro-batch id."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            os.path.join(self.path, f"{BATCH_COL}={batch_id}")
        )

    def _read(self) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        full = T.StructType(list(self.schema.fields) + [T.StructField(BATCH_COL, T.LongType(), True)])
        return self.spark.read.schema(full).parquet(self.path)

    def before(self, batch_id: int) -> DataFrame:
        """Rows written by batches with a smaller id (an empty frame when there are none)."""
        df = self._read()
        if df is None:
            return self.spark.createDataFrame([], self.schema)
        return df.where(F.col(BATCH_COL) < batch_id).select(*self.schema.fieldNames())

    def upto(self, batch_id: int) -> DataFrame:
        df = self._read()
        if df is None:
            return self.spark.createDataFrame([], self.schema)
        return df.where(F.col(BATCH_COL) <= batch_id).select(*self.schema.fieldNames())

    def all(self) -> DataFrame:
        df = self._read()
        if df is None:
            return self.spark.createDataFrame([], self.schema)
        return df.select(*self.schema.fieldNames())


PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_available(query_builder, checkpoint: str, state_partitions: int | None = None):
    """Start a streaming write that processes everything available, then stops; wait for it.

    ``state_partitions`` sets the number of shuffle (and state store)
    partitions of a new query; it is recorded in the checkpoint, so a
    restarted query keeps the count it started with.

    The loaders keep state without a watermark (no row may be dropped as
    late), so their state grows with the data.  Spark's default provider
    holds all of it on the JVM heap; when the session still names that
    default, the query is started with the RocksDB provider instead, which
    keeps state off-heap and on local disk and snapshots it to the
    checkpoint.  A provider the session names explicitly is used as is.
    Session settings are restored afterwards.
    """
    spark = SparkSession.getActiveSession()
    overrides = {}
    if spark is not None:
        if state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
        if spark.conf.get(PROVIDER_KEY, IN_MEMORY_PROVIDER) == IN_MEMORY_PROVIDER:
            overrides[PROVIDER_KEY] = ROCKSDB_PROVIDER
    previous = {k: spark.conf.get(k, None) for k in overrides}
    for k, v in overrides.items():
        spark.conf.set(k, v)
    try:
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
