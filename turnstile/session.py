"""Session helpers: shared storage folders and size-checked broadcasts.

Jobs that must write (clean tables, reports, stream checkpoints) write under
a *shared* folder that every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; this module only reads that setting.  Tests and
local runs set it on their own session when it is unset.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session setting that overrides where jobs write their tables.
OUTPUT_DIR_CONF = "turnstile.output.dir"
# Largest row count a dimension may have to be broadcast to every task.
BROADCAST_MAX_ROWS_CONF = "turnstile.broadcast.maxRows"
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises if the cluster names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables: ``turnstile.output.dir`` or one under the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark), "turnstile-tables")


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of a job, so no run overwrites another's files."""
    root = base or output_root(spark)
    return os.path.join(root, job, uuid.uuid4().hex)


def broadcast_max_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_ROWS_CONF, str(DEFAULT_BROADCAST_MAX_ROWS)))


def checked_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Hint a broadcast join only after checking the side's row count.

    Used for the fixed-size dimensions (calendar, tickets, attractions).  When
    the check fails the frame is returned unchanged and Spark plans a shuffle
    join instead.
    """
    spark = df.sparkSession
    limit = max_rows if max_rows is not None else broadcast_max_rows(spark)
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
