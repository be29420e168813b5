"""Writing tables and reports, and small table-maintenance operations.

All writers go through ``DataFrameWriter``: files are written by the tasks
that hold the rows, never gathered on the driver.  A table that is read and
rewritten in the same job is first checkpointed, so the overwrite never reads
the files it is replacing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.session import checkpoint_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when something is stored at ``path`` (any Hadoop-compatible file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` to ``path``, replacing what was there (a rerun never appends)."""
    writer = df.write.mode("overwrite").format(fmt)
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet",
                 options: Mapping[str, str] | None = None) -> DataFrame:
    reader = spark.read.format(fmt)
    if options:
        reader = reader.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def create_table_if_absent(
    spark: SparkSession, name: str | None, schema: T.StructType, path: str
) -> DataFrame:
    """Create a typed Parquet table stored at ``path`` unless it exists.

    An existing table (registered in the catalog under ``name``, or files
    already stored at ``path``) is returned unchanged, even if its schema
    differs.  With ``name`` None only the path decides.
    """
    if name is not None and spark.catalog.tableExists(name):
        return spark.table(name)
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    if name is None:
        return spark.read.parquet(path)
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def insert_or_ignore(
    target: DataFrame,
    rows: DataFrame,
    key: str = "date_id",
    required: Sequence[str] = ("date_id", "date_iso"),
    order_by: Sequence[str] = ("date_iso", "day_name"),
) -> DataFrame:
    """Target rows plus the batch rows whose key is new; existing rows always win.

    Batch rows missing a required value are skipped; among batch rows sharing
    a new key the first in ``order_by`` order is kept (an aggregation, so a
    key repeated many times in the batch is combined map-side).
    """
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    cols = target.columns
    order_key = F.struct(*[F.col(c) for c in order_by])
    first = (
        rows.select(*cols)
        .where(ok)
        .groupBy(key)
        .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order_key).alias("_r"))
        .select(*[F.col("_r")[c].alias(c) for c in cols])
    )
    new = first.join(target.select(key).where(F.col(key).isNotNull()), key, "left_anti").select(*cols)
    return target.unionByName(new)


def add_column(df: DataFrame, name: str, dtype: str | T.DataType) -> DataFrame:
    """Add an all-NULL typed column, last, unless a column of that name (any case) exists."""
    if name.lower() in (c.lower() for c in df.columns):
        return df
    return df.withColumn(name, F.lit(None).cast(dtype))


def update_where(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """Assign new values where ``where`` is true; false or NULL keeps the old value."""
    if where is None:
        return df.withColumns(dict(assignments))
    return df.withColumns({c: F.when(where, e).otherwise(F.col(c)) for c, e in assignments.items()})


def update_from_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    target_col: str,
    value_col: str,
    where: Column | None = None,
) -> DataFrame:
    """Set ``target_col`` from a keyed lookup where the key matches and the value is not NULL.

    ``lookup`` must hold one row per key.  Rows without a match, or with a
    NULL value, keep their old value.  ``where`` (over the joined row, the
    lookup value named ``_lookup_value``) can restrict the update further.
    """
    lk = lookup.select(F.col(key), F.col(value_col).alias("_lookup_value"))
    joined = df.join(lk, key, "left")
    cond = F.col("_lookup_value").isNotNull()
    if where is not None:
        cond = cond & where
    return joined.withColumn(target_col, F.when(cond, F.col("_lookup_value")).otherwise(F.col(target_col))).select(
        *df.columns
    )


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` (replacing an earlier definition) and read it back by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def month_col(d: Column) -> Column:
    """'YYYY-MM' of a date, NULL for NULL."""
    return F.date_format(d, "yyyy-MM")


def date_clustered_write(
    df: DataFrame,
    path: str,
    date_col: str = "visit_date",
    date_key: str = "date_id",
    tie_key: str = "visit_id",
    month_name: str = "visit_month",
) -> None:
    """Write rows into one folder per month, ordered by day key inside each file.

    Rows are range-partitioned on (month, day key, ``tie_key``): a busy month
    or even a single very busy day is split over several tasks, and each task
    writes sorted files into the few month folders its range covers, so
    Parquet min/max statistics let date-range reads skip files.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (
        df.withColumn(month_name, month_col(F.col(date_col)))
        .repartitionByRange(n, F.col(month_name).asc_nulls_first(), F.col(date_key).asc_nulls_first(),
                            F.col(tie_key).asc_nulls_first())
        .sortWithinPartitions(month_name, date_key, tie_key)
    )
    write_table(laid_out, path, partition_by=[month_name])


def export_report(
    report: DataFrame,
    path: str,
    fmt: str = "parquet",
    single_file: bool = True,
) -> None:
    """Write a finished report for its consumer, replacing an earlier one at ``path``.

    ``single_file`` keeps the report's row order in one file (reports are
    small: one row per day, state or ticket).  CSV gets a header row and
    NULL as an empty field.
    """
    out = report.coalesce(1) if single_file else report
    options = {"header": "true"} if fmt == "csv" else None
    write_table(out, path, fmt=fmt, options=options)


def read_report(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    options = {"header": "true"} if fmt == "csv" else None
    return read_written(spark, path, schema=schema, fmt=fmt, options=options)


def rewrite_in_place(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` even when ``df`` reads ``path``: the rows are checkpointed first."""
    checkpoint_dir(df.sparkSession)
    write_table(df.checkpoint(eager=True), path, partition_by=partition_by)
