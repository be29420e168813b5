"""Reading the star tables from distributed files.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Readers always apply the declared schema and select
columns right at the scan so Spark prunes the Parquet read.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.sources.schemas import KEYS, RAW_SCHEMAS, nullable


def table_path(data_dir: str, table: str) -> str:
    """Location of a table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """Read a star table with its declared schema, optionally only some columns.

    Unknown column names raise an error instead of yielding empty columns.
    """
    schema = nullable(RAW_SCHEMAS[table])
    df = spark.read.schema(schema).parquet(table_path(data_dir, table))
    if cols is None:
        return df
    known = set(schema.fieldNames())
    missing = [c for c in cols if c not in known]
    if missing:
        raise ValueError(f"table {table} has no column(s) {missing}")
    return df.select(*cols)


def table_scan(
    spark: SparkSession,
    data_dir: str,
    table: str,
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """Every stored row of a table, all columns in stored order or the chosen subset."""
    return read_table(spark, data_dir, table, cols)


def table_preview(df: DataFrame, n: int = 15, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows in key order: a quick look at raw or cleaned data.

    ``orderBy(...).limit(n)`` plans as a distributed top-k (each task keeps
    ``n`` rows), so no table is sorted or gathered whole.
    """
    if n <= 0:
        return df.limit(0)
    keys = list(order_by) if order_by else [df.columns[0]]
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


class Star:
    """Lazy access to the raw star tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str, cols: Sequence[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, cols)

    @property
    def dates(self) -> DataFrame:
        return self.table("dim_date")

    @property
    def guests(self) -> DataFrame:
        return self.table("dim_guest")

    @property
    def tickets(self) -> DataFrame:
        return self.table("dim_ticket")

    @property
    def attractions(self) -> DataFrame:
        return self.table("dim_attraction")

    @property
    def visits(self) -> DataFrame:
        return self.table("fact_visits")

    @property
    def purchases(self) -> DataFrame:
        return self.table("fact_purchases")

    @property
    def rides(self) -> DataFrame:
        return self.table("fact_ride_events")

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in KEYS}
