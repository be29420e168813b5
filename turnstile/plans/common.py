"""Shared building blocks of the jobs: the raw star and its clean views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators.cleaning import clean_guests, clean_purchases, clean_rides, clean_visits
from turnstile.sources.tables import Star


class CleanStar(Star):
    """Raw star tables of a data folder plus lazily defined clean tables.

    The clean tables are plans, not copies: each job reads the raw Parquet
    files and Spark prunes columns and pushes filters through the cleaning
    projections.  The preparation jobs (``turnstile.plans.prepare``) write
    the same definitions out as tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)

    @property
    def clean_visits(self) -> DataFrame:
        return clean_visits(self.visits)

    @property
    def clean_purchases(self) -> DataFrame:
        return clean_purchases(self.purchases)

    def clean_purchase_columns(self, *cols: str) -> DataFrame:
        """Clean purchases reading only ``purchase_id`` and ``cols`` from the raw table."""
        return clean_purchases(self.purchases, ["purchase_id", *cols])

    @property
    def clean_guests(self) -> DataFrame:
        return clean_guests(self.guests)

    @property
    def clean_rides(self) -> DataFrame:
        return clean_rides(self.rides)
