"""Cleaning and data-quality operators.

Each operator is one projection or one aggregation; none collects data to the
driver.  De-duplication and copy counting group on the copy columns with
partial (map-side) aggregation, so even a group of copies holding a large
share of the table is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.dates import date_key_col
from turnstile.functions.money import clean_money_col
from turnstile.functions.text import (
    STATE_ALIASES,
    blank_to_null_col,
    canonical_state_col,
    normalize_code_col,
)
from turnstile.sources.schemas import RIDE_COPY_COLUMNS


def clean_money(df: DataFrame, raw_col: str, out_col: str, strict: bool = False) -> DataFrame:
    """Add integer cents parsed from money text by the leading-integer rule."""
    return df.withColumn(out_col, clean_money_col(F.col(raw_col), strict=strict))


def cents_to_dollars(df: DataFrame, cents_col: str = "amount_cents_clean", out_col: str = "amount_dollars") -> DataFrame:
    """Add cents / 100 as DOUBLE (exact to 2 places, sign kept)."""
    dollars = F.col(cents_col).cast("decimal(38,0)") / F.lit(100).cast("decimal(38,0)")
    return df.withColumn(out_col, dollars.cast("decimal(38,2)").cast("double"))


def filled_rows(df: DataFrame, col: str) -> DataFrame:
    """Number of rows whose ``col`` is not NULL (0 for an empty table)."""
    return df.agg(F.count(F.col(col)).cast("bigint").alias("filled_rows"))


def duplicate_groups(df: DataFrame, cols: Sequence[str] = RIDE_COPY_COLUMNS) -> DataFrame:
    """Groups of two or more rows equal on ``cols`` (NULL equal to NULL), with their size."""
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


def duplicate_surplus(df: DataFrame, cols: Sequence[str] = RIDE_COPY_COLUMNS) -> DataFrame:
    """Rows that de-duplication on ``cols`` would remove: the sum of (group size - 1)."""
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("total_duplicate_rows"))
    )


def copy_groups(df: DataFrame, cols: Sequence[str] = RIDE_COPY_COLUMNS, order_by: str = "ride_event_id") -> DataFrame:
    """One row per group equal on ``cols``: the row lowest in ``order_by`` plus the group size.

    The kept row and ``duplicate_count`` come from one aggregation (combined
    map-side), so the copy report, the surplus and the de-duplicated rows can
    all be read from its result without grouping the input again.
    """
    rest = [c for c in df.columns if c not in cols and c != order_by]
    return df.groupBy(*cols).agg(
        F.min(order_by).alias(order_by),
        *[F.min_by(c, F.col(order_by)).alias(c) for c in rest],
        F.count(F.lit(1)).alias("duplicate_count"),
    )


def dedup_keep_first(
    df: DataFrame,
    cols: Sequence[str] = RIDE_COPY_COLUMNS,
    order_by: Sequence[str] = ("ride_event_id",),
) -> DataFrame:
    """Keep, from each group equal on ``cols``, the row first in ``order_by`` order.

    Implemented as an aggregation rather than a ``row_number`` window: the
    aggregation combines map-side, so a huge group of copies never lands
    whole in one task.  With a single order column every other column is
    taken with its own ``min_by``; for fixed-width columns (ids, times) that
    keeps the aggregation in Spark's hash aggregate.
    """
    all_cols = df.columns
    key = [F.col(c) for c in cols]
    if len(order_by) == 1:
        o = order_by[0]
        rest = [c for c in all_cols if c not in cols and c != o]
        kept = df.groupBy(*key).agg(F.min(o).alias(o), *[F.min_by(c, F.col(o)).alias(c) for c in rest])
        return kept.select(*all_cols)
    order_key = F.struct(*[F.col(c) for c in order_by])
    row = F.struct(*[F.col(c) for c in all_cols if c not in cols])
    kept = df.groupBy(*key).agg(F.min_by(row, order_key).alias("_row"))
    return kept.select(*[F.col(c) if c in cols else F.col("_row")[c].alias(c) for c in all_cols])


def orphan_rows(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Number of child rows whose ``key`` is NULL or matches no parent key.

    The child is first reduced to one row per key value with its row count
    (map-side combined), so a very common key value costs one row in the
    join instead of a hot partition.
    """
    pk = parent_key or key
    per_key = child.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(pk).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return per_key.join(parents, "_k", "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows")
    )


def orphan_audit(edges: Iterable[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Orphan counts of several foreign-key edges in long form: ``relationship, orphan_rows``.

    ``edges`` holds ``(name, child, child_key, parent, parent_key)`` tuples.
    """
    parts = [
        orphan_rows(child, ck, parent, pk).select(F.lit(name).alias("relationship"), "orphan_rows")
        for name, child, ck, parent, pk in edges
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def blank_to_null(df: DataFrame, cols: Sequence[str] = ("promotion_code",)) -> DataFrame:
    """'' or space-only text in ``cols`` becomes NULL; other values are untouched."""
    return df.withColumns({c: blank_to_null_col(F.col(c)) for c in cols})


def standardize_text(
    df: DataFrame,
    upper_cols: Sequence[str] = ("payment_method",),
    trim_cols: Sequence[str] = ("category", "item_name"),
) -> DataFrame:
    """Trim and upper-case ``upper_cols``; only trim ``trim_cols`` (case kept)."""
    changes: dict[str, Column] = {c: F.upper(F.trim(F.col(c))) for c in upper_cols}
    changes.update({c: F.trim(F.col(c)) for c in trim_cols})
    return df.withColumns(changes)


def normalize_promo_code(df: DataFrame, col: str = "promotion_code") -> DataFrame:
    """Trimmed, upper-case code without hyphens: 'vip-day' and ' VipDay ' give 'VIPDAY'."""
    return df.withColumn(col, normalize_code_col(F.col(col)))


def canonicalize_state(df: DataFrame, col: str = "home_state", aliases: Mapping[str, str] = STATE_ALIASES) -> DataFrame:
    """Trimmed upper-case state, spelled-out names folded into their codes."""
    return df.withColumn(col, canonical_state_col(F.col(col), aliases))


# ---------------------------------------------------------------------------
# Clean table definitions (one projection or aggregation per table).
# ---------------------------------------------------------------------------


def clean_visits(visits: DataFrame) -> DataFrame:
    """Clean visits: day key, parsed spend, blank codes nulled then normalised."""
    return visits.withColumns(
        {
            "promotion_code": normalize_code_col(blank_to_null_col(F.col("promotion_code"))),
            "date_id": date_key_col(F.col("visit_date")),
            "spend_cents_clean": clean_money_col(F.col("total_spend_cents")),
        }
    )


def clean_purchases(purchases: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Clean purchases: one row per purchase id, parsed amount, standardised text.

    Re-delivered rows are identical copies, so ``distinct`` (a hash aggregation
    that combines map-side) leaves one row per purchase id.  With ``cols``
    (which must include ``purchase_id``) only those raw columns are read and
    de-duplicated, so a job needing two columns does not scan seven.
    """
    if cols is None:
        return clean_purchases_rows(purchases.distinct())
    if "purchase_id" not in cols:
        raise ValueError("cols must include purchase_id")
    return clean_purchases_rows(purchases.select(*cols).distinct())


def clean_purchases_rows(purchases: DataFrame) -> DataFrame:
    """Row-wise part of purchase cleaning: parsed amount and standardised text (columns present)."""
    present = set(purchases.columns)
    out = standardize_text(
        purchases,
        [c for c in ("payment_method",) if c in present],
        [c for c in ("category", "item_name") if c in present],
    )
    if "amount_cents" in present:
        out = out.withColumn("amount_cents_clean", clean_money_col(F.col("amount_cents")))
    return out


def clean_guests(guests: DataFrame) -> DataFrame:
    """Clean guests: canonical home state."""
    return canonicalize_state(guests)


def clean_rides(rides: DataFrame) -> DataFrame:
    """Clean rides: copies re-sent under new ids removed, lowest id kept."""
    return dedup_keep_first(rides, RIDE_COPY_COLUMNS, ("ride_event_id",))
