"""Ordered scans within groups that stay balanced under heavy skew.

Several analyses walk each guest's visits in date order: the previous visit's
spend, the first ticket a guest used, a rank of guests by spend inside a home
state.  The textbook plan is a window ``PARTITION BY group ORDER BY ...``,
which sends every row of a group to one task.  When one group holds a large
share of the table (a walk-up placeholder guest, one dominant state) that task
becomes the whole job.

``group_scan`` computes the same values with bounded tasks:

1. The rows are range-partitioned on ``(group, order...)``.  Range bounds are
   sampled on the full sort key, so a hot group is split over many blocks of
   similar size.  Each block's number and the row's position inside the block
   are recorded and the result is checkpointed, which pins the block layout
   even if executors are lost later.
2. The window runs per ``(block, group)``; no window partition is larger than
   one block.
3. Each block is summarised by its first and last row (one row per block).
   Window functions over these few summary rows carry, for a group that spans
   several blocks, its first values, its previous row, its row count and the
   rank of its last tie run into the following blocks.
4. The carries are broadcast (one row per block, a bound we choose) and
   joined back by block number to correct the rows at the start of a block.

When no group is larger than ``max_group_rows`` the plain per-group window is
used instead: it is exact and needs one shuffle.  The check is one aggregation
over the group column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.session import checkpoint_dir

MAX_GROUP_ROWS_CONF = "turnstile.scan.maxGroupRows"
BLOCKS_CONF = "turnstile.scan.blocks"
DEFAULT_MAX_GROUP_ROWS = 2_000_000


@dataclass(frozen=True)
class Key:
    """One sort key: column name, direction and NULL placement."""

    name: str
    ascending: bool = True
    nulls_first: bool = True

    def sort(self, c: Column | None = None) -> Column:
        c = F.col(self.name) if c is None else c
        if self.ascending:
            return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()
        return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()


def _as_key(k: str | Key) -> Key:
    return k if isinstance(k, Key) else Key(k)


def group_scan(
    df: DataFrame,
    group: str,
    order: Sequence[str | Key],
    lag_cols: Sequence[str] = (),
    first_cols: Sequence[str] = (),
    rank_keys: int = 0,
    row_number: bool = False,
    max_group_rows: int | None = None,
    blocks: int | None = None,
    force_blocked: bool = False,
) -> DataFrame:
    """Add per-group ordered values to every row.

    * ``prev_<c>`` for each ``c`` in ``lag_cols``: ``c`` of the preceding row of
      the same group, NULL for the first (NULL values are not skipped);
    * ``first_<c>`` for each ``c`` in ``first_cols``: ``c`` of the group's first row;
    * ``group_rank`` when ``rank_keys > 0``: rank with gaps by the first
      ``rank_keys`` order keys (rows equal on them share a rank);
    * ``group_row_number`` when ``row_number`` is true.

    ``group`` NULL is one group.  ``order`` must make rows unique within a
    group (end it with a unique key) so the result is deterministic.
    """
    keys = [_as_key(k) for k in order]
    spark = df.sparkSession
    if max_group_rows is None:
        max_group_rows = int(spark.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS)))
    if not force_blocked:
        largest = df.groupBy(group).count().agg(F.max("count")).first()[0]
        if largest is None or largest <= max_group_rows:
            return _window_scan(df, group, keys, lag_cols, first_cols, rank_keys, row_number)
    if blocks is None:
        blocks = int(spark.conf.get(BLOCKS_CONF, "0")) or max(
            2, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return _blocked_scan(df, group, keys, lag_cols, first_cols, rank_keys, row_number, blocks)


def _window_scan(df, group, keys, lag_cols, first_cols, rank_keys, row_number):
    w = Window.partitionBy(group).orderBy(*[k.sort() for k in keys])
    cols = {}
    for c in lag_cols:
        cols[f"prev_{c}"] = F.lag(c, 1).over(w)
    for c in first_cols:
        cols[f"first_{c}"] = F.first(c, ignorenulls=False).over(w)
    if rank_keys:
        wr = Window.partitionBy(group).orderBy(*[k.sort() for k in keys[:rank_keys]])
        cols["group_rank"] = F.rank().over(wr)
    if row_number:
        cols["group_row_number"] = F.row_number().over(w).cast("bigint")
    return df.withColumns(cols)


def _blocked_scan(df, group, keys, lag_cols, first_cols, rank_keys, row_number, blocks):
    checkpoint_dir(df.sparkSession)
    base_cols = df.columns
    sort_exprs = [F.col(group).asc_nulls_first()] + [k.sort() for k in keys]

    # 1. Balanced blocks in global (group, order) order, pinned by a checkpoint.
    ranged = (
        df.repartitionByRange(blocks, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumns({"_blk": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )

    # 2. The window per (block, group): bounded by the block size.
    w = Window.partitionBy("_blk", group).orderBy(*[k.sort() for k in keys])
    local = {"_rn": F.row_number().over(w)}
    for c in lag_cols:
        local[f"_lprev_{c}"] = F.lag(c, 1).over(w)
    for c in first_cols:
        local[f"_lfirst_{c}"] = F.first(c, ignorenulls=False).over(w)
    tie_cols = [k.name for k in keys[:rank_keys]]
    if rank_keys:
        wr = Window.partitionBy("_blk", group).orderBy(*[k.sort() for k in keys[:rank_keys]])
        local["_lrank"] = F.rank().over(wr)
    scanned = ranged.withColumns(local)

    # 3. One summary row per block: the group of its first row, and its last row.
    tail_fields = [F.col(group).alias("g"), F.col("_rn").alias("rn")]
    tail_fields += [F.col(c).alias(f"v_{c}") for c in lag_cols]
    tail_fields += [F.col(f"_lfirst_{c}").alias(f"f_{c}") for c in first_cols]
    if rank_keys:
        tail_fields += [F.col("_lrank").alias("lrank"), F.struct(*[F.col(c) for c in tie_cols]).alias("tie")]
    summary = scanned.groupBy("_blk").agg(
        F.min_by(F.struct(F.col(group).alias("g")), F.col("_pos")).alias("head"),
        F.max_by(F.struct(*tail_fields), F.col("_pos")).alias("tail"),
    )

    # 4. Carries between blocks, from window functions over the summary rows.
    wb = Window.orderBy("_blk")
    upto = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = summary.select(
        "_blk",
        F.col("head.g").alias("head_g"),
        F.col("tail").alias("tail"),
        F.lag("tail", 1).over(wb).alias("ptail"),
        F.lag("_blk", 1).over(wb).alias("pblk"),
    )
    cont = F.col("pblk").isNotNull() & F.col("head_g").eqNullSafe(F.col("ptail.g"))
    single = F.col("head_g").eqNullSafe(F.col("tail.g"))
    starts = ~(single & cont)
    s = s.withColumns({"cont": cont, "starts": starts})
    s = s.withColumn("cs", F.sum("tail.rn").over(upto))
    run_fields = {
        "base": F.last(F.when(F.col("starts"), F.struct((F.col("cs") - F.col("tail.rn")).alias("x"))), ignorenulls=True)
        .over(upto)["x"],
    }
    if first_cols:
        run_fields["runfirst"] = F.last(
            F.when(F.col("starts"), F.struct(*[F.col(f"tail.f_{c}").alias(c) for c in first_cols])),
            ignorenulls=True,
        ).over(upto)
    s = s.withColumns(run_fields)
    s = s.withColumn("runcount", F.col("cs") - F.col("base"))
    s = s.withColumns(
        {
            "carry_count": F.when(F.col("cont"), F.lag("runcount", 1).over(wb)).otherwise(F.lit(0)),
            "carry_first": F.lag("runfirst", 1).over(wb) if first_cols else F.lit(None),
        }
    )
    if rank_keys:
        prefix = F.when(single & F.col("cont"), F.col("carry_count")).otherwise(F.lit(0))
        tie_continues = single & F.col("cont") & (F.col("tail.lrank") == 1) & F.col("tail.tie").eqNullSafe(
            F.col("ptail.tie")
        )
        s = s.withColumn(
            "rtail",
            F.last(F.when(~tie_continues, F.struct((prefix + F.col("tail.lrank")).alias("r"))), ignorenulls=True)
            .over(upto)["r"],
        )
        s = s.withColumn("carry_rank", F.lag("rtail", 1).over(wb))
    fix_cols = [F.col("_blk"), F.col("head_g").alias("_head_g"), F.col("cont").alias("_cont"),
                F.col("carry_count").alias("_carry_count")]
    fix_cols += [F.col(f"ptail.v_{c}").alias(f"_cprev_{c}") for c in lag_cols]
    fix_cols += [F.col("carry_first")[c].alias(f"_cfirst_{c}") for c in first_cols]
    if rank_keys:
        fix_cols += [F.col("carry_rank").alias("_crank"), F.col("ptail.tie").alias("_ptie")]
    fixup = s.select(*fix_cols)

    joined = scanned.join(F.broadcast(fixup), "_blk", "left")
    in_carry = F.col("_cont") & F.col(group).eqNullSafe(F.col("_head_g"))
    out = {}
    for c in lag_cols:
        out[f"prev_{c}"] = F.when(in_carry & (F.col("_rn") == 1), F.col(f"_cprev_{c}")).otherwise(
            F.col(f"_lprev_{c}")
        )
    for c in first_cols:
        out[f"first_{c}"] = F.when(in_carry, F.col(f"_cfirst_{c}")).otherwise(F.col(f"_lfirst_{c}"))
    if rank_keys:
        tie_now = F.struct(*[F.col(c) for c in tie_cols])
        out["group_rank"] = (
            F.when(in_carry & (F.col("_lrank") == 1) & tie_now.eqNullSafe(F.col("_ptie")), F.col("_crank"))
            .when(in_carry, F.col("_carry_count") + F.col("_lrank"))
            .otherwise(F.col("_lrank"))
            .cast("int")
        )
    if row_number:
        out["group_row_number"] = (
            F.when(in_carry, F.col("_carry_count") + F.col("_rn")).otherwise(F.col("_rn")).cast("bigint")
        )
    return joined.select(*[F.col(c) for c in base_cols], *[v.alias(k) for k, v in out.items()])
