"""Shard assignment on a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring.  A row is hashed onto the ring
and belongs to the next virtual node; rows that find their shard full continue
clockwise to the next shard with room.  Loads are counted in rows and every
shard's limit is its even share, so shard sizes differ by one row at most,
while most rows keep their shard when the number of shards changes.

Only one count per virtual node reaches the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NODES_PER_SHARD = 64


def ring_nodes(shards: int, nodes_per_shard: int, cells: int) -> list[tuple[int, int]]:
    """Virtual nodes as (ring cell, shard) in clockwise order, each in a cell of its own.

    A node's cell depends on its shard and number alone, so a new shard adds
    nodes and leaves the others where they are.
    """
    taken: dict[int, int] = {}
    for shard in range(shards):
        for node in range(nodes_per_shard):
            cell = int.from_bytes(hashlib.blake2b(f"{shard}:{node}".encode(), digest_size=8).digest()) % cells
            while cell in taken:
                cell = (cell + 1) % cells
            taken[cell] = shard
    return sorted(taken.items())


def fill_ring(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows of every arc to shards, overflow moving clockwise.

    ``counts[i]`` rows lie before virtual node ``i``, which belongs to shard
    ``owners[i]``.  Returns pieces ``(arc, first, last, shard, slot)``: the
    rows ranked ``first`` to ``last`` (exclusive) within the arc go to
    ``shard``, the first of them to ``slot``.
    """
    share, more = divmod(sum(counts), shards)
    limit = [share + (shard < more) for shard in range(shards)]
    used = [0] * shards
    pieces, waiting = [], []

    def put(arc: int, first: int, last: int, shard: int) -> int:
        end = min(last, first + limit[shard] - used[shard])
        if end > first:
            pieces.append((arc, first, end, shard, used[shard]))
            used[shard] += end - first
        return end

    for arc, (count, owner) in enumerate(zip(counts, owners, strict=True)):
        if (end := put(arc, 0, count, owner)) < count:
            waiting.append((arc, end, count))
    for arc, first, last in waiting:
        node = arc
        while first < last:
            node = (node + 1) % len(owners)
            first = put(arc, first, last, owners[node])
    return pieces


def assign_shards(df: DataFrame, key: str, shards: int, nodes_per_shard: int = NODES_PER_SHARD) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard) to every row.

    * Shards differ by one row at most, whatever the keys.
    * A null key is placed by the row's other columns.
    * Rows with equal keys are separate rows and may lie in neighbouring shards.
    * An empty table gives an empty result.
    * Input columns named ``shard`` or ``slot`` are replaced; others pass through.
    """
    spark = df.sparkSession
    cells = 1 << (8 * shards * nodes_per_shard - 1).bit_length()
    nodes = ring_nodes(shards, nodes_per_shard, cells)
    # Every arc covers the cells after the node before it, up to its own; the last cells wrap to the first node.
    spans = [(arc, before[0] + 1, node[0]) for arc, (before, node) in enumerate(zip([(-1, 0), *nodes], nodes, strict=False))]
    if nodes[-1][0] + 1 < cells:
        spans.append((0, nodes[-1][0] + 1, cells - 1))
    lookup = spark.createDataFrame(spans, "arc int, low long, high long").select(
        "arc", F.explode(F.sequence("low", "high")).alias("cell")
    )
    plain = [F.col(f"`{name}`") for name, kind in df.dtypes if "map<" not in kind and kind != "variant"]
    content = F.xxhash64(*plain)
    rows = df.select(
        F.struct("*").alias("row"),
        F.when(F.col(f"`{key}`").isNull(), content).otherwise(F.xxhash64(F.col(f"`{key}`"))).alias("place"),
        content.alias("content"),
    ).withColumn("cell", F.pmod("place", F.lit(cells)))
    rows = rows.join(F.broadcast(lookup), "cell")
    found = {r["arc"]: r["count"] for r in rows.groupBy("arc").count().collect()}
    pieces = fill_ring([found.get(i, 0) for i in range(len(nodes))], [shard for _, shard in nodes], shards)
    dealt = spark.createDataFrame(pieces, "arc int, first long, last long, new_shard int, new_slot long")
    order = Window.partitionBy("arc").orderBy("place", "content")
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("long") - 1)
    inside = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    kept = [F.col(f"row.`{name}`") for name in df.columns if name not in ("shard", "slot")]
    return ranked.join(F.broadcast(dealt.withColumnRenamed("arc", "at")), (F.col("arc") == F.col("at")) & inside).select(
        *kept, F.col("new_shard").alias("shard"), (F.col("new_slot") + F.col("rank") - F.col("first")).alias("slot")
    )
