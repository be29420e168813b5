"""A Merkle manifest of a dataset: one digest for all rows, and short proofs for each of them.

Rows are leaves, ordered by key within their tree.  Every ``FAN`` nodes in a row
have a parent, up to one root a tree; the roots of all trees are the leaves of
the last tree, whose root stands for the dataset.

Trees are cut into aligned blocks of a few levels.  A task builds a block
at a time, however large a tree is; the roots of the blocks are the leaves of
the next round, until one block is left.  A block is stored in the van Emde Boas
layout: split at half its height into a top and the subtrees below it, each
stored in one piece by the same rule, so that the nodes near any path from leaf
to root lie close together at every scale.  :func:`address` computes a node's
place for both the construction and the search for siblings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.session import checked_broadcast

#: Children of a node.
FAN = 8
#: Levels of a block, its leaves included, unless the caller says otherwise.
LEVELS = 5
DIGEST = 32
#: The tree that holds the roots of all others; its name comes before every tree's.
ROOTS = "roots"


def _nodes(levels: int) -> int:
    return (FAN**levels - 1) // (FAN - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of the nodes ``index`` at ``depth`` (0: the root) in a stored block of so many levels."""
    place, index = np.zeros_like(index), index.copy()
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        levels, depth = levels - top, depth - top
        subtree, index = np.divmod(index, FAN**depth)
        place += _nodes(top) + subtree * _nodes(levels)
    return place


def block_leaves(levels: int) -> int:
    """Leaves of a full block."""
    return FAN ** (levels - 1)


def levels_for(leaves: int) -> int:
    """Levels of the lowest tree over so many leaves."""
    levels = 1
    while block_leaves(levels) < leaves:
        levels += 1
    return levels


def parent_digest(children: list[bytes]) -> bytes:
    """The digest of the children's digests as hexadecimal text."""
    return sha256(b"".join(children).hex().encode()).digest()


def build_block(leaves: list[bytes], levels: int) -> bytes:
    """All nodes of a block in their stored order; places of missing nodes are filled with zeros."""
    rows = [leaves]
    for _ in range(levels - 1):
        rows.append([parent_digest(rows[-1][i : i + FAN]) for i in range(0, len(rows[-1]), FAN)])
    places = [address(levels, depth, np.arange(len(row))) for depth, row in enumerate(reversed(rows))]
    stored = np.zeros((1 + max(int(p.max()) for p in places), DIGEST), np.uint8)
    for place, row in zip(places, reversed(rows), strict=True):
        stored[place] = np.frombuffer(b"".join(row), np.uint8).reshape(-1, DIGEST)
    return stored.tobytes()


def sibling_path(block: bytes, levels: int, leaves: int, index: int) -> list[tuple[bytes, bytes]]:
    """The siblings of a leaf and of each node above it, in two parts: those before the node and those after it."""
    path = []
    for depth in range(levels - 1, 0, -1):
        first = index - index % FAN
        places = address(levels, depth, np.arange(first, min(first + FAN, leaves))).tolist()
        run = [block[p * DIGEST : (p + 1) * DIGEST] for p in places]
        path.append((b"".join(run[: index - first]), b"".join(run[index - first + 1 :])))
        index, leaves = index // FAN, -(-leaves // FAN)
    return path


def fold(leaf: bytes, path: list[tuple[bytes, bytes]]) -> bytes:
    """The root that a leaf and its siblings lead to."""
    for before, after in path:
        leaf = parent_digest([before, leaf, after])
    return leaf


def field_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value is written as its length in bytes, a colon and its text; a null is a hyphen."""
    texts = [c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def number_leaves(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``: 0, 1, ... within each ``tree`` in the given order.

    Sorted ranges are counted and the counts added up, so a tree of any size
    spreads over as many tasks as its rows ask for.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = ranged.select("*", F.monotonically_increasing_id().alias("place")).checkpoint()
    part = F.shiftright("place", 33)
    runs = placed.groupBy("tree", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("tree").alias("run_tree"), "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    joined = placed.join(runs, (F.col("tree") == F.col("run_tree")) & (part == F.col("part")))
    return joined.select(*leaves.columns, (F.col("place") + F.col("shift")).alias("position"))


BLOCK_SCHEMA = "tree string, block bigint, leaves bigint, levels bigint, nodes binary"
PROOF = "array<struct<before:binary,after:binary>>"


def _build(most: int):
    """Build the block of these leaves; only a tree's first block may be lower than a full one, as it is then the tree's last."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        block = rows["position"][0].as_py() // block_leaves(most)
        levels = most if block else levels_for(len(rows))
        values = (rows["tree"][0].as_py(), block, len(rows), levels, build_block(rows["digest"].to_pylist(), levels))
        return pa.table({field.split()[0]: [value] for field, value in zip(BLOCK_SCHEMA.split(", "), values, strict=True)})

    return build


def _block_of(position: str, levels: int) -> Column:
    return F.call_function("div", F.col(position), F.lit(block_leaves(levels)))


def _build_rounds(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Blocks of all trees, then the blocks over their roots, until each tree has one root."""
    rounds, leaves = [], leaves.select("tree", "position", "digest")
    while True:
        blocks = leaves.groupBy("tree", _block_of("position", levels)).applyInArrow(_build(levels), BLOCK_SCHEMA).checkpoint()
        rounds.append(blocks)
        higher = blocks.where("block > 0").select("tree").distinct()
        if higher.isEmpty():
            return rounds
        leaves = blocks.join(higher, "tree", "left_semi").select("tree", F.col("block").alias("position"), F.substring("nodes", 1, DIGEST).alias("digest"))


def _proof_array(proofs: list[list[tuple[bytes, bytes]]]) -> pa.Array:
    steps = [step for proof in proofs for step in proof]
    sides = [pa.array([step[i] for step in steps], pa.binary()) for i in (0, 1)]
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, proofs)]).astype(np.int32), pa.StructArray.from_arrays(sides, names=["before", "after"]))


def _steps(proof: list[dict]) -> list[tuple[bytes, bytes]]:
    return [(step["before"], step["after"]) for step in proof]


def _leaf_proofs(levels: int):
    """The proof of every leaf of a block, from the siblings in the block and the proof of the block's root."""

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                above, own = _steps(block["proof"]), [block[name] for name in ("nodes", "levels", "leaves")]
                proofs = [sibling_path(*own, i) + above for i in range(block["leaves"])]
                columns = {
                    "tree": pa.array([block["tree"]] * len(proofs), pa.string()),
                    "block": pa.array(block["block"] * block_leaves(levels) + np.arange(len(proofs))),
                    "proof": _proof_array(proofs),
                    "root": pa.array([block["root"]] * len(proofs), pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return prove


def _lowest_blocks(rounds: list[DataFrame], roots: DataFrame, levels: int) -> DataFrame:
    """The blocks of the first round with ``proof`` and ``root`` of their roots; ``roots`` has both for every tree's root."""
    above = None
    for blocks in reversed(rounds):
        if above is None:
            given = roots
        else:
            given = above.unionByName(roots.join(above.select("tree").distinct(), "tree", "left_anti"))
        placed = blocks.join(given, ["tree", "block"])
        above = placed.mapInArrow(_leaf_proofs(levels), f"tree string, block bigint, proof {PROOF}, root binary")
    return placed


@dataclass(frozen=True)
class Manifest:
    """``leaves``: the numbered rows; ``blocks``: the stored blocks over them, each with the proof of its root;
    ``trees``: the root of every tree as ``tree`` and ``subroot``; ``levels``: those of a full block."""

    leaves: DataFrame
    blocks: DataFrame
    trees: DataFrame
    levels: int


def build_manifest(leaves: DataFrame, order: list[str], levels: int = LEVELS) -> Manifest:
    """Build the trees of all rows and the tree over their roots.

    ``leaves`` has ``tree`` (not null; trees are ordered by this text) and
    ``digest``; other columns pass through.  Rows stand in the given order
    within their tree, null first, then by digest; rows equal in all that are
    interchangeable.  An empty table gives an empty manifest.
    """
    numbered = number_leaves(leaves, [*order, "digest"]).checkpoint()
    rounds = _build_rounds(numbered, levels)
    top = F.substring("nodes", 1, DIGEST)
    last = rounds[0].select("tree", F.lit(0).alias("round"), "block", top.alias("digest"))
    for i, blocks in enumerate(rounds[1:], 1):
        last = last.union(blocks.select("tree", F.lit(i), "block", top))
    trees = last.groupBy("tree").agg(F.max_by("digest", "round").alias("subroot")).checkpoint()

    named = number_leaves(trees.select(F.lit(ROOTS).alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("digest")), ["name"]).checkpoint()
    over = _build_rounds(named, levels)
    root = over[-1].where("block = 0").select("tree", "block", F.array().cast(PROOF).alias("proof"), top.alias("root"))
    proofs = _lowest_blocks(over, root, levels).mapInArrow(_leaf_proofs(levels), f"tree string, block bigint, proof {PROOF}, root binary")
    roots = named.join(proofs.select(F.col("block").alias("position"), "proof", "root"), "position").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), "proof", "root"
    )
    return Manifest(numbered, _lowest_blocks(rounds, roots, levels).checkpoint(), trees, levels)


CHECKED = f"key bigint, tree string, digest binary, proof {PROOF}, root binary, folded binary"


def _check(levels: int):
    def check(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        (block,) = blocks.to_pylist()
        above = _steps(block["proof"])
        places = (rows["position"].to_numpy() % block_leaves(levels)).tolist()
        proofs = [sibling_path(block["nodes"], block["levels"], block["leaves"], i) + above for i in places]
        folded = [fold(leaf, proof) for leaf, proof in zip(rows["claimed"].to_pylist(), proofs, strict=True)]
        columns = [rows["key"], rows["tree"], rows["digest"], _proof_array(proofs), pa.array([block["root"]] * len(folded), pa.binary()), pa.array(folded, pa.binary())]
        return pa.table(columns, names=["key", "tree", "digest", "proof", "root", "folded"])

    return check


def check_leaves(manifest: Manifest, key: str, claimed: str) -> DataFrame:
    """Prove every row: ``key``, ``tree``, ``digest``, ``subroot``, ``proof``, ``root`` and ``folded``.

    ``proof`` holds the siblings on the way from the leaf to the root, and
    ``folded`` is the root that they lead to from the digest in the column
    ``claimed``: it equals ``root`` only for the row that the manifest knows.
    """
    at = _block_of("position", manifest.levels).alias("block")
    rows = manifest.leaves.select(F.col(f"`{key}`").cast("long").alias("key"), "tree", "position", "digest", F.col(f"`{claimed}`").alias("claimed"))
    checked = rows.groupBy("tree", at).cogroup(manifest.blocks.groupBy("tree", "block")).applyInArrow(_check(manifest.levels), CHECKED)
    return checked.join(checked_broadcast(manifest.trees), "tree").withColumnRenamed("key", key)
