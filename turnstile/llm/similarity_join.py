"""Joining documents whose sets of word runs are similar, by chosen paths.

Equal texts are one node with a count.  Every other text gets a min-hash
signature.  A run of the join splits the texts again and again: each bucket
draws a few signature positions at random, and texts that agree at a drawn
position go on together.  Small buckets are compared by brute force.  Texts at
the threshold stay together through one run with a known probability, and as
many runs are made as the target recall asks for; a bucket that is still large
after the last split is compared whole, in blocks.

A pair that meets in several buckets is counted in the first of them only.
Buckets return one row per text - how many links it has there and the first of
the texts that links connect it to - so a group of thousands of near copies never
becomes rows of pairs.  Signatures only rule out pairs that are far below the
threshold; links are decided on the whole sets of word runs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.byte_text import mix, shingles, steps, word_bounds, word_hashes
from turnstile.llm.components import connected_components

#: Positions of a signature.
POSITIONS = 64
#: Largest bucket that is compared as one piece.
BUCKET = 1000
#: Most times that one run splits a bucket.
SPLITS = 3


def runs_needed(recall: float, splits: int = SPLITS, positions: int = POSITIONS) -> int:
    """Runs until a pair at the threshold has met with probability ``recall``.

    A bucket draws each position with probability ``1 / (threshold * positions)``,
    so a pair at the threshold shares one child on average.
    """
    met = 1.0
    for _ in range(splits):
        met = 1 - (1 - met / positions) ** positions
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def text_address(text: Column) -> Column:
    """What equal texts share."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def _text_shingles(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    for first, last, data, offsets in steps(column):
        starts, ends, before = word_bounds(data, offsets)
        hashes = word_hashes(data, starts, ends)
        for i in range(last - first):
            yield shingles(hashes[before[i] : before[i + 1]], n)


def _signatures(n: int) -> Callable:
    factors = mix(np.arange(1, POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)
    shifts = mix(np.arange(1001, 1001 + POSITIONS, dtype=np.uint64))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed, kept = [], []
            for i, runs in enumerate(_text_shingles(batch.column("text"), n)):
                if len(runs):
                    kept.append(i)
                    signature = np.full(POSITIONS, np.iinfo(np.uint64).max, np.uint64)
                    for part in range(0, len(runs), 1024):
                        np.minimum(signature, (runs[part : part + 1024, None] * factors + shifts).min(axis=0), out=signature)
                    signed.append((signature >> np.uint64(32)).astype(np.uint32).view(np.int32))
            values = pa.array(np.concatenate(signed) if signed else np.empty(0, np.int32))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(signed) + 1, dtype=np.int32) * POSITIONS), values)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(kept, pa.int64())), lists], names=["id", "signature"])

    return sign


def _buckets(signed: DataFrame, threshold: float, runs: int) -> DataFrame:
    """Buckets ``(bucket, id)`` with two texts or more and at most ``BUCKET``, larger ones cut in pairs of blocks."""
    rng = np.random.default_rng(20_177)
    drawn = [(run, i) for run in range(runs) for i in np.flatnonzero(rng.random(POSITIONS) < 1 / (threshold * POSITIONS)).tolist()]
    children = F.array(*[F.xxhash64(F.lit(run), F.lit(i), F.get("signature", F.lit(i))) for run, i in drawn])
    level = signed.select("id", F.explode(F.array_distinct(children)).alias("bucket"))
    done = None
    for split in range(SPLITS):
        sizes = level.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        level = level.join(sizes, "bucket").checkpoint()
        small, large = level.where(F.col("n") <= BUCKET).select("bucket", "id"), level.where(F.col("n") > BUCKET)
        done = small if done is None else done.union(small)
        if split == SPLITS - 1 or large.isEmpty():
            break
        limit = int(1_000_000 / (threshold * POSITIONS))
        draw = lambda i: F.pmod(F.xxhash64("bucket", i), F.lit(1_000_000)) < limit
        places = F.filter(F.sequence(F.lit(0), F.lit(POSITIONS - 1)), draw)
        level = (
            large.join(signed, "id")
            .select("id", "bucket", "signature", F.explode(places).alias("i"))
            .select("id", F.xxhash64("bucket", "i", F.get("signature", F.col("i"))).alias("bucket"))
            .distinct()
        )
    half = BUCKET // 2
    blocks = F.ceil(F.col("n") / half).cast("int")
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("bucket", F.least("mine", other), F.greatest("mine", other)))
    whole = large.withColumn("blocks", blocks).withColumn("mine", mine).select(F.explode(F.array_distinct(pairs)).alias("bucket"), "id")
    return done.union(whole)


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches of rows sorted by bucket so that no bucket is cut."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        buckets = batch.column("bucket").to_numpy()
        cut = int(np.searchsorted(buckets, buckets[-1]))
        if rest and (cut or rest[-1].column("bucket")[-1].as_py() != buckets[0]):
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)


def _matrix(column: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones end in distinct negative numbers."""
    column = column.combine_chunks()
    lengths, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    if width:
        return values.reshape(-1, width)
    out = np.repeat(-np.arange(1, len(lengths) + 1, dtype=np.int64)[:, None], max(1, int(lengths.max(initial=0))), axis=1)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest bucket that both rows' texts are in."""
    shared = (a[:, :, None] == b[:, None, :]).any(axis=2)
    return np.where(shared, a, np.iinfo(np.int64).max).min(axis=1)


def _likely(threshold: float) -> Callable:
    """Texts that have a partner to be compared in their bucket."""
    least = (threshold - 4 * math.sqrt(threshold * (1 - threshold) / POSITIONS)) * POSITIONS

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_buckets(batches):
            bucket = table.column("bucket").to_numpy()
            signature, homes = _matrix(table.column("signature"), POSITIONS), _matrix(table.column("homes"))
            wanted = np.zeros(len(bucket), bool)
            for step in range(1, len(bucket)):
                at = np.flatnonzero(bucket[:-step] == bucket[step:])
                if not len(at):
                    break
                at = at[(signature[at] == signature[at + step]).sum(axis=1) >= least]
                at = at[_first_shared(homes[at], homes[at + step]) == bucket[at]]
                wanted[at] = wanted[at + step] = True
            for batch in table.select(["bucket", "id", "homes"]).filter(pa.array(wanted)).to_batches():
                yield batch

    return pick


def _links(threshold: float, n: int) -> Callable:
    """Compare whole sets of word runs within each bucket."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_buckets(batches):
            table = table.combine_chunks()
            bucket, homes, copies = table.column("bucket").to_numpy(), _matrix(table.column("homes")), table.column("copies").to_numpy()
            edges = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1, append=bucket[-1] + 1))
            texts = table.column("text").combine_chunks()
            links, linked = np.zeros(len(bucket), np.int64), np.zeros(len(bucket), np.int64)
            leader = np.arange(len(bucket))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                sets = list(_text_shingles(texts.slice(a, b - a), n))
                sizes = np.array([len(s) for s in sets])
                _, ids = np.unique(np.concatenate(sets), return_inverse=True)
                begin = np.concatenate([[0], np.cumsum(sizes)])
                held = np.zeros(int(ids.max()) + 1, np.int32)
                for i in range(b - a - 1):
                    own = ids[begin[i] : begin[i + 1]]
                    held[own] = 1
                    both = np.add.reduceat(held[ids[begin[i + 1] :]], begin[i + 1 : -1] - begin[i + 1])
                    held[own] = 0
                    near = np.flatnonzero(both >= threshold * (sizes[i] + sizes[i + 1 :] - both) - 1e-9) + a + i + 1
                    if len(near):
                        here = near[_first_shared(np.broadcast_to(homes[a + i], (len(near), homes.shape[1])), homes[near]) == bucket[a]]
                        links[a + i] += copies[here].sum()
                        linked[a + i] += len(here)
                        links[here] += copies[a + i]
                        linked[here] += 1
                        joined = np.unique(leader[np.append(near, a + i)])
                        if len(joined) > 1:
                            group = leader[a:b]
                            group[np.isin(group, joined)] = joined[0]
            ids_out = table.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids_out, ids_out.take(pa.array(leader)), pa.array(links), pa.array(linked)], names=["a", "b", "links", "linked"])

    return compare


def similar_texts(documents: DataFrame, text: str, threshold: float = 0.8, run_words: int = 5, recall: float = 0.99) -> DataFrame:
    """Texts with links to others: ``id`` (:func:`text_address`), ``component``, ``links`` and ``linked_texts``.

    Two texts are linked when the Jaccard similarity of their sets of
    ``run_words``-word runs is ``threshold`` or more.  ``links`` counts the
    linked documents with another text, ``linked_texts`` their distinct texts;
    ``component`` is shared by all texts that links connect.

    * A text of fewer words than a run is one run; texts without words are linked to nothing.
    * Without documents the result is empty.
    """
    source = documents.select(text_address(F.col(f"`{text}`")).alias("id"), F.col(f"`{text}`").cast("binary").alias("text"))
    signed = (
        source.mapInArrow(_signatures(run_words), "id binary, signature array<int>")
        .groupBy("id").agg(F.first("signature").alias("signature"), F.count("*").alias("copies")).checkpoint()
    )
    buckets = _buckets(signed, threshold, runs_needed(recall)).checkpoint()
    homes = buckets.groupBy("id").agg(F.sort_array(F.collect_set("bucket")).alias("homes"))
    placed = homes.join(signed, "id").select("id", "homes", "signature", F.explode("homes").alias("bucket"))
    likely = (
        placed.repartition("bucket").sortWithinPartitions("bucket", "id").select("bucket", "id", "homes", "signature")
        .mapInArrow(_likely(threshold), "bucket bigint, id binary, homes array<bigint>").checkpoint()
    )
    wanted = likely.select("id").distinct()
    texts = source.join(wanted, "id", "left_semi").dropDuplicates(["id"]).join(signed.select("id", "copies"), "id")
    found = (
        likely.join(texts, "id").select("bucket", "id", "homes", "copies", "text")
        .repartition("bucket").sortWithinPartitions("bucket", "id")
        .mapInArrow(_links(threshold, run_words), "a binary, b binary, links bigint, linked bigint").checkpoint()
    )
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"), F.sum("linked").alias("linked_texts"))
    parts = connected_components(found.select("a", "b")).withColumnRenamed("node", "id")
    return parts.join(counts, "id").select("id", "component", "links", "linked_texts")


def similarity_classes(documents: DataFrame, key: str, text: str, threshold: float = 0.8, run_words: int = 5, recall: float = 0.99) -> DataFrame:
    """The class of every document: ``key``, ``class_id``, ``n_links``, ``n_linked_texts``, ``id`` and ``component``.

    A class holds the documents that equal texts and links connect; its name is
    the smallest key in it.  ``n_links`` counts the other documents that equal
    or resemble this one.  See :func:`similar_texts` for ``id`` and for what
    links texts.

    * A document whose text has no words is a class of its own with no links and a null ``component``.
    * Of a class without any known key, ``class_id`` is null.
    """
    found = similar_texts(documents, text, threshold, run_words, recall)
    rows = documents.select(
        F.col(f"`{key}`").alias("key"), text_address(F.col(f"`{text}`")).alias("id"), _has_words(text).alias("worded")
    ).checkpoint()
    worded = rows.where("worded")
    texts = worded.groupBy("id").agg(F.count("*").alias("copies"), F.min("key").alias("least")).join(found, "id", "left")
    texts = texts.withColumn("component", F.coalesce("component", "id")).checkpoint()
    names = texts.groupBy("component").agg(F.min("least").alias("class_id"))
    none = F.lit(0).cast("long")
    named = texts.join(names, "component").select(
        "id",
        "class_id",
        (F.col("copies") - 1 + F.coalesce("links", none)).alias("n_links"),
        F.coalesce("linked_texts", none).alias("n_linked_texts"),
        "component",
    )
    kept = worded.join(named, "id").select("key", "class_id", "n_links", "n_linked_texts", "id", "component")
    alone = rows.where("not worded").select("key", "key", none, none, "id", F.lit(None).cast("binary"))
    return kept.union(alone).withColumnRenamed("key", key)


def _has_words(text: str) -> Column:
    return F.coalesce(F.col(f"`{text}`").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def keep_one_per_class(documents: DataFrame, key: str, text: str, threshold: float = 0.8, run_words: int = 5, recall: float = 0.99) -> DataFrame:
    """The documents without their copies and near copies: of every class, the one with the smallest key stays.

    Documents without words all stay.  Of rows equal in key and text, one stays.
    """
    classes = similarity_classes(documents, key, text, threshold, run_words, recall)
    chosen = classes.where("component is not null").groupBy("component").agg(F.min(F.struct(F.col(f"`{key}`").alias("key"), "id")).alias("c")).select("c.key", "c.id")
    worded = documents.where(_has_words(text)).select(
        F.struct("*").alias("row"), F.col(f"`{key}`").alias("own_key"), text_address(F.col(f"`{text}`")).alias("own_id")
    )
    kept = worded.join(chosen, F.col("own_id").eqNullSafe(F.col("id")) & F.col("own_key").eqNullSafe(F.col("key")), "left_semi")
    return kept.dropDuplicates(["own_id", "own_key"]).select("row.*").union(documents.where(~_has_words(text)))
