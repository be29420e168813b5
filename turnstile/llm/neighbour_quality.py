"""Text quality by the votes of the most similar labelled texts.

A text's terms are its runs of three bytes, hashed to ``BUCKETS`` places, and
two more that say how much it repeats itself.  Weighted terms of a bounded
sample of labelled texts give the latent directions (a truncated singular value
decomposition).  The sample's latent vectors are small enough for every task:
each document is compared with all of them, block by block, and its nearest
neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.byte_text import shingles, steps, word_bounds, word_hashes
from turnstile.session import checked_broadcast

BUCKETS = 2048
#: Latent directions.
DIRECTIONS = 32
#: Labelled texts that the vectors and votes come from, at most.
MOST_LABELLED = 8192
#: Most neighbours that vote; a small sample lets fewer vote, so that its rare kinds of text still have a majority.
NEIGHBOURS = 25
#: Documents compared at once.
ROWS = 256
_FACTORS = [np.uint32(f) for f in (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)]


def count_terms(column: pa.Array) -> np.ndarray:
    """Term counts of each text as rows of a matrix; the last two columns are shares, of repeated runs of three words and of doubled words."""
    counts = np.zeros((len(column), BUCKETS + 2), np.float32)
    for first, last, data, offsets in steps(column):
        n, wide = last - first, data.astype(np.uint32)
        if len(wide) > 2:
            mixed = sum(wide[i : len(wide) - 2 + i] * factor for i, factor in enumerate(_FACTORS))
            bucket = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(21)).astype(np.int64)
            text = np.repeat(np.arange(n), np.diff(offsets))[: len(bucket)]
            whole = np.arange(3, len(bucket) + 3) <= offsets[text + 1]
            counts[first:last, :BUCKETS] = np.bincount((text * BUCKETS + bucket)[whole], minlength=n * BUCKETS).reshape(n, BUCKETS)
        starts, ends, before = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends)
        for i in range(n):
            own = words[before[i] : before[i + 1]]
            if len(own) > 3:
                counts[first + i, BUCKETS:] = 1 - len(shingles(own, 3)) / (len(own) - 2), (own[1:] == own[:-1]).mean()
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Neighbours:
    """Term weights, latent directions, and the labelled texts' latent vectors with their labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_weighted(counts, self.weights) @ self.directions)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among each text's neighbours, weighted by similarity; among all labels where nothing is similar."""
        even = self.labels.mean() if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(counts), even)
        near = np.maximum(self.latent(counts) @ self.vectors.T, 0)
        voters = min(NEIGHBOURS, 1 + int(0.4 * len(self.labels) ** 0.5), len(self.labels))
        best = np.argpartition(near, -voters, axis=1)[:, -voters:]
        near, labels = np.take_along_axis(near, best, axis=1), self.labels[best]
        total = near.sum(axis=1, dtype=np.float64)
        return np.where(total > 0, (near * labels).sum(axis=1, dtype=np.float64) / np.where(total > 0, total, 1), even).clip(0, 1)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.hstack([_unit(np.sqrt(counts[:, :BUCKETS]) * weights), counts[:, BUCKETS:]])


def learn_neighbours(counts: np.ndarray, labels: np.ndarray, directions: int = DIRECTIONS) -> Neighbours:
    """Latent vectors of labelled texts: the leading singular directions of their weighted terms, by subspace iteration."""
    weights = (np.log((1 + len(counts)) / (1 + (counts[:, :BUCKETS] > 0).sum(axis=0))) + 0.1).astype(np.float32)
    terms = _weighted(counts, weights)
    basis = np.random.default_rng(3).standard_normal((terms.shape[1], directions)).astype(np.float32)
    for _ in range(8):
        basis = np.linalg.qr(terms.T @ (terms @ basis))[0]
    return Neighbours(weights, basis, _unit(terms @ basis), labels.astype(np.float32))


def _sparse_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS):
            part = batch.slice(i, ROWS)
            counts = count_terms(part.column("text"))
            at = [np.flatnonzero(row) for row in counts]
            columns = [pa.array([x.astype(t).tobytes() for x in xs], pa.binary()) for t, xs in ((np.int16, at), (np.float32, [r[a] for r, a in zip(counts, at, strict=True)]))]
            yield pa.RecordBatch.from_arrays([part.column("label"), *columns], names=["label", "terms", "counts"])


def learn_quality(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, most_labelled: int = MOST_LABELLED) -> Neighbours:
    """Learn from at most ``most_labelled`` documents whose ``label`` in ``labels`` is 0 or 1, chosen by a hash of ``key``."""
    known = labels.where(F.col(f"`{label}`").isin(0, 1)).select(F.col(f"`{key}`").alias("label_key"), F.col(f"`{label}`").cast("int").alias("label"))
    # Slightly fewer than allowed, so that the limit cuts nothing but repeated keys.
    share = min(1.0, 0.95 * most_labelled / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("label_key"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("binary").alias("text"))
    sample = texts.join(checked_broadcast(chosen, 2 * most_labelled), F.col("key") == F.col("label_key")).select("label", "text")
    found = sample.mapInArrow(_sparse_terms, "label int, terms binary, counts binary").limit(most_labelled).toArrow()
    counts = np.zeros((len(found), BUCKETS + 2), np.float32)
    for row, terms, values in zip(counts, found["terms"].to_pylist(), found["counts"].to_pylist(), strict=True):
        row[np.frombuffer(terms, np.int16)] = np.frombuffer(values, np.float32)
    return learn_neighbours(counts, found["label"].to_numpy())


def score_quality(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """``key`` and ``score`` of every document: how likely its label is 1, from 0 to 1.

    ``labels`` holds ``key`` and ``label`` of the documents to learn from; other
    labels than 0 and 1 are ignored.

    * An empty or null text, and any text like no labelled one, gets the share of label 1.
    * Without labels every score is 0.5.  Rows of equal key are scored each.
    * An empty table gives an empty result.
    """
    model = documents.sparkSession.sparkContext.broadcast(learn_quality(documents, labels, key, text, label, most_labelled))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                part = batch.slice(i, ROWS)
                scores = model.value.scores(count_terms(part.column("text"))).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(scores)], names=["key", "score"])

    slim = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("binary").alias("text"))
    return slim.mapInArrow(score, f"key {slim.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)
