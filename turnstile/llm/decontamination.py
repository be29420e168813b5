"""Finding benchmark items in training documents.

The test items form a BM25 inverted index.  Each document is read in
overlapping passages, and every passage is a query against the index.
Block-max WAND skips passages and items whose best possible score stays below
the threshold, so all items above it are found while few are scored.  A found
item counts when both its question and its answer overlap the passage.

A score is divided by the score that the item's own text gets, so one
threshold suits items of every length.  Items are indexed by length class; a
class's passages are twice as long as its longest item and start every half
passage, so each item lies whole in one of them.

The items are dealt to blocks of about ``block_words`` words, each searched in
one scan of the documents, so the index in a task is bounded however large the
benchmark is.  Within a block, ``INDEX_ITEMS`` items at a time share an index, as
its table of bounds grows with terms times items.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.byte_text import MARKS, shingles, steps, word_bounds, word_hashes

K1, B = 1.2, 0.75
#: Items in order that share an upper bound for every term.
BLOCK = 8
#: Most items that share an index.
INDEX_ITEMS = 256
#: Words in the runs that question and answer are compared by.
RUN = 3


class Cursor:
    """A place in the postings of one term: the items that hold it, in order, with their impacts."""

    def __init__(self, items: list[int], impacts: list[float], bounds: list[float]):
        self.items, self.impacts, self.bounds, self.best = items, impacts, bounds, max(bounds)
        self.at, self.item = 0, items[0]

    def seek(self, item: int) -> bool:
        """Move to the first posting of ``item`` or a later one; false at the end."""
        self.at = bisect_left(self.items, item, self.at)
        if self.at == len(self.items):
            return False
        self.item = self.items[self.at]
        return True


def search(cursors: list[Cursor], threshold: float) -> list[tuple[int, float]]:
    """All items whose impacts over the terms add up to ``threshold`` or more, by block-max WAND.

    The pivot is the first item that the terms' largest impacts could lift to
    the threshold.  Where the impacts in its block can't, the whole block is
    skipped, and no item before the pivot is ever scored.
    """
    found = []
    while cursors:
        cursors.sort(key=lambda c: c.item)
        bound = 0.0
        for cursor in cursors:
            bound += cursor.best
            if bound >= threshold:
                break
        else:
            return found
        pivot = cursor.item
        ahead = [c for c in cursors if c.item <= pivot]
        if sum(c.bounds[pivot // BLOCK] for c in ahead) < threshold:
            target = min([(pivot // BLOCK + 1) * BLOCK, *[c.item for c in cursors if c.item > pivot][:1]])
        elif ahead[0].item == pivot:
            if (score := sum(c.impacts[c.at] for c in ahead)) >= threshold:
                found.append((pivot, score))
            target = pivot + 1
        else:
            target = pivot
        ended = {id(c) for c in ahead if c.item < target and not c.seek(target)}
        cursors = [c for c in cursors if id(c) not in ended]
    return found


class LengthClass:
    """The inverted index of items with at most ``length`` words, and more than half as many."""

    def __init__(self, length: int, postings: dict[int, list[tuple[int, float]]]):
        """``postings``: the terms and impacts of every item."""
        self.length, self.numbers = length, sorted(postings)
        by_term: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for item, number in enumerate(self.numbers):
            for term, impact in postings[number]:
                by_term[term].append((item, impact))
        self.terms = np.array(sorted(by_term), np.uint64)
        self.postings = [tuple(map(list, zip(*by_term[int(t)], strict=True))) for t in self.terms]
        #: For every term, and last for unknown words, the largest impact in each block of items.
        self.bounds = np.zeros((len(self.terms) + 1, -(-len(self.numbers) // BLOCK)), np.float32)
        for t, (items, impacts) in enumerate(self.postings):
            np.maximum.at(self.bounds[t], np.array(items) // BLOCK, np.array(impacts) * (1 + 1e-6))

    def matches(self, words: np.ndarray, before: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int, list[tuple[int, float]]]]:
        """Passages ``(text, first word, last word, items)`` with items above the threshold.

        ``before`` has the number of words before each text.  All passages are
        first held against the bounds of all blocks; repeated words count each
        time there, so no passage is missed.
        """
        known = np.searchsorted(self.terms, words)
        known[self.terms[np.minimum(known, len(self.terms) - 1)] != words] = len(self.terms)
        halves = -(-np.diff(before) // self.length)
        text = np.repeat(np.arange(len(halves)), halves)
        begin = before[text] + (np.arange(len(text)) - np.repeat(np.cumsum(halves) - halves, halves)) * self.length
        if not len(begin):
            return
        sums = np.concatenate(
            [
                np.add.reduceat(self.bounds[known[begin[i] : begin[i + 4096] if i + 4096 < len(begin) else None]], begin[i : i + 4096] - begin[i])
                for i in range(0, len(begin), 4096)
            ]
        )
        sums[:-1] += np.where((text[1:] == text[:-1])[:, None], sums[1:], 0)
        for i in np.flatnonzero((sums >= threshold).any(axis=1)).tolist():
            first, last = int(begin[i]), min(int(before[text[i] + 1]), int(begin[i]) + 2 * self.length)
            terms = np.unique(known[first:last])
            if (self.bounds[terms].sum(axis=0) >= threshold).any():
                cursors = [Cursor(*self.postings[t], self.bounds[t].tolist()) for t in terms.tolist() if t < len(self.terms)]
                if items := search(cursors, threshold):
                    yield int(text[i]), first, last, [(self.numbers[item], score) for item, score in items]


def _hashed_words(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Replace text columns by arrays of word hashes, punctuation and case ignored."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: batch.column(name) for name in batch.schema.names}
            for name in columns:
                lists: list[np.ndarray] = []
                for first, last, data, offsets in steps(batch.column(name)):
                    starts, ends, before = word_bounds(data, offsets, MARKS)
                    hashes = word_hashes(data, starts, ends, fold=True).view(np.int64)
                    lists += [hashes[before[i] : before[i + 1]] for i in range(last - first)]
                out[name] = pa.array(lists, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(out)

    others = [f"`{name}` {kind}" for name, kind in rows.dtypes if name not in columns]
    rows = rows.select(*[c for c in rows.columns if c not in columns], *[F.col(c).cast("binary").alias(c) for c in columns])
    return rows.mapInArrow(hashed, ", ".join([*others, *[f"`{name}` array<bigint>" for name in columns]]))


def _impacts(items: DataFrame) -> DataFrame:
    """Each item with its terms and their share of the item's own BM25 score; ``items``: item, words."""
    size = F.size("words")
    totals = items.agg(F.count("*").alias("n_items"), F.avg(size).alias("mean_length"))
    tf = items.select("item", size.alias("length"), F.explode("words").alias("term")).groupBy("item", "length", "term").agg(F.count("*").alias("tf"))
    df = tf.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log1p((F.col("n_items") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = idf * F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("length") / F.col("mean_length")))
    scored = tf.join(df, "term").join(F.broadcast(totals)).select("item", "term", weight.alias("weight"))
    own = scored.groupBy("item").agg(F.sum("weight").alias("own"))
    return scored.join(own, "item").groupBy("item").agg(F.collect_list(F.struct("term", (F.col("weight") / F.col("own")).alias("impact"))).alias("terms"))


def find_benchmark_items(
    documents: DataFrame,
    key: str,
    text: str,
    items: DataFrame,
    item_key: str,
    question: str,
    answer: str,
    threshold: float = 0.6,
    least_overlap: float = 0.5,
    block_words: int = 1_000_000,
) -> DataFrame:
    """Benchmark items that documents contain: ``key``, ``item``, ``score``, overlaps and the passage's words.

    One row per document and item, of the passage with the highest score.
    ``question_overlap`` and ``answer_overlap`` are the shares of each part's
    runs of three words that the passage holds; both must reach
    ``least_overlap``, and an empty part passes.  Case and punctuation are
    ignored.

    * A null or empty text contains nothing, and an item without words is found nowhere.
    * Repeated items and repeated documents are each reported; documents of equal key and
      equal item become one row.
    * Without documents or items the result is empty.
    """
    spark = documents.sparkSession
    parts = _hashed_words(
        items.select(F.col(f"`{item_key}`").alias("item_key"), F.col(f"`{question}`").alias("question"), F.col(f"`{answer}`").alias("answer")),
        ["question", "answer"],
    ).where(F.size("question") + F.size("answer") > 0).distinct()
    parts = parts.select("*", F.concat("question", "answer").alias("words"), F.xxhash64("item_key", "question", "answer").alias("item")).checkpoint()
    n_blocks = -(-(parts.agg(F.sum(F.size("words"))).first()[0] or 0) // block_words)
    key_type = dict(documents.dtypes)[key]
    item_type = dict(parts.dtypes)["item_key"]
    schema = (
        f"doc {key_type}, number int, score double, question_overlap double, answer_overlap double, first_word int, last_word int"
    )
    result = spark.createDataFrame([], f"`{key}` {key_type}, item {item_type}, score double, question_overlap double, answer_overlap double, first_word int, last_word int")
    source = documents.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").cast("binary").alias("text"))
    indexed = parts.join(_impacts(parts.select("item", "words")), "item").withColumn("block", F.pmod("item", F.lit(max(1, n_blocks))))
    for block in range(n_blocks):
        rows = indexed.where(F.col("block") == block).orderBy("item").collect()
        numbers = spark.createDataFrame([(i, r["item_key"]) for i, r in enumerate(rows)], f"number int, item {item_type}")
        found = source.mapInArrow(_searcher(rows, threshold, least_overlap), schema).join(F.broadcast(numbers), "number")
        # Written now, so that the index of one block at a time is in memory.
        result = result.union(found.select("doc", "item", "score", "question_overlap", "answer_overlap", "first_word", "last_word").checkpoint())
    best = F.max_by(F.struct("score", "question_overlap", "answer_overlap", "first_word", "last_word"), F.struct("score", -F.col("first_word")))
    return result.groupBy(F.col(f"`{key}`"), "item").agg(best.alias("best")).select(F.col(f"`{key}`"), "item", "best.*")


def _searcher(rows: list, threshold: float, least_overlap: float):
    """The scan of one index block over batches of documents."""
    classes: dict[int, dict[int, list[tuple[int, float]]]] = defaultdict(dict)
    for i, row in enumerate(rows):
        length = 1 << max(4, (len(row["words"]) - 1).bit_length())
        classes[length][i] = [(t["term"] % (1 << 64), t["impact"]) for t in row["terms"]]
    index = [LengthClass(length, dict(part)) for length, postings in sorted(classes.items()) for part in batched(postings.items(), INDEX_ITEMS)]
    runs = [
        [(min(RUN, len(row[part])), shingles(np.array(row[part], np.int64).view(np.uint64), RUN)) for part in ("question", "answer")]
        for row in rows
    ]

    def overlaps(words: np.ndarray, items: list[int]) -> Iterator[list[float]]:
        passage = {n: shingles(words, n) for n in {n for item in items for n, _ in runs[item] if n}}
        for item in items:
            yield [float(np.isin(part, passage[n]).mean()) if n else 1.0 for n, part in runs[item]]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, out = [], []
            for begin, _, data, offsets in steps(batch.column("text")):
                starts, ends, before = word_bounds(data, offsets, MARKS)
                words = word_hashes(data, starts, ends, fold=True)
                for length_class in index:
                    for text, first, last, items in length_class.matches(words, before, threshold - 1e-6):
                        for (item, score), shares in zip(items, overlaps(words[first:last], [i for i, _ in items]), strict=True):
                            if min(shares) >= least_overlap:
                                at.append(begin + text)
                                out.append((item, score, *shares, first - int(before[text]), last - int(before[text])))
            if out:
                types = [pa.int32(), *[pa.float64()] * 3, *[pa.int32()] * 2]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(at)), *[pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)]],
                    names=["doc", "number", "score", "question_overlap", "answer_overlap", "first_word", "last_word"],
                )

    return scan
