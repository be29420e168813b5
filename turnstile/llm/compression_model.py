"""Scoring texts by prediction by partial matching (PPM) over bytes.

A trie of byte contexts is counted over all training texts.  A byte is
predicted by the longest known context before it; when that context has never
seen the byte, it pays for an escape and the next shorter context decides, the
bytes that the longer one knows excluded.  The escape estimate is half the number
of distinct bytes seen in the context, taken from their counts (method D).

The trie is sent to every task as far as its size is bounded: contexts of fewer
than ``SHORT`` bytes, and longer ones that make up at least ``least_share`` of the
training bytes.  The bytes that follow other contexts are dealt out by the
``SHORT`` bytes before them, as are the counts, so each part has all longer
contexts that a prediction there looks at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.byte_text import mix, steps, word_bounds, word_hashes

#: Bytes of context that a prediction looks at most.
ORDER = 5
#: The byte that stands before the first and after the last byte of a text; UTF-8 never holds it.
END = 0xFF
#: Contexts of fewer bytes are known to every task.
SHORT = 3
#: Distinct runs of bytes that a part of the counts has on average.
PART_WINDOWS = 1 << 16
#: Bytes of text that one task scores against a part on average; further ones go to copies of the part.
PART_TEXT = 1 << 22


def _windows(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """For every byte of each text and for its end, itself and the ``order`` bytes before it as one number."""
    n_texts = len(offsets) - 1
    framed = np.full(len(data) + order * (n_texts + 1) + n_texts, END, np.uint64)
    shift = np.repeat(np.arange(n_texts), np.diff(offsets)) * (order + 1) + order
    framed[np.arange(len(data)) + shift] = data
    out = np.zeros(len(framed) - order, np.uint64)
    for i in range(order + 1):
        out = (out << np.uint64(8)) | framed[i : i + len(out)]
    place = np.ones(len(out), bool)
    for i in range(order):  # what stands between the end of one text and the next
        place[offsets[1:-1] + np.arange(1, n_texts) * (order + 1) - order + i] = False
    return out[place][: len(data) + n_texts]


def _summed(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Distinct keys of many arrays with their counts, added up a few arrays at a time."""
    known: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in known]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in known])).astype(np.int64)

    for part in parts:
        known.append(np.unique(part, return_counts=True))
        if sum(len(k) for k, _ in known) > 1 << 20:
            known = [merged()]
            if len(known[0][0]) > 1 << 19:
                yield _pairs(*known.pop())
    if known:
        yield _pairs(*merged())


def count_contexts(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """``(window, n)``: how often each run of ``order + 1`` bytes stands in the binary column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _summed(_windows(data, offsets, order) for batch in batches for _, _, data, offsets in steps(batch.column("text")))

    return texts.select("text").mapInArrow(count, "window bigint, n bigint").groupBy("window").agg(F.sum("n").alias("n"))


def _pairs(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))], names=["window", "n"])


class Table:
    """Values by key, looked up for many keys at once in an open hash table."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.zeros((1 << self.bits, values.shape[1]), np.float32)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[left[free]]
            mine = self.keys[slot] == keys[left]
            self.values[slot[mine]] = values[left[mine]]
            left, slot = left[~mine], (slot[~mine] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.view(np.uint64)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key, -1 where it is unknown."""
        slot = self._slot(keys)
        held = self.keys[slot]
        odd = np.flatnonzero((held != keys) & (held >= 0))
        slot[held < 0] = -1
        at = slot[odd]
        while len(odd):
            at = (at + 1) & ((1 << self.bits) - 1)
            held = self.keys[at]
            done = (held == keys[odd]) | (held < 0)
            slot[odd[done]] = np.where(held[done] < 0, -1, at[done])
            odd, at = odd[~done], at[~done]
        return slot


class ContextTrie:
    """PPM predictions from the counts of byte contexts.

    Each order has a table of the bytes seen after each context - log10 of
    their counts, and of their probability when prediction begins there - and
    a table of contexts.  A context has log10 of its divisor and of its escape
    estimate, and the same two for the next shorter context once the bytes
    that are known here are excluded there.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        """``levels[k]``: runs of a kept context of ``k`` bytes and the next byte, with their counts."""
        self.seen: list[Table] = []
        self.contexts: list[Table] = []
        for order, (windows, counts) in enumerate(levels):
            by = np.argsort(windows)
            windows, counts = windows[by], counts[by].astype(np.float64)
            contexts, start = np.unique(windows >> 8, return_index=True)
            total, distinct = np.add.reduceat(counts, start), np.diff(np.append(start, len(windows))).astype(np.float64)
            if order:
                parent = np.searchsorted(shorter, contexts & ((1 << (8 * (order - 1))) - 1))
                same = np.searchsorted(shorter_windows, windows & ((1 << (8 * order)) - 1))
                new = (shorter_distinct[parent] - distinct) / 2
                divisor = shorter_total[parent] - np.add.reduceat(shorter_counts[same], start)
                # A shorter context that knows no further byte is passed at no cost.
                new, divisor = np.where(new > 0, new, 1), np.where(new > 0, divisor, 1)
            else:  # below the empty context, all other bytes are equally likely
                new, divisor = np.ones(1), 256 - distinct
            weights = np.log10(counts - 0.5)
            self.seen.append(Table(windows, np.stack([weights, weights - np.repeat(np.log10(total), distinct.astype(int))], axis=1)))
            self.contexts.append(Table(contexts, np.log10([total, distinct / 2, divisor, new]).T))
            shorter_windows, shorter_counts, shorter, shorter_total, shorter_distinct = windows, counts, contexts, total, distinct

    def lacks(self, windows: np.ndarray, order: int) -> np.ndarray:
        """Whether the context of ``order`` bytes is missing here, though it may have been counted."""
        if len(self.contexts) <= order:
            return np.full(len(windows), len(self.contexts) > 0)
        return self.contexts[order].find(windows.view(np.int64) >> 8) < 0

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """log10 of the probability of every byte after its context."""
        windows, left = windows.view(np.int64), np.arange(len(windows))
        out = np.zeros(len(windows))
        begun, divisor, escape = np.zeros(len(windows), bool), np.zeros(len(windows)), np.zeros(len(windows))
        for order in range(len(self.seen) - 1, -1, -1):
            window = windows[left] & ((1 << (8 * (order + 1))) - 1)
            slot = self.seen[order].find(window)
            hit = slot >= 0
            found = self.seen[order].values[slot[hit]]
            out[left[hit]] += np.where(begun[hit], found[:, 0] - divisor[hit], found[:, 1])
            rest = ~hit
            left, begun, divisor, escape = left[rest], begun[rest], divisor[rest], escape[rest]
            at = self.contexts[order].find(window[rest] >> 8)
            context, known = self.contexts[order].values[at], at >= 0
            fresh = known & ~begun
            divisor[fresh], escape[fresh] = context[fresh, 0], context[fresh, 1]
            out[left] += escape - divisor
            begun = known
            divisor, escape = np.where(begun, context[:, 2], 0.0), np.where(begun, context[:, 3], 0.0)
        out[left] -= np.where(begun, divisor, np.log10(256.0))
        return out


def frequent_levels(windows: DataFrame, order: int, least_share: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of a :class:`ContextTrie`: all short contexts, and longer ones of ``least_share`` of the bytes or more."""
    total = windows.agg(F.sum("n")).first()[0] or 0
    levels = []
    for k in range(order + 1):
        counts = windows.groupBy(F.col("window").bitwiseAND((1 << (8 * (k + 1))) - 1).alias("window")).agg(F.sum("n").alias("n"))
        if k >= SHORT:
            kept = counts.groupBy(F.shiftright("window", 8).alias("context")).agg(
                F.sum("n").alias("total"), F.collect_list(F.struct("window", "n")).alias("next")
            )
            counts = kept.where(F.col("total") >= least_share * total).select(F.explode("next").alias("x")).select("x.*")
        rows = counts.toArrow()
        if not rows.num_rows:
            break
        levels.append((rows["window"].to_numpy(), rows["n"].to_numpy()))
    return levels


def learn_trie(texts: DataFrame, order: int = ORDER, least_share: float = 2.0**-19) -> ContextTrie:
    """Count all contexts of the binary column ``text`` and keep those of :func:`frequent_levels`."""
    return ContextTrie(frequent_levels(count_contexts(texts, order).checkpoint(), order, least_share))


PART_SCHEMA = "part int, row bigint, size int, windows binary, numbers binary"


def _dealt(windows: np.ndarray, numbers: np.ndarray, parts: int, row: int) -> list[pa.Array]:
    """Columns of ``PART_SCHEMA``: windows with a number each, by the part that their last ``SHORT`` bytes of context are in."""
    part = (mix((windows.view(np.uint64) >> np.uint64(8)) & np.uint64((1 << (8 * SHORT)) - 1)) % np.uint64(parts)).astype(np.int32)
    order = np.lexsort([windows, part])
    edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=parts))
    packed = [[pa.compress(x[order[a:b]].astype(np.int64).tobytes(), "zstd", asbytes=True) for a, b in zip(edges[:-1], edges[1:], strict=True)] for x in (windows, numbers)]
    first = part[order[edges[:-1]]]
    return [pa.array(first), pa.array(np.full(len(first), row)), pa.array(np.diff(edges).astype(np.int32)), *(pa.array(x, pa.binary()) for x in packed)]


def _part_scores(short: list[tuple[np.ndarray, np.ndarray]], order: int) -> Callable:
    """Scores of the dealt windows, added up by text; of each part, the counts (``row`` is -1) come first."""

    def trie(counted: list[tuple[np.ndarray, np.ndarray]]) -> ContextTrie:
        levels = list(short)
        if counted:
            windows, counts = (np.concatenate(x) for x in zip(*counted, strict=True))
            for k in range(SHORT, order + 1):
                keys, at = np.unique(windows & ((1 << (8 * (k + 1))) - 1), return_inverse=True)
                levels.append((keys, np.bincount(at, counts)))
        return ContextTrie(levels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, counted, model = None, [], None
        for batch in batches:
            rows, scores = [np.empty(0, np.int64)], [np.empty(0)]
            for own, row, size, *packed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if own != part:
                    part, counted, model = own, [], None
                windows, numbers = (np.frombuffer(pa.decompress(x, 8 * size, "zstd", asbytes=True), np.int64) for x in packed)
                if row < 0:
                    counted.append((windows, numbers))
                    continue
                if model is None:
                    model, counted = trie(counted), []
                texts, at = np.unique(numbers, return_inverse=True)
                rows.append(row + texts)
                scores.append(np.bincount(at, model.scores(windows)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rows)), pa.array(np.concatenate(scores))], names=["row", "more_score"])

    return score


#: What stands for the end of a text among word hashes.
TEXT_END = 1
#: Share of all words above which a word's count is sent to every task.
FREQUENT = 2.0**-20


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of each text and then its end, and the number of tokens before each text."""
    starts, ends, before = word_bounds(data, offsets)
    hashes = word_hashes(data, starts, ends, fold=True).view(np.int64) & ((1 << 63) - 1)
    return np.insert(hashes, before[1:], TEXT_END), before + np.arange(len(before))


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)``: the tokens of the binary column ``text`` by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _summed(_tokens(data, offsets)[0] for batch in batches for _, _, data, offsets in steps(batch.column("text")))

    return texts.select("text").mapInArrow(count, "window bigint, n bigint").groupBy(F.col("window").alias("word")).agg(F.sum("n").alias("n"))


def score_documents(documents: DataFrame, key: str, text: str, learn: str, order: int = ORDER, least_share: float = 2.0**-19) -> DataFrame:
    """PPM and word-frequency scores of every document, learned from the rows where the column ``learn`` is true.

    Returns ``key``, ``learn``, ``n_tokens`` and ``n_known`` (tokens, and those
    seen in learning), ``train_tokens``, ``base_score`` (log10 of the
    probability of the tokens, each by its smoothed share) and ``score``
    (log10 of the probability of the bytes under the model).

    The counts of frequent words, at most ``1 / FREQUENT`` of them, are sent to
    every task; the other words of a text are joined with their counts.  So are
    the bytes whose context makes up less than ``least_share`` of those learned from.

    * A null text is an empty one: one token, the end.
    * A null ``learn`` counts as false.  With nothing to learn from, every byte is equally likely.
    * Repeated rows each get a row; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{learn}`"), F.lit(False)).alias("learn"), F.col(f"`{text}`").cast("binary").alias("text")
    )
    windows = count_contexts(rows.where("learn"), order).checkpoint()
    parts = 1 + windows.count() // PART_WINDOWS
    levels = frequent_levels(windows, order, least_share)
    trie = ContextTrie(levels)
    counts = count_words(rows.where("learn")).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") > max(1, total * FREQUENT)).toArrow()
    known = Table(frequent["word"].to_numpy(), frequent["n"].to_numpy()[:, None])
    model = spark.sparkContext.broadcast((trie, known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = model.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, last, data, offsets in steps(batch.column("text")):
                tokens, before = _tokens(data, offsets)
                at = known.find(tokens)
                begin = before[:-1]
                logs = np.where(at >= 0, np.log10(known.values[at, 0].astype(np.float64) + 0.5), 0.0)
                rare = np.flatnonzero(at < 0)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, before).astype(np.int32)), pa.array(tokens[rare]))
                places = _windows(data, offsets, order)
                lacking = trie.lacks(places, order)
                likelihoods = np.zeros(len(places))
                likelihoods[~lacking] = trie.scores(places[~lacking])
                ends = offsets + np.arange(len(offsets))
                nothing = [pa.nulls(last - first, kind) for kind in (pa.int32(), pa.int32(), pa.binary(), pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + last - first)),
                        *[batch.column(name).slice(first, last - first) for name in ("key", "learn")],
                        pa.array(np.diff(before)),
                        pa.array(np.add.reduceat((at >= 0).astype(np.int64), begin)),
                        pa.array(np.add.reduceat(logs, begin)),
                        pa.array(np.add.reduceat(likelihoods, ends[:-1])),
                        lists,
                        *nothing,
                    ],
                    names=names,
                )
                if lacking.any():
                    part, base, *packed = _dealt(places[lacking], np.searchsorted(ends, np.flatnonzero(lacking), "right") - 1, parts, row)
                    empty = [pa.nulls(len(part), kind) for kind in (batch.column("key").type, pa.bool_(), *[pa.int64()] * 2, *[pa.float64()] * 2, lists.type)]
                    yield pa.RecordBatch.from_arrays([base, *empty, part, *packed], names=names)
                row += last - first

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(_dealt(*(column.to_numpy() for column in batch.columns), parts, -1), names=[x.split()[0] for x in PART_SCHEMA.split(", ")])

    schema = (
        f"row bigint, key {dict(rows.dtypes)['key']}, learn boolean, n_tokens bigint, frequent bigint, logs double, score double, rare array<bigint>, "
        "part int, size int, windows binary, numbers binary"
    )
    names = [x.split()[0] for x in schema.split(", ")]
    both = rows.mapInArrow(score, schema).checkpoint()
    model.destroy()
    dealt = both.where("part is not null").select("part", "row", "size", "windows", "numbers")
    copies = dealt.groupBy("part").agg(F.ceil(F.sum("size") / PART_TEXT).cast("int").alias("copies")).checkpoint()
    tasks = copies.agg(F.sum("copies")).first()[0] or 1
    places = {"text": F.pmod(F.hash("row"), F.col("copies")), "counts": F.explode(F.sequence(F.lit(0), F.col("copies") - 1))}
    counted, dealt = (
        rows.join(F.broadcast(copies), "part").select("*", places[kind].alias("copy")).select(F.xxhash64("part", "copy").alias("part"), *rows.columns[1:])
        for kind, rows in (("counts", windows.select("window", "n").mapInArrow(deal, PART_SCHEMA)), ("text", dealt))
    )
    more = (
        counted.union(dealt).repartition(tasks, "part").sortWithinPartitions("part", "row")
        .mapInArrow(_part_scores(levels[:SHORT], order), "row bigint, more_score double").groupBy("row").agg(F.sum("more_score").alias("more_score"))
    )
    scored = both.where("part is null").drop("part", "size", "windows", "numbers")
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
        .groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs"))
    )
    base = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(total + 0.5 * (distinct + 1)))
    return scored.drop("rare").join(rare, "row", "left").join(more, "row", "left").select(
        F.col("key").alias(key),
        F.col("learn").alias(learn),
        "n_tokens",
        (F.col("frequent") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
