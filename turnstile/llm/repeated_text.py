"""Removing long byte strings that an earlier place in the corpus already holds.

All strings of ``LENGTH`` bytes are compared through a sparse suffix array.
Each string has an anchor: its run of ``ANCHOR`` bytes with the smallest hash.
Equal strings have their anchors at the same place, so strings are compared
among those with equal anchors only, and an anchor that stands nowhere else in
the corpus rules out all its strings at once.

For the other anchors, the suffixes that begin there are sorted by a
distributed merge sort.  Tasks exchange sorted runs in which each suffix is
written without the prefix that it shares with the one before.  A loser tree
merges the runs; it keeps for each candidate how much it shares with the last
suffix written, so known prefixes are never compared again.  Sorted suffixes
give the strings' equality after the anchor, and the bytes before the anchor
decide the rest.

A task merges one part of the anchors at a time, and the number of parts follows
the number of suffixes.  An anchor with more than ``HOT_ROWS`` suffixes is in no
part: tasks look for its strings in a scan of their own and reduce equal ones to
the earliest place at once, an aggregation finds the earliest of these, and a
join marks the others, so its suffixes never meet in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.byte_text import _byte_values, _powers, mix, steps

#: Bytes of a string that counts as repeated.
LENGTH = 100
#: Bytes of an anchor.
ANCHOR = 24
#: Most bytes of a string that stand before its anchor.
BEFORE = LENGTH - ANCHOR
#: Suffixes in a part on average.
PART_ROWS = 1 << 16
#: Most suffixes of an anchor that are merged in a part.
HOT_ROWS = 1 << 15


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings: hash, place, first and last start of the strings they belong to, and their text."""
    if len(data) < LENGTH:
        none = np.empty(0, np.int64)
        return none, none, none, none, none
    up, down = _powers(max(20, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(False)[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(data) - ANCHOR + 1])
    # Half of the hash above the place: the smallest value is the first smallest hash and says where it is.
    half = np.uint64(32)  # a text has less than 2**31 bytes
    least = (hashes >> half << half) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, BEFORE + 1
    while width < wanted:  # the smallest among twice as many, and at last among all of a string
        shift = min(width, wanted - width)
        least = np.minimum(least[:-shift], least[shift:])
        width += shift
    whole = np.ones(len(least), bool)
    crossing = (offsets[1:, None] - np.arange(1, LENGTH)).ravel()  # strings that begin here leave their text
    whole[crossing[(crossing >= 0) & (crossing < len(whole))]] = False
    start = np.flatnonzero(whole)
    place = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place))[: len(first)] - 1
    place = place[first]
    return hashes[place].view(np.int64), place, start[first], start[last], np.searchsorted(offsets, place, "right") - 1


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch.column("doc").to_numpy()
        for first, _, data, offsets in steps(batch.column("text")):
            hashes, *_, text = find_anchors(data, offsets)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(docs[first + text])], names=["anchor", "doc"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor, those whose anchor another row has too; a row waits for the batch after it."""
    anchors, docs, known = np.empty(0, np.int64), np.empty(0, np.int64), None
    for batch in batches:
        anchors, docs = np.append(anchors, batch.column("anchor").to_numpy()), np.append(docs, batch.column("doc").to_numpy())
        if len(anchors) > 1:
            same = anchors[1:] == anchors[:-1]
            keep = np.append(anchors[0] == known, same[:-1]) | same
            yield pa.RecordBatch.from_arrays([pa.array(anchors[:-1][keep]), pa.array(docs[:-1][keep])], names=["anchor", "doc"])
            known = anchors[-2]
            anchors, docs = anchors[-1:], docs[-1:]
    if len(anchors) and anchors[0] == known:
        yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(docs)], names=["anchor", "doc"])


def _shared(rows: np.ndarray) -> np.ndarray:
    """How many leading bytes each row shares with the row before it; 0 for the first."""
    out = np.zeros(len(rows), np.int64)
    odd = rows[1:] != rows[:-1]
    out[1:] = np.where(odd.any(axis=1), odd.argmax(axis=1), rows.shape[1])
    return out


RUN_SCHEMA = "part int, shared binary, tails binary, before binary, doc binary, tie binary, place binary, first binary, last binary"


#: Anchors whose strings are compared at once.
HOT_STEP = 4000


def _hot_strings(hot: np.ndarray):
    """Strings of hot anchors: of equal ones the earliest place in a step with the string's address, and the spans of the later ones."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, ties = batch.column("doc").to_numpy(), batch.column("tie").to_numpy()
            for begin, _, data, offsets in steps(batch.column("text"), 2 << 20):
                hashes, _, first, last, text = find_anchors(data, offsets)
                wanted = np.flatnonzero(np.isin(hashes, hot))
                for a in range(0, len(wanted), HOT_STEP):
                    at = wanted[a : a + HOT_STEP]
                    count = last[at] - first[at] + 1
                    of = np.repeat(text[at], count)
                    start = np.repeat(first[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
                    place = np.stack([docs[begin + of], ties[begin + of], start - offsets[of]])
                    order = np.lexsort(place[::-1])
                    place, raw = place[:, order], data[start[order][:, None] + np.arange(LENGTH)].tobytes()
                    strings, seen = [raw[i : i + LENGTH] for i in range(0, len(raw), LENGTH)], {}
                    earliest = np.fromiter((seen.setdefault(s, i) for i, s in enumerate(strings)), np.int64, len(strings))
                    later = place[:, (place != place[:, earliest]).any(axis=0)]
                    own = np.fromiter(seen.values(), np.int64, len(seen))
                    starts, ends = _joined(*later, later[2])
                    rows = np.concatenate([place[:, own], later[:, starts]], axis=1)
                    end = np.concatenate([place[2, own], later[2, ends]]) + LENGTH
                    addresses = [md5(s).digest() for s in seen] + [None] * len(starts)
                    yield pa.RecordBatch.from_arrays([pa.array(addresses, pa.binary()), *map(pa.array, (*rows, end))], names=["id", "doc", "span_tie", "start", "end"])

    return find


def _joined(doc: np.ndarray, tie: np.ndarray, start: np.ndarray, final: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last rows of runs of strings that begin one byte after another; a row holds the strings from ``start`` to ``final``."""
    new = np.ones(len(doc), bool)
    new[1:] = (np.diff(doc) != 0) | (np.diff(tie) != 0) | (start[1:] - final[:-1] > 1)
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(doc))[: len(first)] - 1


def _later_hot_strings(rows: DataFrame, hot: np.ndarray) -> DataFrame:
    """Spans of the strings of hot anchors that stand earlier in the corpus too."""
    placed = rows.select("doc", "tie", "text").mapInArrow(_hot_strings(hot), "id binary, doc bigint, span_tie bigint, start bigint, end bigint").checkpoint()
    place = F.struct("doc", "span_tie", "start")
    strings = placed.where("id is not null")
    # Apart from the aggregation, Spark can split the join where one string has very many places.
    earliest = strings.groupBy("id").agg(F.min(place).alias("earliest")).checkpoint()
    later = strings.join(earliest, "id").where(place != F.col("earliest"))
    return later.drop("id", "earliest").union(placed.where("id is null").drop("id"))


def _sorted_runs(parts: int, hot: np.ndarray):
    """Suffixes at repeated anchors that are not hot as sorted, front-coded runs, one for each part and step."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, ties = batch.column("doc").to_numpy(), batch.column("tie").to_numpy()
            for begin, end, data, offsets in steps(batch.column("text"), 2 << 20):
                hashes, place, first, last, text = find_anchors(data, offsets)
                lists = batch.column("anchors").slice(begin, end - begin)
                of = mix(np.repeat(np.arange(end - begin, dtype=np.uint64), lists.value_lengths().to_numpy()))
                keep = np.isin(hashes.view(np.uint64) ^ mix(text.astype(np.uint64)), lists.flatten().to_numpy().view(np.uint64) ^ of)
                keep &= ~np.isin(hashes, hot)
                if not keep.any():
                    continue
                hashes, place, first, last, text = (x[keep] for x in (hashes, place, first, last, text))
                after, before = place[:, None] + np.arange(LENGTH), place[:, None] - 1 - np.arange(BEFORE)
                # Bytes that belong to none of the anchor's strings are left out.
                suffix = np.where(after < (last + LENGTH)[:, None], data[np.minimum(after, len(data) - 1)], 0).astype(np.uint8)
                prefix = np.where(before >= first[:, None], data[np.maximum(before, 0)], 0).astype(np.uint8)
                part = (hashes.view(np.uint64) % np.uint64(parts)).astype(np.int64)
                raw = suffix.tobytes()
                strings = [raw[i : i + LENGTH] for i in range(0, len(raw), LENGTH)]
                order = np.array(sorted(range(len(strings)), key=strings.__getitem__))
                order = order[np.argsort(part[order], kind="stable")]
                edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=parts))
                local = place - offsets[text]
                rows = []
                for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                    at = order[a:b]
                    shared = _shared(suffix[at])
                    tails = suffix[at][np.arange(LENGTH) >= shared[:, None]]
                    columns = (shared.astype(np.uint8), tails, prefix[at], docs[begin + text[at]], ties[begin + text[at]], local[at])
                    sides = ((place - first)[at].astype(np.uint8), (place - last)[at].astype(np.uint8))
                    rows.append((int(part[at[0]]), *(x.tobytes() for x in (*columns, *sides))))
                names = [x.split()[0] for x in RUN_SCHEMA.split(", ")]
                types = [pa.int32(), *[pa.binary()] * 8]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    return sort


def _decoded(shared: bytes, tails: bytes) -> Iterator[tuple[int, bytes]]:
    """The suffixes of a front-coded run, each with the number of bytes it shares with the one before."""
    suffix, at = b"", 0
    for n in shared:
        suffix = suffix[:n] + tails[at : at + LENGTH - n]
        at += LENGTH - n
        yield n, suffix


def merge_runs(runs: list[tuple[bytes, bytes]]) -> Iterator[tuple[int, int]]:
    """Merge front-coded runs ``(shared, tails)``: for every suffix in order, its run and what it shares with the one before.

    Each inner node of the tree holds the loser of its last match.  All
    candidates know how many bytes they share with the last suffix written: of
    two, the one that shares more is smaller, and only where both share the
    same number are the bytes after it compared.
    """
    size = 1 << max(1, (len(runs) - 1).bit_length())
    readers = [_decoded(*run) for run in runs]
    ended = (-1, b"")
    heads = [next(r, ended) for r in readers] + [ended] * (size - len(runs))
    shares, strings = [n for n, _ in heads], [s for _, s in heads]
    losers = [-1] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """The winner and the loser, who then shares bytes with the winner."""
        n = shares[a]
        if n != shares[b]:
            return (a, b) if n > shares[b] else (b, a)
        if n < 0:
            return a, b
        x, y = strings[a][n:], strings[b][n:]
        if x == y:
            shares[b] = LENGTH
            return a, b
        both = LENGTH - ((int.from_bytes(x) ^ int.from_bytes(y)).bit_length() + 7) // 8
        if x < y:
            shares[b] = both
            return a, b
        shares[a] = both
        return b, a

    for run in range(size):  # a run goes up until it meets a node where nobody waits
        node, winner = (run + size) // 2, run
        while node and losers[node] >= 0:
            winner, losers[node] = play(losers[node], winner)
            node //= 2
        if node:
            losers[node] = winner
    while shares[winner] >= 0:
        yield winner, shares[winner]
        shares[winner], strings[winner] = next(readers[winner], ended)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(losers[node], winner)
            node //= 2


def _later_strings(table: pa.Table) -> pa.Table:
    """Spans of strings that stand earlier in the corpus too, from all sorted runs of one part."""
    columns = {name: table.column(name).to_pylist() for name in table.column_names}
    merged = np.array(list(merge_runs(list(zip(columns["shared"], columns["tails"], strict=True)))), np.int64).reshape(-1, 2)
    run, shared = merged[:, 0], merged[:, 1]
    rank = np.argsort(run, kind="stable")  # of each suffix among all, in the order of the runs

    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(columns[name]), kind)

    doc, tie, place = (column(name, np.int64) for name in ("doc", "tie", "place"))
    first, last = column("first", np.uint8), column("last", np.uint8)
    before = column("before", np.uint8).reshape(-1, BEFORE)
    age = np.lexsort([place, tie, doc])
    raw = before.tobytes()
    prefixes = [raw[i : i + BEFORE] for i in range(0, len(raw), BEFORE)]
    by_prefix = np.array(sorted(range(len(prefixes)), key=prefixes.__getitem__))
    prefix_shared, prefix_rank = _shared(before[by_prefix]), np.empty(len(by_prefix), np.int64)
    prefix_rank[by_prefix] = np.arange(len(by_prefix))
    # Of places with the same bytes all around, the later ones repeat the earliest with every string.
    around = np.stack([np.cumsum(shared < LENGTH)[rank], np.cumsum(prefix_shared < BEFORE)[prefix_rank], first, last])[:, age]
    order = np.lexsort(around)
    new = np.ones(len(age), bool)
    new[1:] = (np.diff(around[:, order]) != 0).any(axis=0)
    earliest = np.empty(len(age), np.int64)
    earliest[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(age)), 0))]
    own = earliest == np.arange(len(age))
    earliest = age[earliest]
    copies = age[(doc[age] != doc[earliest]) | (tie[age] != tie[earliest]) | (place[age] != place[earliest])]
    age = age[own]
    found_row, found_start = [], []
    for back in range(BEFORE + 1):  # strings that begin so many bytes before their anchor
        rows = age[(last[age] <= back) & (back <= first[age])]
        if len(rows) < 2:
            continue
        after = np.cumsum(shared < LENGTH - back)[rank[rows]]
        ahead = np.cumsum(prefix_shared < back)[prefix_rank[rows]]
        _, oldest, group = np.unique(after * (len(run) + 1) + ahead, return_index=True, return_inverse=True)
        oldest = rows[oldest[group]]
        later = (doc[rows] != doc[oldest]) | (tie[rows] != tie[oldest]) | (place[rows] != place[oldest])
        found_row.append(rows[later])
        found_start.append(place[rows[later]] - back)
    rows = np.concatenate([copies, *found_row])
    starts = np.concatenate([place[copies] - first[copies], *found_start])
    final = np.concatenate([place[copies] - last[copies], *found_start])
    order = np.lexsort([starts, tie[rows], doc[rows]])
    rows, starts, final = rows[order], starts[order], final[order]
    begin, end = _joined(doc[rows], tie[rows], starts, final)
    values = doc[rows[begin]], tie[rows[begin]], starts[begin], final[end] + LENGTH
    return pa.table({name: pa.array(x) for name, x in zip(("doc", "span_tie", "start", "end"), values, strict=True)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, tie, spans in zip(batch.column("text"), batch.column("tie"), batch.column("spans"), strict=True):
            data, tie, merged = text.as_py() or b"", tie.as_py(), []
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or () if s["span_tie"] == tie):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            edges = [0, *(x for span in merged for x in span), len(data)]
            out.append((b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), [{"start": a, "end": b} for a, b in merged]))
        kept, spans = (pa.array([x[i] for x in out], t) for i, t in enumerate((pa.binary(), pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))))
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("text"), kept, spans], names=["key", "text", "kept", "removed"])


def remove_repeated_text(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Every text without the bytes of strings of ``LENGTH`` bytes that begin earlier in the corpus as well.

    Returns ``key``, the text's UTF-8 bytes as ``text`` and ``kept``, and the
    cut spans as ``removed``.  Earlier means in a document of smaller key, or
    before in the same document; strings are judged on the texts as given and
    never span two documents.  ``key`` is an integer column.

    * A null text is an empty one.  Texts shorter than ``LENGTH`` stay whole.
    * A null key is larger than all others.  Documents of equal key are ordered by a hash of
      their text; rows equal in both count as one document and get the same result.
    * An empty table gives an empty result.
    """
    spark = documents.sparkSession
    content = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    rows = documents.select(
        F.col(f"`{key}`").cast("long").alias("key"),
        F.coalesce(F.col(f"`{key}`").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
        F.xxhash64(content).alias("tie"),
        content.alias("text"),
    )
    anchors = rows.select("doc", "text").mapInArrow(_anchor_rows, "anchor bigint, doc bigint")
    repeated = anchors.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_repeated, "anchor bigint, doc bigint").checkpoint()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1 + repeated.count() // PART_ROWS)
    hot = repeated.groupBy("anchor").count().where(F.col("count") > HOT_ROWS).select("anchor").toArrow()["anchor"].to_numpy()
    wanted = repeated.groupBy("doc").agg(F.collect_set("anchor").alias("anchors")).checkpoint()
    # Both joins read the same columns, so Spark shuffles the texts once.
    texts = rows.join(wanted, "doc").select("key", "doc", "tie", "text", "anchors")
    runs = texts.mapInArrow(_sorted_runs(parts, hot), RUN_SCHEMA)
    spans = runs.groupBy("part").applyInArrow(_later_strings, "doc bigint, span_tie bigint, start bigint, end bigint")
    if len(hot):
        spans = spans.union(_later_hot_strings(rows, hot))
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("span_tie", "start", "end")).alias("spans"))
    cut = rows.join(spans, "doc", "left").select("key", "text", "tie", "spans").mapInArrow(
        _cut, "key bigint, text binary, kept binary, removed array<struct<start:bigint,end:bigint>>"
    )
    return cut.withColumnRenamed("key", key)
