"""How far the sources of a language differ in the words they use.

Every document becomes an exact sparse vector of term counts.  Tasks add up the
vectors of each source before anything is shuffled, and a language keeps the
terms that enough of its documents hold, however many terms that makes.

Two sources are compared over all kept terms, but work is done only for terms
that one of them has.  A term that both lack adds the same to every sum, a term
that one has adds what its source's histogram of shares says, and only terms
that both have are looked at one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.session import checked_broadcast

#: A term is a run of letters and characters beyond ASCII; the case of A-Z is ignored.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))
#: Terms of all sources that a task adds up before it passes them on.
MOST_TERMS = 400_000
_ONE_DOCUMENT = 1 << 44


def term_vector(text: bytes) -> Counter:
    """How often each term stands in a text."""
    return Counter(text.translate(_TERM_BYTES).split())


def _source_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the documents' vectors per source, with the number of documents; a null term stands for the source itself."""
    sums: dict[tuple[str, str], dict] = defaultdict(dict)

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in sums.items():
            packed = np.fromiter((0, *terms.values()), np.int64, len(terms) + 1)
            columns = [
                pa.repeat(pa.scalar(lang, pa.string()), len(packed)),
                pa.repeat(pa.scalar(source, pa.string()), len(packed)),
                pa.array([None, *terms], pa.binary()).view(pa.string()),
                pa.array(packed % _ONE_DOCUMENT),
                pa.array(packed // _ONE_DOCUMENT),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "count", "documents"])
        sums.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text")), strict=True):
            own = sums[lang, source]
            held -= len(own)
            for term, count in term_vector(text).items():
                own[term] = own.get(term, 0) + count + _ONE_DOCUMENT
            held += len(own)
            if held > MOST_TERMS:
                yield from rows()
                held = 0
    yield from rows()


def source_terms(documents: DataFrame, lang: str, source: str, text: str) -> DataFrame:
    """``(lang, source, term, count, documents)`` for all terms of every source; a row of null term for each source."""
    columns = [F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")) for name in (lang, source, text)]
    slim = documents.select(columns[0].alias("lang"), columns[1].alias("source"), columns[2].cast("binary").alias("text"))
    return (
        slim.mapInArrow(_source_sums, "lang string, source string, term string, count bigint, documents bigint")
        .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    )


def _share(count: str, words: str, terms: str) -> Column:
    """A term's smoothed share in billionths, plus one; exact for any count."""
    return F.when(
        F.col(terms) > 0,
        1 + F.expr(f"1000000000 * (cast({count} as decimal(20,0)) + 1) div (cast({words} as decimal(20,0)) + {terms})"),
    )


def _excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference of two shares over the second, rounded down."""
    return (p - q) * (p - q) // q


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sources that share terms: what these terms add beyond what each source's own histogram says."""

    def summed(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by(["a", "b"]).aggregate([("value", "sum")]).rename_columns(["a", "b", "value"])

    for batch in batches:
        lists, found = batch.column("sources"), []
        rows = lists.flatten()
        source, p, none = (rows.field(name).to_numpy() for name in ("id", "p", "none"))
        term = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        for step in range(1, len(term)):
            at = np.flatnonzero(term[:-step] == term[step:])
            if not len(at):
                break
            for a, b in ((at, at + step), (at + step, at)):
                value = excess(p[a], p[b]) - excess(p[a], none[b]) - excess(none[a], p[b]) + excess(none[a], none[b])
                found.append(summed([pa.table({"a": source[a], "b": source[b], "value": value})]))
        if found:
            yield from summed(found).combine_chunks().to_batches()


def audit_sources(documents: DataFrame, lang: str, source: str, text: str, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare every source of a language with the others, and list the terms it overuses.

    A language keeps the terms that ``least_documents`` of its documents hold.
    With ``count`` occurrences among ``N`` of all kept terms ``V``, a term's
    share is ``1 + (10**9 * (count + 1)) // (N + V)``; the excess of share ``p``
    over share ``q`` is ``(p - q)**2 // q``.  Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank`` (by falling value, then by item):

    * part ``pair``: for every other source of the language, the excess summed over all kept terms;
    * part ``term``: the ``top_terms`` terms whose share is above the language's, by their excess.

    Null languages, sources and texts count as empty ones.  A source without
    terms is compared like any other; in a language that keeps no term all
    values are 0.  Equal rows count each.  An empty table gives an empty result.
    """
    sums = source_terms(documents, lang, source, text).checkpoint()
    kept = (
        sums.where("term is not null").groupBy("lang", "term")
        .agg(F.sum("count").alias("total"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "count")).alias("sources"))
        .where(F.col("documents") >= least_documents).select("lang", "term", "total", "sources").checkpoint()
    )
    counts = kept.select("lang", "term", "total", F.inline("sources"))
    languages = kept.groupBy("lang").agg(F.sum("total").alias("lang_words"), F.count("*").alias("terms"))
    words = counts.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    groups = (
        sums.where("term is null").select("lang", "source").join(words, ["lang", "source"], "left").join(languages, "lang", "left")
        .na.fill(0, ["words", "lang_words", "terms"])
        .select("*", F.monotonically_increasing_id().alias("id"), _share("0", "words", "terms").alias("none")).checkpoint()
    )
    rated = counts.join(checked_broadcast(groups), ["lang", "source"]).select(
        "lang", "source", "term", "id", "none", _share("count", "words", "terms").alias("p"), _share("total", "lang_words", "terms").alias("q")
    ).checkpoint()

    overused = rated.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _excess(F.col("p"), F.col("q")).alias("value"))
    a, b = (checked_broadcast(groups.select("lang", *[F.col(c).alias(f"{c}_{side}") for c in ("source", "id", "none", "terms")])) for side in "ab")
    none_a, none_b, p = F.col("none_a"), F.col("none_b"), F.col("p")
    pairs = a.join(b, "lang").where("id_a != id_b").select("id_a", "id_b", F.coalesce(F.col("terms_a") * _excess(none_a, none_b), F.lit(0)).alias("value"))
    shares = rated.groupBy("lang", F.col("id").alias("id_a"), F.col("none").alias("none_a"), "p").agg(F.count("*").alias("n"))
    single = shares.join(b, "lang").where("id_a != id_b").select(
        F.inline(F.array(
            F.struct("id_a", "id_b", (F.col("n") * (_excess(p, none_b) - _excess(none_a, none_b))).alias("value")),
            F.struct(F.col("id_b").alias("id_a"), F.col("id_a").alias("id_b"), (F.col("n") * (_excess(none_b, p) - _excess(none_b, none_a))).alias("value")),
        ))
    )
    shared = (
        rated.groupBy("lang", "term").agg(F.collect_list(F.struct("id", "p", "none")).alias("sources")).where(F.size("sources") > 1)
        .select("sources").mapInArrow(_shared_terms, "a bigint, b bigint, value bigint")
    )
    compared = (
        pairs.union(single).union(shared).groupBy("id_a", "id_b").agg(F.sum("value").alias("value"))
        .join(a.drop("terms_a"), "id_a").join(b.select("id_b", "source_b"), "id_b")
        .select("lang", F.col("source_a").alias("source"), F.lit("pair").alias("part"), F.col("source_b").alias("item"), "value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return compared.withColumn("rank", rank).union(overused.withColumn("rank", rank).where(F.col("rank") <= top_terms))
