"""The language of web pages from several kinds of evidence, fused by Bayes' rule.

A byte-trigram model learned from labelled texts gives the likelihood of a
page's visible text in every language.  The declared markup language and the
address suffix add how often they go with each language, and pages of one host
share a prior: host counts are smoothed by those of the host's domain, and
these by the whole corpus.  All counts are grouped sums of the text model's
probabilities; a page's own share is taken out before it is judged.

Every task holds the frequent trigrams, at most ``1 / FREQUENT`` of them; the
others of a page are joined with the table of all trigrams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.byte_text import steps
from turnstile.llm.compression_model import Table, _windows

#: Trigrams overlap, so each counts as a third of an observation.
TRIGRAM_WEIGHT = 1 / 3
#: Pages' worth of weight that a wider group gives to the prior of a narrower one.
SMOOTHING = 4.0
#: Share of all trigrams from which on a trigram is sent to every task.
FREQUENT = 2.0**-16
HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"


def learn_trigrams(texts: DataFrame, text: str, language: str) -> tuple[list[str], DataFrame, list[float]]:
    """Languages, the trigrams seen in labelled texts, and the log-probability of an unseen one in every language.

    A trigram has its ``share`` of all and its log-probability in each language, ``v0`` and so on.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, codes = np.unique(np.array(batch.column("language").to_pylist(), dtype=object), return_inverse=True)
            for first, last, data, offsets in steps(batch.column("text")):
                code = np.repeat(codes[first:last], np.diff(offsets) + 1).astype(np.uint64)
                keys, n = np.unique(_windows(data, offsets, 2) | code << np.uint64(24), return_counts=True)
                columns = [pa.array(names[(keys >> np.uint64(24)).astype(int)], pa.string()), pa.array((keys & np.uint64(0xFFFFFF)).view(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["language", "trigram", "n"])

    known = texts.select(F.col(f"`{language}`").alias("language"), F.col(f"`{text}`").cast("binary").alias("text")).where("language is not null")
    counts = known.mapInArrow(count, "language string, trigram bigint, n bigint").groupBy("language", "trigram").agg(F.sum("n").alias("n")).checkpoint()
    sizes = {r["language"]: r["n"] for r in counts.groupBy("language").agg(F.sum("n").alias("n")).collect()}
    languages, distinct = sorted(sizes), counts.select("trigram").distinct().count()
    totals = [sizes[name] + 0.5 * (distinct + 1) for name in languages]
    own = [F.coalesce(F.sum(F.when(F.col("language") == name, F.col("n"))), F.lit(0)) for name in languages]
    logs = [F.log((n + 0.5) / total).alias(f"v{i}") for i, (n, total) in enumerate(zip(own, totals, strict=True))]
    table = counts.groupBy("trigram").agg((F.sum("n") / max(1, sum(sizes.values()))).alias("share"), *logs).checkpoint()
    return languages, table, [math.log(0.5 / total) for total in totals]


def _fused(logs: list[Column]) -> list[Column]:
    """Probabilities from unnormalised logarithms."""
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    total = sum((F.exp(x - top) for x in logs), F.lit(0.0))
    return [F.exp(x - top) / total for x in logs]


def identify_languages(pages: DataFrame, key: str, url: str, html: str, texts: DataFrame, text: str, language: str) -> DataFrame:
    """``key``, ``language``, its ``probability``, and the evidence: ``text_language``, ``declared`` and ``host`` of every page.

    * A page without text is judged by its declaration and address alone; a null url or html is empty.
    * Repeated rows each get a row; an empty table gives an empty result.
    * Without labelled texts there are no languages to tell apart, and ``language`` is null.
    """
    spark = pages.sparkSession
    languages, table, unseen = learn_trigrams(texts, text, language)
    address, markup = F.coalesce(F.col(f"`{url}`"), F.lit("")), F.coalesce(F.col(f"`{html}`"), F.lit(""))
    rows = pages.select(
        F.col(f"`{key}`").alias("key"),
        F.lower(F.regexp_extract(address, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)).alias("host"),
        F.lower(F.regexp_extract(markup, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})""", 1)).alias("declared"),
        F.regexp_replace(markup, HIDDEN, " ").cast("binary").alias("text"),
    )
    if not languages:
        none = F.lit(None).cast("string")
        return rows.select(F.col("key").alias(key), none.alias("language"), F.lit(None).cast("double").alias("probability"), none.alias("text_language"), "declared", "host")
    names, values = [f"t{i}" for i in range(len(languages))], [f"v{i}" for i in range(len(languages))]
    frequent = table.where(F.col("share") >= FREQUENT).toArrow()
    model = spark.sparkContext.broadcast(Table(frequent["trigram"].to_numpy(), np.column_stack([frequent[v].to_numpy() for v in values])))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = model.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, last, data, offsets in steps(batch.column("text")):
                trigrams, begin = _windows(data, offsets, 2).view(np.int64), offsets + np.arange(len(offsets))
                at = known.find(trigrams)
                empty = np.diff(offsets) == 0  # says nothing
                sums = np.add.reduceat(np.where((at >= 0)[:, None], known.values[at], np.zeros(1)), begin[:-1])
                sums[empty] = 0
                rare = np.flatnonzero((at < 0) & ~np.repeat(empty, np.diff(begin)))
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, begin).astype(np.int32)), pa.array(trigrams[rare]))
                others = [batch.column(name).slice(first, last - first) for name in ("key", "host", "declared")]
                numbers = pa.array(np.arange(row, row + last - first))
                yield pa.RecordBatch.from_arrays([numbers, *others, *(pa.array(x) for x in sums.T.copy()), lists], names=["row", "key", "host", "declared", *names, "rare"])
                row += last - first

    schema = f"row bigint, key {dict(rows.dtypes)['key']}, host string, declared string, " + ", ".join(f"{x} double" for x in names) + ", rare array<bigint>"
    begun = rows.mapInArrow(weigh, schema).checkpoint()
    rare = begun.select("row", F.explode("rare").alias("trigram")).join(table, "trigram", "left")
    rare = rare.groupBy("row").agg(*[F.sum(F.coalesce(v, F.lit(x))).alias(v) for v, x in zip(values, unseen, strict=True)])
    weighed = begun.join(rare, "row", "left").select(
        "key", "host", "declared", *[((F.col(t) + F.coalesce(v, F.lit(0.0))) * TRIGRAM_WEIGHT).alias(t) for t, v in zip(names, values, strict=True)]
    )
    parts = [f"p{i}" for i in range(len(languages))]
    weighed = weighed.select(
        "*",
        F.regexp_extract("host", r"([^.]+)$", 1).alias("suffix"),
        F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1).alias("domain"),
        *[p.alias(name) for p, name in zip(_fused([F.col(x) for x in names]), parts, strict=True)],
    ).checkpoint()

    def sums(prefix: str) -> list[Column]:
        return [F.sum(p).alias(f"{prefix}{i}") for i, p in enumerate(parts)]

    joined = weighed.join(F.broadcast(weighed.agg(*sums("all"))))
    for group in ("declared", "suffix", "domain", "host"):
        joined = joined.join(weighed.groupBy(group).agg(*sums(group)), group)
    logs = []
    for i, own in enumerate(parts):
        def rest(group: str, i: int = i, own: str = own) -> Column:
            return F.greatest(F.col(f"{group}{i}") - F.col(own), F.lit(0.0))

        def total(group: str) -> Column:
            return sum((F.col(f"{group}{j}") for j in range(len(parts))), F.lit(0.0)) - 1

        everywhere = (rest("all") + 1) / (total("all") + len(parts))
        domain = (rest("domain") + SMOOTHING * everywhere) / (total("domain") + SMOOTHING)
        host = (rest("host") + SMOOTHING * domain) / (total("host") + SMOOTHING)
        # How much likelier the language makes this declaration and suffix than they are in general.
        signs = [F.log((rest(g) + SMOOTHING * everywhere) / (total(g) + SMOOTHING) / everywhere) for g in ("declared", "suffix")]
        logs.append(F.col(names[i]) + F.log(host) + signs[0] + signs[1])

    def likeliest(values: list[Column]) -> Column:
        return F.array_max(F.array(*[F.struct(v.alias("p"), F.lit(name).alias("language")) for v, name in zip(values, languages, strict=True)]))

    # As columns of their own, the long sums are planned and computed once and not at every mention.
    joined = joined.withColumns({f"log{i}": x for i, x in enumerate(logs)})
    best, by_text = likeliest(_fused([F.col(f"log{i}") for i in range(len(logs))])), likeliest([F.col(p) for p in parts])
    return joined.select(F.col("key").alias(key), best["language"].alias("language"), best["p"].alias("probability"), by_text["language"].alias("text_language"), "declared", "host")
