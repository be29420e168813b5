"""Quality rules learned from labelled documents as an ordered decision list.

Text statistics are SQL expressions.  Labelled rows are counted by binned
statistics, and rules are grown on those counts by sequential covering: a rule
gains threshold conditions until it covers bad documents only, loses the last
ones again where they don't hold on rows kept apart, and the rows it covers
leave before the next rule is grown.  The list becomes one Spark conditional
expression.

The counts hold at most ``8 ** len(statistics())`` rows, however many documents
are labelled; nothing else reaches the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.words import let, words

#: Shares of labelled rows below the thresholds that a condition may use.
CUTS = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98)
SYMBOLS = "[#*$%&|<>]"
SPACE = r"[^\x20\x09-\x0D]"


def _repeated_words(all_words: Column) -> Column:
    """Words in windows of three words that occur twice or more in the text."""

    def count(w: Column) -> Column:
        n = F.size(w).cast("long")
        triple = lambda i: F.shiftrightunsigned(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), 1)

        def repeats(h: Column) -> Column:
            # Each value keeps the leading part of a hash and ends in the window's position, so equal windows are neighbours.
            packed = F.sort_array(F.transform(h, lambda x, i: x - x % n + i))
            same = lambda x, y: F.coalesce((x - x % n == y - y % n) & (F.get(h, (x % n).cast("int")) == F.get(h, (y % n).cast("int"))), F.lit(False))
            return let(packed, lambda s: F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1))))

        starts = F.sort_array(F.transform(let(F.transform(F.sequence(F.lit(0), F.size(w) - 3), triple), repeats), lambda x: x % n))
        width = lambda p: F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
        covered = F.aggregate(let(starts, width), F.lit(0).cast("long"), lambda total, x: total + x)
        return F.when(F.size(w) >= 3, covered).otherwise(F.lit(0).cast("long"))

    return let(all_words, count)


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(SPACE))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def text_statistics(df: DataFrame, text: str) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``n_capitals``.

    A null text counts as an empty one, with zeros throughout.  Input columns
    of these names are replaced.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    all_words = words(whole)
    return df.withColumns(
        {
            "n_words": F.size(all_words).cast("long"),
            "word_chars": F.char_length(F.array_join(all_words, "")).cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": _repeated_lines(whole),
            "n_repeat_words": _repeated_words(all_words),
            "n_capitals": F.regexp_count(whole, F.lit("[A-Z]")).cast("long"),
        }
    )


def _per_word(name: str) -> Column:
    return F.col(name) / F.greatest(F.col("n_words"), F.lit(1))


def statistics() -> dict[str, Column]:
    """What a condition may compare: all but the first are shares, so that long texts aren't judged by their length."""
    return {
        "words": F.col("n_words").cast("double"),
        "characters per word": _per_word("word_chars"),
        "symbols per word": _per_word("n_symbols"),
        "repeated lines per word": _per_word("n_dup_lines"),
        "share of repeated words": _per_word("n_repeat_words"),
        "capitals per word": _per_word("n_capitals"),
    }


@dataclass(frozen=True)
class Condition:
    """``statistic > threshold`` (``above``) or ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def expression(self) -> Column:
        value = statistics()[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]
#: Bins of a row's statistics; good and bad rows to grow on; good and bad rows kept apart.
Count = tuple[tuple[int, ...], tuple[int, int], tuple[int, int]]


def count_labels(labelled: DataFrame, label: str, key: str) -> tuple[list[list[float]], list[Count]]:
    """Thresholds of each statistic, and the labelled rows counted by bin.

    ``label`` is 1 for good rows and 0 for bad ones; others are left out.  A
    hash of ``key`` keeps a third of the rows apart for pruning.
    """
    values = {f"s{i}": value for i, value in enumerate(statistics().values())}
    known = labelled.where(F.col(label).isin(0, 1)).select(
        F.col(label).alias("label"), (F.pmod(F.xxhash64(key), F.lit(3)) == 0).alias("apart"), *[v.alias(k) for k, v in values.items()]
    )
    cuts = known.agg(*[F.percentile_approx(k, list(CUTS), 10_000).alias(k) for k in values]).first()
    thresholds = [sorted(set(cuts[k] or ())) for k in values]
    bins = [sum((F.col(k) > t).cast("int") for t in ts) + F.lit(0) for k, ts in zip(values, thresholds, strict=True)]
    sums = [
        F.count_if((F.col("apart") == apart) & (F.col("label") == good)).alias(f"{'apart' if apart else 'grow'}{good}")
        for apart in (False, True)
        for good in (1, 0)
    ]
    rows = known.groupBy(*[b.alias(f"b{i}") for i, b in enumerate(bins)]).agg(*sums).collect()
    n = len(bins)
    return thresholds, sorted((tuple(r[:n]), tuple(r[n : n + 2]), tuple(r[n + 2 : n + 4])) for r in rows)


def _covered(bins: np.ndarray, rule: list[tuple[int, bool, int]]) -> np.ndarray:
    return np.all([(bins[:, s] > cut) == above for s, above, cut in rule], axis=0)


def _grow(bins: np.ndarray, good: np.ndarray, bad: np.ndarray, sizes: list[int], barred: set) -> list[tuple[int, bool, int]]:
    """Add the condition of the largest information gain until no good row is covered; the first one is none of ``barred``."""
    rule: list[tuple[int, bool, int]] = []
    while (all_good := int(good.sum())) and (all_bad := int(bad.sum())):
        best, gain = None, 1e-9
        for s, size in enumerate(sizes):
            below_good, below_bad = (np.bincount(bins[:, s], n, size + 1).cumsum()[:size].round().astype(int).tolist() for n in (good, bad))
            for cut, (g, b) in enumerate(zip(below_good, below_bad, strict=True)):
                for above, n_good, n_bad in ((False, g, b), (True, all_good - g, all_bad - b)):
                    if n_bad and n_good + n_bad < all_good + all_bad and (rule or (s, above, cut) not in barred):
                        found = n_bad * (math.log2(n_bad / (n_good + n_bad)) - math.log2(all_bad / (all_good + all_bad)))
                        if found > gain:
                            best, gain = (s, above, cut), found
        if best is None:
            break
        rule.append(best)
        covered = _covered(bins, [best])
        bins, good, bad = bins[covered], good[covered], bad[covered]
    return rule


def learn_rules(thresholds: list[list[float]], counts: list[Count], least_precision: float = 0.9) -> list[Rule]:
    """Rules for bad documents in the order in which they apply.

    A rule is kept while at least ``least_precision`` of the apart rows that it
    covers are bad.  One that doesn't hold is set aside, and the next best first
    condition is tried; learning ends when none leads to a rule that holds.
    Without labelled rows of both kinds the list is empty.
    """
    names, sizes, learned, barred = list(statistics()), [len(t) for t in thresholds], [], set()
    bins = np.array([c[0] for c in counts], np.int64).reshape(len(counts), len(sizes))
    grow_good, grow_bad, apart_good, apart_bad = np.array([[*c[1], *c[2]] for c in counts], np.int64).reshape(-1, 4).T
    while rule := _grow(bins, grow_good, grow_bad, sizes, barred):
        worth = []
        for n in range(1, len(rule) + 1):
            covered = _covered(bins, rule[:n])
            good, bad = int(apart_good[covered].sum()), int(apart_bad[covered].sum())
            worth.append(((bad - good) / (bad + good) if bad + good else -1.0, -n, bad, good))
        _, n, bad, good = max(worth)
        if not bad or bad < least_precision * (bad + good):
            barred.add(rule[0])
            continue
        rule, barred = rule[:-n], set()
        learned.append(tuple(Condition(names[s], above, thresholds[s][cut]) for s, above, cut in rule))
        rest = ~_covered(bins, rule)
        bins, grow_good, grow_bad, apart_good, apart_bad = (x[rest] for x in (bins, grow_good, grow_bad, apart_good, apart_bad))
    return learned


def passes(rules: list[Rule]) -> Column:
    """The decision list as one expression over :func:`text_statistics`: false where a rule applies, else true."""
    verdict = None
    for rule in rules:
        met = rule[0].expression()
        for condition in rule[1:]:
            met = met & condition.expression()
        verdict = F.when(met, False) if verdict is None else verdict.when(met, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def too_little_text() -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows of three words."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
