"""Source audit, Merkle manifest and neighbour votes against brute force on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from turnstile.llm import jobs, merkle, neighbour_quality, source_audit

RNG = random.Random(3)
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def rows():
    """Invented texts in three languages, with null and repeated rows, and a source without terms."""
    words = ["The", "é", "tea", "Ünd", "a1b", "x-y", "cat", "dog's", "zoo", "\x7fq"]
    texts = [" ".join(RNG.choices(words, k=RNG.randint(0, 30))) for _ in range(60)] + [None, "", "12 34", "the " * 3000]
    out = [(i, t, RNG.choice(["en", "de", None]), RNG.choice(["s", "S", "ß", None]), RNG.choice([1, None])) for i, t in enumerate(texts)]
    return [*out, (90, "1 2", "en", "digits", 3), (91, "one two", "xx", "s", 3), (92, None, "xx", "t", None), out[5], out[5]]


def test_audit_equals_brute_force(spark, rows):
    held, totals, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        held[lang or ""].update(set(terms))
        totals[lang or "", source or ""].update(terms)
        langs[lang or ""].update(terms)
    expected = set()
    excess = lambda p, q: (p - q) ** 2 // q
    for lang, documents in held.items():
        kept = [t for t, n in documents.items() if n >= 3]

        def shares(counts, kept=kept):
            whole = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // whole for t in kept}

        known = {source: shares(counts) for (of, source), counts in totals.items() if of == lang}
        for source, p in known.items():
            q = shares(langs[lang])
            pairs = [(-sum(excess(p[t], other[t]) for t in kept), name) for name, other in known.items() if name != source]
            terms = [(-excess(p[t], q[t]), t) for t in kept if totals[lang, source][t] and p[t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found = sorted(found, key=lambda x: (x[0], x[1].encode()))[: 3 if part == "term" else None]
                expected |= {(lang, source, part, item, -value, i) for i, (value, item) in enumerate(found, 1)}
    documents = spark.createDataFrame(rows, DOCUMENT).selectExpr("*", "1 AS term", "2 AS count", "3 AS documents")
    audit = lambda df: source_audit.audit_sources(df, "lang", "source", "text", top_terms=3)
    found = audit(documents).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert audit(documents.limit(0)).count() == 0


def test_stored_places_are_a_permutation():
    for levels in range(1, merkle.LEVELS + 2):
        places = np.concatenate([merkle.address(levels, depth, np.arange(merkle.FAN**depth)) for depth in range(levels)])
        assert sorted(places.tolist()) == list(range(len(places)))


def _digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list]]:
    paths, index = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(index):
            run = nodes[i - i % 8 : i - i % 8 + 8]
            paths[leaf].append((run[: i % 8], run[i % 8 + 1 :]))
            index[leaf] = i // 8
        nodes = [_digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [5, 2])
def test_manifest_equals_brute_force(spark, rows, scratch_dir, levels):
    """With two levels a block, a tree of seventy leaves takes three rounds of blocks."""
    rows = [r for r in dict.fromkeys(rows)] + [(i, f"Text {i}", "de", "s", 1) for i in range(100, 170)]
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{scratch_dir}/documents.parquet")
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda r, text: _digest(*map(field, (r[0], r[3], r[2], r[4], text)))
    langs = defaultdict(list)
    for row in sorted(rows):
        langs[row[2]].append(row)
    names = sorted(langs, key=lambda x: (x is not None, x or ""))
    trees = {name: _tree([leaf(r, r[1]) for r in langs[name]]) for name in names}
    root, over = _tree([trees[name][0] for name in names])
    expected = {}
    for name, above in zip(names, over, strict=True):
        for row, path in zip(langs[name], trees[name][1], strict=True):
            folded = leaf(row, row[1].translate(LOWER) if row[1] and zlib.crc32(str(row[0]).encode()) % 3 == 0 else row[1])
            for before, after in path + above:
                folded = _digest(*before, folded, *after)
            siblings = [x for before, after in path + above for x in before + after]
            expected[row[0]] = (row[0], leaf(row, row[1]), trees[name][0], root, _digest(*siblings), folded, folded == root)
    found = jobs.dataset_manifest(spark, scratch_dir, levels).collect()
    assert {r.doc_id: tuple(r) for r in found} == expected and len(found) == len(expected)
    assert {r.verified for r in found} == {True, False}


def test_manifest_of_an_empty_table_and_of_null_and_equal_keys(spark):
    leaves = spark.createDataFrame([(None, "t"), (None, "t"), (1, "t"), (1, "t"), (1, "u")], "id long, tree string").selectExpr("*", "unhex(sha2(tree, 256)) AS digest")
    checked = merkle.check_leaves(merkle.build_manifest(leaves, ["id"]), "id", "digest").collect()
    assert len(checked) == 5 and all(r.folded == r.root for r in checked)
    assert merkle.check_leaves(merkle.build_manifest(leaves.limit(0), ["id"]), "id", "digest").count() == 0


def test_neighbours_tell_kinds_of_text_apart(spark):
    """Invented kinds of bad text, half of the labels held out."""
    syllables = ["ta", "ri", "mo", "nel", "sup", "quo", "the", "ing"]
    word = lambda: "".join(RNG.choices(syllables, k=RNG.randint(1, 3)))
    kinds = [lambda w: w, lambda w: w, lambda w: w + "###", lambda w: f"{w} {w}"]
    rows = [(i, " ".join(kinds[i % 4](word()) for _ in range(80)), int(i % 4 < 2)) for i in range(400)]
    documents = spark.createDataFrame([*rows, (400, None, 0), (401, "", 0), (402, "é" * 9000, 0)], "doc_id long, text string, quality int").selectExpr("*", "1 AS score", "2 AS key")
    labels = documents.selectExpr("doc_id", "IF(doc_id < 400, quality, NULL) AS quality")
    learned = labels.where("doc_id % 8 < 4")
    found = {r.doc_id: r.score for r in neighbour_quality.score_quality(documents, learned, "doc_id", "text", "quality").collect()}
    assert len(found) == 403 and found[400] == found[401] == 0.5 and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] >= 0.5) == bool(good) for i, _, good in rows)
    few = neighbour_quality.score_quality(documents, learned, "doc_id", "text", "quality", most_labelled=40).where("doc_id < 400").collect()
    assert sum((r.score >= 0.5) == bool(rows[r.doc_id][2]) for r in few) > 380
    assert {r.score for r in neighbour_quality.score_quality(documents, labels.limit(0), "doc_id", "text", "quality").collect()} == {0.5}
    assert neighbour_quality.score_quality(documents.limit(0), labels, "doc_id", "text", "quality").count() == 0
