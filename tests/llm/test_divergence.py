"""Divergence of sources against a plain count over all terms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from pedalflow.llm import divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, term string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows):
    """All result rows, computed term by term."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    out = []
    for lang, seen in documents.items():
        terms = [t for t, n in seen.items() if n >= 3]
        sources = {s: [counts[lang, s][t] for t in terms] for a, s in counts if a == lang}
        whole = [sum(column) for column in zip(*sources.values())] if terms else []
        share = {s: [1 + 10**9 * (n + 1) // (sum(c) + len(c)) for n in c] for s, c in [*sources.items(), (None, whole)]}
        measure = {(a, b): [(p - q) ** 2 // q for p, q in zip(share[a], share[b])] for a in share for b in share}
        for s in sources:
            pairs = [(-sum(measure[s, o]), o.encode()) for o in sources if o != s]
            best = [(-v, t.encode()) for t, v, n, p, q in zip(terms, measure[s, None], sources[s], share[s], share[None]) if n and p > q]
            out += [(lang, s, part, item.decode(), -v, i) for part, found in (("pair", pairs), ("term", sorted(best)[:200]))
                    for i, (v, item) in enumerate(sorted(found), 1)]
    return sorted(out)


def check(spark, rows, parts=4):
    found = divergence.divergences(spark.createDataFrame(rows, SCHEMA).repartition(parts))
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_sources_of_many_sizes(spark):
    draw = np.random.default_rng(3)
    names = [f"{a}{b}{c}é" for a in "abcdefghijklmnop" for b in "aeiouy" for c in "abcdefghijklmnopqrstuvwxyz"]
    rows = []
    for i in range(400):
        # A few words are very frequent, most are rare; sources prefer different ones.
        source = int(draw.integers(4)) ** 2
        words = (draw.zipf(1.3, int(draw.integers(1, 400))) + source * 3) % len(names)
        rows.append((i, ", ".join(names[w].upper() if w % 7 == 0 else names[w] for w in words), "en" if i % 3 else "fr", f"s{source}", None))
    check(spark, rows)


def test_odd_rows(spark):
    rows = [(1, None, None, None, "t"), (1, None, None, None, "t"), (2, "", "en", "a", None), (3, "Straße STRASSE straße ÄÖ", "en", "a", None),
            (4, "straße \x00 ÄÖ 12 _x_", "en", "b", None), (5, "straße ÄÖ", "en", "b", None), (5, "straße x", "en", "b", None), (6, "?!", "en", "empty", None),
            (7, "word " * 50_000, "de", "a", None), (8, "only", "de", "b", None), (9, "alone", "it", "a", None), (None, "alone alone", "it", None, None)]
    check(spark, rows)
    check(spark, rows * 3, 1)
    assert divergence.divergences(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_do_not_overflow():
    counts = np.array([0, 7, 10**14, 4 * 10**15 - 5])
    assert divergence.chance(counts, 4 * 10**15, 12345).tolist() == [1 + 10**9 * (int(c) + 1) // (4 * 10**15 + 12345) for c in counts]
