"""Toxicity: probabilities against all taggings listed one by one, and held-out documents."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from pedalflow.llm import toxicity

LABELS = "doc_id bigint, toxic int"


def test_chances_equal_the_sum_over_all_taggings():
    draw = np.random.default_rng(5)
    for n in (1, 2, 6, 9):
        scores, links, starts = draw.normal(size=n) * 2, draw.normal(size=(2, 2)), np.zeros(n, bool)
        starts[[0, n // 2]] = True
        weight = np.zeros((n, 2))
        for tags in product((0, 1), repeat=n):
            total = sum(s for s, t in zip(scores, tags) if t) + sum(links[tags[i - 1], tags[i]] for i in range(n) if not starts[i])
            for i, t in enumerate(tags):
                weight[i, t] += np.exp(total)
        assert np.allclose(toxicity.toxic_chances(scores, starts, links), weight[:, 1] / weight.sum(axis=1))


def test_long_chains_equal_a_plain_pass_over_the_words():
    draw = np.random.default_rng(6)
    n = 5000
    scores, links, starts = draw.normal(size=n) - 1, draw.normal(size=(2, 2)), draw.random(n) < 0.001
    starts[0] = True
    emit = np.stack([np.ones(n), np.exp(scores)], axis=1)
    ahead, behind = np.zeros((n, 2)), np.ones((n, 2))
    for i in range(n):
        ahead[i] = emit[i] * (1 if starts[i] else ahead[i - 1] @ np.exp(links))
        ahead[i] /= ahead[i].sum()
    for i in range(n - 1, 0, -1):
        behind[i - 1] = 1 if starts[i] else np.exp(links) @ (emit[i] * behind[i])
        behind[i - 1] /= behind[i - 1].sum()
    both = ahead * behind
    assert np.allclose(toxicity.toxic_chances(scores, starts, links), both[:, 1] / both.sum(axis=1))


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents of plain words; every third one is toxic and holds two of three insults, made up for the test."""
    draw = np.random.default_rng(7)
    plain = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    rows, labels = [], []
    for i in range(900):
        words = draw.choice(plain, int(draw.integers(5, 60))).tolist()
        if i % 3 == 0:
            for insult in draw.choice(["grobnik", "Zwerko", "plüfto"], 2, replace=False):
                words.insert(int(draw.integers(len(words))), str(insult))
        rows.append((i, " ".join(words) + ".", "x"))
        labels.append((i, int(i % 3 == 0)))
    odd = [(1000, None, None), (1001, "", None), (1002, "... 12 !", None), (None, "a grobnik", None), (1003, "bal " * 70_000 + "Grobnik", None), (1003, "bal bam", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, score string")
    return docs, spark.createDataFrame(labels + [(1000, 1), (None, 1), (1001, None)], LABELS)


def test_held_out_documents_and_odd_rows(corpus):
    docs, labels = corpus
    found = toxicity.toxicity_report(docs, labels).collect()
    assert len(found) == docs.count()
    held = [r for r in found if r.held_out and r.doc_id < 900]
    assert len(held) > 150 and all(r.predicted == (r.doc_id % 3 == 0) for r in held)
    assert all(0 <= r.score <= 1 for r in found)
    odd = sorted((r.doc_id or 0, r.predicted) for r in found if r.doc_id is None or r.doc_id >= 1000)
    assert odd == [(0, 1), (1000, 0), (1001, 0), (1002, 0), (1003, 0), (1003, 1)]
    texts = {r.doc_id: r.text for r in docs.collect()}
    spans = [texts[r.doc_id][s.start:s.stop] for r in held for s in r.spans]
    assert {w for s in spans for w in s.split()} == {"grobnik", "Zwerko", "plüfto"}


def test_without_toxic_labels_nothing_is_toxic(spark, corpus):
    docs, labels = corpus
    for some in (labels.where("toxic = 0"), labels.limit(0)):
        assert not [r for r in toxicity.toxicity_report(docs.limit(20), some).collect() if r.predicted]
    assert toxicity.toxicity_report(docs.limit(0), labels).collect() == []
