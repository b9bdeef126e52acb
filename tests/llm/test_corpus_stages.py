"""Stages of the corpus pipeline over small made-up documents."""

from __future__ import annotations

import corpus_pipeline
from pedalflow.llm import mixing

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA).repartition(3)


def test_one_document_of_each_near_duplicate_group_stays(spark):
    a, b, c, d, e = (" ".join(f"{word}{i}" for i in range(40)) for word in ("road", "bridge", "river", "lane", "park"))
    rows = [(3, a), (2, a), (None, a), (None, b), (None, b), (None, c), (5, d), (5, d), (7, e), (7, "another text"), (None, None), (None, "")]
    got = corpus_pipeline.without_near_duplicates(spark, documents(spark, [(i, t, "s") for i, t in rows]), "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == sorted([(2, a), (0, b), (0, c), (5, d), (7, e), (7, "another text"), (0, "")])


def test_mixed_documents_come_in_the_order_of_the_mixture(spark):
    docs = documents(spark, [(i, f"text {i}", "big" if i % 10 else "small") for i in range(2000)])
    got = [r.doc_id for r in corpus_pipeline.mixed_sources(spark, docs, "").collect()]
    places = {}
    for r in mixing.mixture(docs).collect():
        places.setdefault(r.doc_id, []).append((r.epoch, r.place))
    assert len(got) > len(places) == 2000
    order = [sorted(places[i]).pop(got[:n].count(i)) for n, i in enumerate(got)]
    assert order == sorted(order)


ODD = [(None, None, None, None, None), (1, None, "en", "s", None), (2, "", "en", None, 0), (2, "", "en", None, 0), (3, "12 + 3!", "en", "s", 7)]


def odd_documents(spark, rows):
    """Made-up documents beside odd ones, with an extra column."""
    docs = spark.createDataFrame([*rows, *ODD], SCHEMA)
    return docs.selectExpr("*", "'x' spans", "'y' found")


def test_language_stage_keeps_documents_with_letters(spark):
    english, german = "the road was closed and nobody came to mend it ", "die strasse war gesperrt und niemand kam um sie zu reparieren "
    rows = [(i, text * (1 + i % 3) * (9000 if i == 10 else 1), lang, "s", 1) for i, (text, lang) in enumerate([(english, "en"), (german, "de")] * 10, 10)]
    got = corpus_pipeline.known_language(spark, odd_documents(spark, rows + rows[:2]), "")
    assert got.columns == corpus_pipeline.COLUMNS
    assert sorted(r.doc_id for r in got.collect()) == sorted([*range(10, 30), 10, 11])
    assert corpus_pipeline.known_language(spark, odd_documents(spark, []).limit(0), "").collect() == []


def test_personal_data_stage_rewrites_texts_and_lengths(spark):
    got = corpus_pipeline.without_personal_data(spark, odd_documents(spark, [(9, "mail a@b.example now", "en", "s", 20)]), "")
    assert got.columns == corpus_pipeline.COLUMNS
    rows = {r.doc_id: (r.text, r.n_chars) for r in got.collect()}
    assert got.count() == 6 and rows[9] == ("mail <email> now", 16) and rows[1] == (None, None) and rows[2] == ("", 0)
    assert corpus_pipeline.without_personal_data(spark, odd_documents(spark, []).limit(0), "").collect() == []


def test_encoding_stage_has_a_row_for_every_document(spark):
    got = corpus_pipeline.encoded(spark, odd_documents(spark, [(9, "an old bridge", "en", "s", 13), (8, "word " * 100_000, "en", "s", 1)]), "").collect()
    assert len(got) == 7 and all(r.restored for r in got)
    assert {r.doc_id: r.n_ids for r in got if r.doc_id in (1, 2)} == {1: 0, 2: 0}
    assert corpus_pipeline.encoded(spark, odd_documents(spark, []).limit(0), "").collect() == []
