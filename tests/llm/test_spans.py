"""Span search and rewriting of texts with very many matches. All addresses are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from pedalflow.llm import personal, spans


def test_very_many_matches(spark):
    log = "".join(f"{i % 300}.7.{i % 256}.9{'é' * (i % 4)}, " for i in range(60_000))
    docs = spark.createDataFrame([(1, log), (2, "1.1.1.1." * 60_000)], "doc_id bigint, text string")
    found = personal.find_personal_data(docs)
    rows = found.select("doc_id", "spans", spans.replaced(F.col("text"), F.col("spans")).alias("clean")).sort("doc_id").collect()
    valid = [m for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", log) if int(m[0].split(".")[0]) < 256]
    assert [(s.start, s.stop) for s in rows[0].spans] == [m.span() for m in valid]
    assert rows[0].clean == re.sub(r"[0-9]+(\.[0-9]+){3}", lambda m: "<ip>" if int(m[0].split(".")[0]) < 256 else m[0], log)
    assert rows[1].clean == "<ip>." * 60_000


def plainly(text, found):
    out, at = "", 0
    for start, stop, kind in found:
        if start >= at:
            out += text[at:start] + f"<{kind}>"
        at = max(at, stop)
    return out + text[at:]


def test_overlapping_spans(spark):
    draw = random.Random(2)
    rows = [("", []), ("😀" * 3, [(0, 1, "a"), (2, 3, "b")])]
    for size in (40, 511, 512, 513, 3000):
        text = "".join(draw.choice("abc é😀\n") for _ in range(size))
        starts = sorted(draw.randrange(size) for _ in range(25))
        rows.append((text, [(s, min(size, s + draw.randrange(1, 1 + size // 9)), draw.choice("xyz")) for s in starts]))
    docs = spark.createDataFrame(rows, "text string, spans array<struct<start: bigint, stop: bigint, kind: string>>")
    got = docs.select("text", spans.replaced(F.col("text"), F.col("spans")).alias("clean")).collect()
    assert {r.text: r.clean for r in got} == {text: plainly(text, found) for text, found in rows}


def test_loose_spans_give_way_to_base_ones(spark):
    """Only proposals that overlap no address, card or telephone number may be added."""
    docs = spark.createDataFrame([(i, f"call 555-123-{i:04d} or +44 20 7946 {i:04d}, card 4111 1111 1111 1111 tel 555 123 {i:04d}") for i in range(50)], "doc_id bigint, text string")
    for row in personal.find_personal_data(docs).collect():
        base = [s for s in row.spans if s.kind in personal.BASE]
        assert {s.kind for s in base} == {"card", "phone"}
        assert not [(a, b) for a in row.spans for b in base if a.kind not in personal.BASE and a.start < b.stop and b.start < a.stop]
        assert row.spans == sorted(row.spans)
