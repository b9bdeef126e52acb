"""Record repair against a straightforward line-by-line implementation of the rules."""

from __future__ import annotations

import pandas as pd
import pytest

from conftest import table_dir
from pedalflow.operators import repair


def sequential_repair(lines, fields=11, unfinished="incomplete_record"):
    """Plain implementation of the rules: walk each file's lines in order with one buffer."""
    records, rejects = [], []
    df = pd.DataFrame(lines, columns=["source_file", "line_no", "line"]).sort_values(["source_file", "line_no"])
    for source, group in df.groupby("source_file", sort=False):
        buf = None
        for line_no, raw in zip(group["line_no"], group["line"]):
            text = raw[1:] if raw.startswith("\ufeff") else raw
            text = text.strip(" \t")
            if not text:
                continue
            n = text.count(",") + 1
            if n > fields:
                rejects.append((source, line_no, text, "too_many_fields"))
            elif n == fields:
                if buf is None:
                    records.append((source, line_no, text, 1))
                elif buf[1].count(",") == 0:
                    records.append((source, buf[0], buf[1] + text, buf[2] + 1))
                    buf = None
                else:
                    rejects.append((source, buf[0], buf[1], "incomplete_record"))
                    records.append((source, line_no, text, 1))
                    buf = None
            else:
                if buf is None:
                    buf = (line_no, text, 1)
                else:
                    joined = buf[1] + text
                    k = joined.count(",") + 1
                    if k == fields:
                        records.append((source, buf[0], joined, buf[2] + 1))
                        buf = None
                    elif k > fields:
                        rejects.append((source, buf[0], buf[1], "incomplete_record"))
                        buf = (line_no, text, 1)
                    else:
                        buf = (buf[0], joined, buf[2] + 1)
        if buf is not None:
            rejects.append((source, buf[0], buf[1], unfinished))
    return sorted(records), sorted(rejects)


def spark_repair(spark, lines, fields=11):
    df = spark.createDataFrame(lines, "source_file string, line_no bigint, line string")
    records, rejects = repair.repair_lines(df, fields)
    return (sorted(tuple(r) for r in records.collect()), sorted(tuple(r) for r in rejects.collect()))


# Made-up three-field lines covering every rule: blank lines, wide lines, a
# comma-free prefix, a split at end of file, a split followed by a full line,
# a fragment that never completes, quoted commas, a byte-order mark, tabs.
SMALL = [
    ("a.csv", 1, "\ufeffh1,h2,h3"), ("a.csv", 2, "a,b,c"), ("a.csv", 3, "   "), ("a.csv", 4, "d,e,f"),
    ("b.csv", 1, "a,b,c,d"), ("b.csv", 2, "e,f,g"),
    ("c.csv", 1, "a"), ("c.csv", 2, "x,b,c"),
    ("d.csv", 1, "a,b"), ("d.csv", 2, "x,c"),
    ("e.csv", 1, "a,b"), ("e.csv", 2, "x,c"), ("e.csv", 3, "d,e,f"),
    ("f.csv", 1, "a,b"), ("f.csv", 2, "d,e,f"),
    ("g.csv", 1, 'a,"b,x",c'),
    ("h.csv", 1, "\t a,b,c \t"), ("h.csv", 2, ",,"), ("h.csv", 3, "p,"), ("h.csv", 4, "q,"), ("h.csv", 5, "r"),
    ("i.csv", 1, "a,b"), ("i.csv", 2, "c,d"), ("i.csv", 3, "e"), ("i.csv", 4, "f,g,h"),
]


def test_rules_on_small_lines(spark):
    assert spark_repair(spark, SMALL, 3) == sequential_repair(SMALL, 3)


def test_worked_examples(spark):
    records, rejects = spark_repair(spark, SMALL, 3)
    got = {(r[0], r[2]) for r in records}
    assert ("c.csv", "ax,b,c") in got
    assert ("d.csv", "a,bx,c") in got
    assert ("e.csv", "a,bx,c") in got and ("e.csv", "d,e,f") in got
    assert ("f.csv", "a,b", "incomplete_record") in {(r[0], r[2], r[3]) for r in rejects}
    assert ("g.csv", 1, 'a,"b,x",c', "too_many_fields") in rejects


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_count_lines_match_sequential(spark, folder):
    lines = [tuple(r) for r in spark.read.parquet(f"{table_dir(folder)}/count_lines.parquet").collect()]
    want_records, want_rejects = sequential_repair(lines)
    got_records, got_rejects = spark_repair(spark, lines)
    assert got_records == want_records
    assert got_rejects == want_rejects


def test_blocks_of_a_long_file(spark, monkeypatch):
    """Runs that cross block boundaries give the same records as one pass."""
    monkeypatch.setattr(repair, "BLOCK_BITS", 2)
    lines = [("z.csv", i, t) for i, t in enumerate(
        ["h,h,h", "a,", "b,c", "d", "e,f,g", "x,y", ",z", "p,q,r", "s", "t,u,v", "w,", "", "k,l"], start=1)]
    assert spark_repair(spark, lines, 3) == sequential_repair(lines, 3)


@pytest.mark.parametrize("text", ["a,b", "a", ",b,c,", "a,b,c,d,e"])
def test_file_of_fragments_only(spark, monkeypatch, text):
    """A run over many pieces, and groups of pieces, is followed from piece to piece as in one pass."""
    monkeypatch.setattr(repair, "PIECE_BITS", 2)
    monkeypatch.setattr(repair, "BLOCK_BITS", 5)
    lines = [("z.csv", i, text if i % 11 else text + ",") for i in range(1, 150)]
    lines += [("y.csv", i, t) for i, t in enumerate(["a,b"] * 70 + ["c,d,e,f,g,h,i"] + ["x"] * 9 + ["c,d,e,f,g,h,i"] * 2)]
    assert spark_repair(spark, lines, 7) == sequential_repair(lines, 7)


def _random_files():
    from hypothesis import strategies as st
    piece = st.sampled_from(["a", "b,", ",c", "d,e", ",,", "", "  ", "\t", "f,g,h", "i,j,k,l", '"x,y"', "\ufeffz"])
    line = st.lists(piece, min_size=1, max_size=3).map("".join)
    return st.lists(st.lists(line, min_size=1, max_size=12), min_size=1, max_size=3)


def test_random_line_sequences(spark):
    """Randomly built files (made up for the test) repair the same in Spark and line by line."""
    from hypothesis import HealthCheck, given, settings

    @settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(_random_files())
    def check(files):
        lines = [(f"f{i}.csv", n, text) for i, body in enumerate(files) for n, text in enumerate(body, start=1)]
        assert spark_repair(spark, lines, 3) == sequential_repair(lines, 3)

    check()
