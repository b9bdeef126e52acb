"""Merkle manifest against a tree that is hashed node by node."""

from __future__ import annotations

import hashlib
import zlib

from pedalflow.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    doc_id, source, lang, n_chars, text, _ = row
    values = [doc_id, source, lang, None if n_chars is None else n_chars + more, text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """Root, and for each leaf its steps: whether it is on the right, and its sibling if there is one."""
    steps, nodes = [[] for _ in leaves], [(x, [i]) for i, x in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for run in (nodes[i:i + 2] for i in range(0, len(nodes), 2)):
            for right, (_, members) in enumerate(run):
                for i in members:
                    steps[i].append((right, run[1 - right][0] if len(run) > 1 else ""))
            above.append((digest(*[x for x, _ in run]), [i for _, members in run for i in members]))
        nodes = above
    return nodes[0][0], steps


def folded(value, steps):
    for right, side in steps:
        value = digest(side, value) if right else digest(value, side)
    return value


def plain(rows):
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in langs]
    trees = [tree([leaf(r) for r in group]) for group in groups]
    root, tops = tree([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, steps), top in zip(groups, trees, tops):
        for row, way in zip(group, steps):
            altered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            end = folded(leaf(row, altered), way + top)
            out.append((row[0], leaf(row), subroot, root, digest(*[side for _, side in way + top]), end, end == root))
    return sorted(out, key=repr)


def check(spark, rows):
    found = manifest.tamper_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, found), key=repr) == plain(rows)
    return found


def test_trees_of_many_sizes(spark):
    sizes = {"de": 1, "en": 333, "es": 2, "fr": 64, "it": 65, "ü": 3, "z": 129}
    rows = [(i * 7 - 50, f"s{i % 3}", lang, i, f"text {i} ß", None) for n, lang in enumerate(sizes) for i in range(n * 1000, n * 1000 + sizes[lang])]
    found = check(spark, rows)
    assert 0 < sum(not r.verified for r in found) < len(rows) / 4


def test_odd_rows(spark):
    rows = [(None, None, None, None, None, "x"), (None, None, None, None, None, "x"), (5, "", "", 0, "", None), (5, "", "", 0, "", None), (5, "a", "", None, "long " * 50_000, None),
            (14, "a", "=", 3, "a:b", None), (9, "a:", "en", 3, "b", None), (3, None, "en", None, "-", None)]
    check(spark, rows)
    check(spark, rows[:1])
    assert manifest.tamper_report(spark.createDataFrame([], SCHEMA)).collect() == []
