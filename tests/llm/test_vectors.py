"""Vector operators against comparisons of all pairs, over small made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalflow.llm import neighbours, vectors


@pytest.fixture(scope="module")
def table(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((60, 16))
    rows = [(i, (centres[i % 60] + 0.05 * draw.standard_normal(16)).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[0][1]) for i in range(20)]  # repeated vectors
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    return spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>"), rows, odd


@pytest.mark.parametrize("block", [8, 4_000])
def test_near_vectors(table, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    df, rows, odd = table
    ids, points = np.array([i for i, _ in rows]), vectors.unit(np.array([v for _, v in rows]))
    near = points @ points.T >= vectors.LEAST_COSINE
    got = {r.vec_id: r for r in vectors.near_vectors(df).collect()}
    assert {i: got[i].n_links for i in ids.tolist()} == dict(zip(ids.tolist(), (near.sum(axis=1) - 1).tolist()))
    assert all(got[i].component_id == i % 60 for i in range(600)) and got[1003].component_id == 0
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)
    assert vectors.near_vectors(df.limit(0)).count() == 0


def test_nearest_neighbours(table):
    df, rows, _ = table
    ids, points = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    got = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect()
    found = total = 0
    for query in np.flatnonzero(ids % 20 == 0):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        want = ids[np.lexsort((ids, far))[:10]].tolist()
        mine = [r.vec_id for r in sorted((r for r in got if r.query_id == ids[query]), key=lambda r: r.rank)]
        assert len(mine) == 10
        found, total = found + len({*mine} & {*want}), total + 10
    assert found / total >= 0.9
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_outliers_beside_a_large_group_of_copies_get_all_neighbours(spark):
    draw = np.random.default_rng(7)
    rows = [(i, [1.0] * 8) for i in range(2000)] + [(5000 + i, (100 * draw.standard_normal(8)).tolist()) for i in range(12)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {r.query_id: r["count"] for r in neighbours.nearest_neighbours(df, F.lit(True)).groupBy("query_id").count().collect()}
    assert got == {i: 10 for i, _ in rows}
