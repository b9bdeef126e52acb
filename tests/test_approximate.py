"""Approximate jobs stay within their stated tolerance of the exact answer."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import table_dir
from pedalflow.plans import jobs
from pedalflow.plans.models import Models


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_sites_within_tolerance(spark, folder):
    d = table_dir(folder)
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_sites(spark, d).collect()}
    exact = {(r[0], r[1]): r[2] for r in Models(spark, d).lake.filter(F.col("site_id").isNotNull())
             .groupBy("programme", "wave").agg(F.count_distinct("site_id")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_flow_quantiles_within_rank_tolerance(spark, folder):
    d = table_dir(folder)
    flows = Models(spark, d).tagged_flows.filter(F.col("year").isNotNull() & F.col("avg_weekday_daily_flow").isNotNull())
    groups: dict = {}
    for r in flows.select("programme", "year", "avg_weekday_daily_flow").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in jobs.approx_flow_quantiles(spark, d).collect()}
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[k]):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9, (k, q)
