"""Growth index and hotspots against their definitions, over made-up and survey data."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from conftest import table_dir
from pedalflow.operators import growth, insights
from pedalflow.operators.matching import nearest_points
from pedalflow.plans import jobs
from pedalflow.plans.models import Models


def test_nearest_points_equal_brute_force(spark):
    """A dense cluster, points in one place, ties on a lattice and far-off points."""
    rng = random.Random(5)
    at = [(rng.gauss(0, 50), rng.gauss(0, 50)) for _ in range(150)] + [(7.0, 7.0)] * 25 + [(100.0 * i, 100.0 * j) for i in range(12) for j in range(12)]
    points = [(f"p{i:03}", float(x), float(y)) for i, (x, y) in enumerate([*at, (1e6, -3e6), (-9e5, 2.0)])]
    for some, k in ((points, 8), (points[:5], 8), (points[:1], 8), (points, 1)):
        want = {(a, b) for a, x, y in some for _, b in sorted(((x - u) ** 2 + (y - v) ** 2, b) for b, u, v in some if b != a)[:k]}
        got = [tuple(r) for r in nearest_points(spark.createDataFrame(some, "id string, x double, y double"), k).collect()]
        assert len(got) == len(want) and set(got) == want
    assert nearest_points(spark.createDataFrame([], "id string, x double, y double"), 8).count() == 0


def test_hotspots_follow_their_definition(spark):
    """Made-up sites, growing in the west and declining in the east, and some that must not take part."""
    rng = random.Random(3)
    rows = [(f"s{i:02}", float(rng.randrange(20)), float(rng.randrange(20)), 2020 + i % 5, rng.uniform(50, 90), 60.0) for i in range(60)]
    rows = [(s, x, y, year, flow * (1.6 if x < 6 else 0.6 if x > 13 else 1.0), base) for s, x, y, year, flow, base in rows]
    out = [("old", 1.0, 1.0, 2019, 9.0, 9.0), ("none", 1.0, 1.0, 2022, 9.0, None), ("zero", 1.0, 1.0, 2022, 0.0, 9.0), ("nowhere", None, 1.0, 2022, 9.0, 9.0), ("far", math.inf, 1.0, 2022, 9.0, 9.0)]
    table = spark.createDataFrame(rows + out, "site_id string, easting_uk_grid double, northing_uk_grid double, latest_year bigint, latest_flow double, flow_2019 double")
    places, changes = table.select("site_id", "easting_uk_grid", "northing_uk_grid"), table.select("site_id", "latest_year", "latest_flow", "flow_2019")
    got = {r.site_id: r for r in growth.growth_hotspots(changes, places).collect()}

    change = {s: math.log(flow / base) for s, *_, flow, base in rows}
    n, mean, spread = len(rows), np.mean([*change.values()]), np.std([*change.values()])
    assert got.keys() == change.keys()
    for site, x, y, *_ in rows:
        near = sorted((s != site, (x - u) ** 2 + (y - v) ** 2, s) for s, u, v, *_ in rows)[:9]
        local = np.mean([change[s] for *_, s in near])
        score = 9 * (local - mean) / (spread * math.sqrt((n * 9 - 81) / (n - 1)))
        assert (got[site].local_change, got[site].z_score) == pytest.approx((local, score), abs=1e-9)
        assert got[site].trend == ("growing" if score >= 1.96 else "declining" if score <= -1.96 else "stable")
    assert {r.trend for r in got.values()} == {"growing", "declining", "stable"}


def test_hotspots_without_a_spread(spark):
    places = spark.createDataFrame([(f"s{i}", float(i), 0.0) for i in range(12)] + [("nan", math.nan, 0.0)], "site_id string, easting_uk_grid double, northing_uk_grid double")
    for sites in ([f"s{i}" for i in range(12)] + ["nan"], ["s1", "s2"], []):
        changes = spark.createDataFrame([(s, 2024, 0.3 * i, 0.1 * i) for i, s in enumerate(sites, 1)], "site_id string, latest_year bigint, latest_flow double, flow_2019 double")
        got = growth.growth_hotspots(changes, places).collect()
        assert len(got) == len(set(sites) - {"nan"}) and all(r.z_score is None and r.trend == "stable" for r in got)


def test_index_shows_common_growth_and_unlinked_years(spark):
    """Made-up sites that all change alike; two of them were surveyed in years that nothing joins to 2019."""
    level = {2015: 0.5, 2017: 0.8, 2019: 1.0, 2021: 1.3, 2023: 1.1}
    surveyed = {"a": (2015, 2017), "b": (2017, 2019, 2021), "c": (2021, 2023), "d": (2019,), "e": (2015, 2023)}
    rows = [(s, y, 10.0 * 7 ** i * level[y]) for i, (s, years) in enumerate(surveyed.items()) for y in years]
    rows += [("x", 2012, 5.0), ("x", 2013, 9.0), ("b", 2016, 0.0), ("f", 2019, 4.0)]
    trend = spark.createDataFrame(rows, "site_id string, year bigint, flow double")
    places = spark.createDataFrame([(s, "Outer" if s == "x" else "Inner") for s in "abcdex"], "site_id string, functional_area string")
    got = {(r.functional_area, r.year): (r.sites, r["index"]) for r in growth.growth_index(trend, places).collect()}
    for area in ("Inner", None):
        for year, value in level.items():
            sites = sum(year in years for years in surveyed.values()) + (area is None and year == 2019)
            assert got.pop((area, year)) == (sites, pytest.approx(100 * value, rel=1e-9))
    assert got == {(area, year): (1, None) for area in ("Outer", None) for year in (2012, 2013)}


def test_index_keeps_totals_of_sites_and_years(spark):
    m = Models(spark, table_dir("sf0.01"))
    flows = [(r.site_id, r.year, r.flow) for r in insights.flow_trend(m.dominant_season_flows).where("flow > 0").collect()]
    got = {r.year: r["index"] for r in jobs.growth_index(spark, table_dir("sf0.01")).where("functional_area is null").collect()}
    assert got.keys() == {y for _, y, _ in flows} and None not in got.values()
    of_site = {s: [0.0, 0.0] for s, _, _ in flows}
    for s, y, flow in flows:
        of_site[s][0] += flow
        of_site[s][1] += got[y]
    for year, index in got.items():
        assert sum(of_site[s][0] / of_site[s][1] * index for s, y, _ in flows if y == year) == pytest.approx(sum(f for _, y, f in flows if y == year), rel=1e-9)
