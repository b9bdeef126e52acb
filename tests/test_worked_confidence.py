"""Sampling error of the network volume, and scheme impact, against values worked out by hand over made-up counts."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from pedalflow.operators import insights, network


def test_volume_confidence(spark):
    means = [("w", "a1", 10), ("w", "a2", 14), ("w", "b1", 6), ("v", "a1", 5), ("w", "unknown", 99), (None, "a1", 1), (None, "a2", 3)]
    fact = spark.createDataFrame([(wave, site, "Weekday", "Cycles", n + d) for wave, site, n in means for d in (-1, 1)],
                                 "wave string, site_id string, day string, mode string, count bigint")
    places = spark.createDataFrame([("a1", "Inner", "A Road"), ("a2", "Inner", "A Road"), ("b1", "Inner", "B Road")], "site_id string, functional_area string, road_type string")
    lengths = spark.createDataFrame([("Inner", "A Road", 2000.0), ("Inner", "B Road", 1000.0), ("Inner", "Minor Road", 3000.0), ("Outer", "A Road", 4000.0)],
                                    "functional_area string, road_type string, length double")
    got = {(r.wave, r.functional_area): tuple(r)[2:] for r in network.volume_confidence(fact, places, lengths).collect()}
    # Wave w: A Road 12 x 2 km with variance 8, B Road 6 x 1 km with one site, so the variance of 10, 14 and 6.
    error = math.sqrt(2 * 2 * 8 / 2 + 1 * 16)
    assert got.keys() == {(w, a) for w in ("w", "v", None) for a in ("Inner", None)}
    for area, share in (("Inner", 3 / 6), (None, 3 / 10)):
        assert got["w", area] == pytest.approx((30, error, 30 - 1.96 * error, 30 + 1.96 * error, share))
        assert got["v", area][:4] == (10, None, None, None)  # a single site in the wave
    assert got[None, "Inner"][:2] == pytest.approx((4, math.sqrt(2 * 2 * 2 / 2)))


def test_scheme_impact_of_a_site_in_two_schemes(spark):
    flows = {"x": {2019: 10, 2021: 20, 2023: 40}, "control": {2019: 5, 2021: 6, 2023: 10}, "undated": {2019: 100, 2023: 900}, "new": {2023: 7}}
    rows = [(site, f"{year} spring", "Weekday", 30_000, "Cycles", n + d) for site, years in flows.items() for year, n in years.items() for d in (-2, 2)]
    odd = [("control", "2019 spring", "Weekend", 30_000, "Cycles", 10**6), ("control", "2019 spring", "Weekday", 79_200, "Cycles", 10**6), ("control", "19 spring", "Weekday", 30_000, "Cycles", 10**6)]
    counts = spark.createDataFrame(rows + odd, "site_id string, wave string, day string, time_s int, mode string, count bigint")
    opened = [("x", "P", dt.date(2020, 5, 1)), ("x", "P", dt.date(2022, 1, 1)), ("x", "Q", dt.date(2022, 1, 1)), ("undated", "P", None), ("new", "P", dt.date(2020, 1, 1))]
    openings = spark.createDataFrame(opened, "site_id string, scheme string, opened_on date")
    got = sorted(map(tuple, insights.scheme_impact(counts, openings).collect()))
    # P: 30 after 10, control sites 8 after 5. Q: 40 after 15, control sites 10 after 5.5.
    assert got == [("P", "Cycles", 1, 20.0, 3.0, 17.0), ("Q", "Cycles", 1, 25.0, 4.5, 20.5)]
