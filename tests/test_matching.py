"""Nearest segments against a search of all of them."""

from __future__ import annotations

import math

import numpy as np

from pedalflow.operators.matching import nearest_segments

POINTS, SEGMENTS = "id string, x double, y double", "segment_id bigint, road_class string, x1 double, y1 double, x2 double, y2 double"


def distance(x, y, x1, y1, x2, y2):
    squared = (x2 - x1) ** 2 + (y2 - y1) ** 2
    part = min(1.0, max(0.0, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / squared)) if squared else 0.0
    px, py = (x2, y2) if part == 1 else (x1 + part * (x2 - x1), y1 + part * (y2 - y1))
    return math.hypot(x - px, y - py)


def check(spark, points, segments):
    found = nearest_segments(spark.createDataFrame(points, POINTS), spark.createDataFrame(segments, SEGMENTS)).collect()
    assert len(found) == len(points)
    for r in found:
        least = min((distance(r.x, r.y, *s[2:]), s[0]) for s in segments)
        assert math.isclose(r.distance_m, least[0], abs_tol=1e-9) and r.segment_id == least[1], (r, least)


def test_towns_long_roads_and_far_sites(spark):
    draw = np.random.default_rng(8)
    towns = np.repeat([[0, 0], [900, 40_000], [60_000, 100]], 300, axis=0) + draw.normal(size=(900, 2)) * 800
    ends = towns + draw.normal(size=(900, 2)) * np.where(draw.random((900, 1)) < 0.02, 20_000, 60)
    segments = [(i, None, *map(float, (*a, *b))) for i, (a, b) in enumerate(zip(towns, ends))]
    points = [(f"s{i}", *map(float, p)) for i, p in enumerate(np.concatenate([towns[::9] + 3, draw.uniform(-9e5, 9e5, (40, 2))]))]
    check(spark, points, segments)


def test_ties_and_degenerate_networks(spark):
    # A street grid: sites at crossings and in the middle of blocks are equally near to several segments.
    streets = [(x * 10 + y + 100 * turn, "A Road", *(map(float, (x, y, x + 1, y) if turn else (x, y, x, y + 1)))) for x in range(9) for y in range(9) for turn in (0, 1)]
    check(spark, [(f"p{x}{y}", x / 2, y / 2) for x in range(-4, 24, 3) for y in range(-4, 24)], streets[::-1])
    same = [(i, None, 5.0, 5.0, 5.0, 5.0) for i in range(200)]
    check(spark, [("here", 5.0, 5.0), ("there", 1e7, -3.0)], same)
    check(spark, [("one", 0.0, 0.0)], same[7:8])
    assert nearest_segments(spark.createDataFrame([("x", 0.0, 0.0)], POINTS), spark.createDataFrame([], SEGMENTS)).collect() == []
