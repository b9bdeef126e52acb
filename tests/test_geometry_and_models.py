"""Zone lengths against a brute-force point-in-ring test, learned views on made-up and
held-out data, and plan checks of the metric jobs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import table_dir
from pedalflow.operators import geometry
from pedalflow.plans import jobs


def inside(px, py, ring):
    hit = False
    for (x0, y0), (x1, y1) in zip(ring, ring[1:]):
        if (y0 > py) != (y1 > py) and px < x0 + (x1 - x0) * (py - y0) / (y1 - y0):
            hit = not hit
    return hit


def test_zone_lengths_brute_force(spark):
    d = table_dir("sf0.01")
    zones = [(r["zone"], [(p["x"], p["y"]) for p in r["ring"]]) for r in spark.read.parquet(f"{d}/zones.parquet").collect()]
    want: dict = {}
    for s in spark.read.parquet(f"{d}/road_segments.parquet").collect():
        mx, my = (s["x1"] + s["x2"]) / 2, (s["y1"] + s["y2"]) / 2
        hits = sorted(z for z, ring in zones if inside(mx, my, ring))
        if hits:
            key = (hits[0], s["road_class"])
            want[key] = want.get(key, 0.0) + math.hypot(s["x2"] - s["x1"], s["y2"] - s["y1"])
    got = {(r["zone_min"], r["road_class"]): r["length"] for r in jobs.network_length_by_zone(spark, d).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9)


def test_grid_does_not_change_result(spark):
    d = table_dir("sf0.001")
    segs = spark.read.parquet(f"{d}/road_segments.parquet")
    zones = spark.read.parquet(f"{d}/zones.parquet")
    coarse = {tuple(r[:2]): r[2] for r in geometry.network_length_by_zone(segs, zones, cell_m=1e9).collect()}
    fine = {tuple(r[:2]): r[2] for r in geometry.network_length_by_zone(segs, zones, cell_m=250.0).collect()}
    assert coarse.keys() == fine.keys()
    assert all(math.isclose(coarse[k], fine[k], rel_tol=1e-9) for k in coarse)


def test_flow_model_beats_mean_on_held_out_sites(spark):
    out = jobs.flow_forecast_model(spark, table_dir("sf0.01"))
    train_mean = out.filter(F.col("split") == "train").agg(F.avg(F.log1p("observed_flow"))).first()[0]
    test = out.filter(F.col("split") == "test").select(
        F.log1p("observed_flow").alias("y"), F.log1p("estimated_flow").alias("p")).collect()
    assert len(test) > 10
    model_err = sum((r["y"] - r["p"]) ** 2 for r in test)
    mean_err = sum((r["y"] - train_mean) ** 2 for r in test)
    assert model_err < mean_err


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_metric_plans(spark):
    d = table_dir("sf0.01")
    flows = plan_text(jobs.weekday_flow_strategic(spark, d))
    assert "BroadcastHashJoin" in flows
    assert "PushedFilters: [IsNotNull(day), IsNotNull(time_s)" in flows or "GreaterThanOrEqual(time_s,21600)" in flows
    for name in ("weekday_flow_strategic", "flow_change", "cycle_km_volume", "peak_periods", "repair_count_records"):
        text = plan_text(getattr(jobs, name)(spark, d))
        assert "Python" not in text and "ArrowEvalPython" not in text, name
