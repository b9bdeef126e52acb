"""Flow estimates: better than the plain mean, and complete."""

from __future__ import annotations

import numpy as np

from conftest import table_dir
from pedalflow.operators import estimates
from pedalflow.plans import jobs
from pedalflow.plans.models import Models

OBSERVED, PLACES = "site_id string, year bigint, season string, flow double", "site_id string, functional_area string, road_type string"


def test_estimates_beat_the_mean_on_withheld_surveys(spark):
    m = Models(spark, table_dir("sf0.1"))
    observed = estimates.observed_flows(m.tagged_flows)
    for seed in (1, 2):
        errors = estimates.estimate_errors(observed, m.dim_locations, seed=seed).first()
        assert errors.withheld > 0 and errors.model_error < 0.8 * errors.mean_error, errors


def test_parts_are_found_again(spark):
    """Made-up flows: a level for each site that doubles in the second year, with a few surveys left out."""
    draw = np.random.default_rng(9)
    sites = [(f"s{i}", "Inner" if i % 2 else None, "A Road", float(np.exp(draw.normal(6 + i % 2, 0.5)))) for i in range(200)]
    rows = [(s, year, "spring", flow * (2 if year == 2021 else 1)) for i, (s, _, _, flow) in enumerate(sites) for year in (2020, 2021) if (i + year) % 5]
    observed = spark.createDataFrame(rows, OBSERVED)
    places = spark.createDataFrame([s[:3] for s in sites] + [("new", None, None), ("other", "Inner", "A Road")], PLACES)
    got = {(r.site_id, r.year): r.estimated_flow for r in estimates.unsurveyed_flows(observed, places).collect()}
    assert len(got) == 2 * (len(sites) + 2) - len(rows)
    levels = {s[0]: s[3] for s in sites}
    off = [abs(np.log(flow / (levels[s] * (year - 2019)))) for (s, year), flow in got.items() if s in levels]
    assert np.median(off) < 0.2
    assert got["other", 2021] > 1.5 * got["other", 2020] > 0
    assert estimates.unsurveyed_flows(observed.limit(0), places).collect() == []


def test_every_unsurveyed_period_has_an_estimate(spark):
    d = table_dir("odd")
    got = jobs.unsurveyed_flow_estimates(spark, d).collect()
    m = Models(spark, d)
    surveyed = {tuple(r)[:3] for r in estimates.observed_flows(m.tagged_flows).collect()}
    periods = {s[1:] for s in surveyed}
    sites = {r.site_id for r in m.stage_locations.collect()}
    assert sorted(tuple(r)[:3] for r in got) == sorted({(s, *p) for s in sites for p in periods} - surveyed)
    assert all(r.estimated_flow >= 0 and np.isfinite(r.estimated_flow) for r in got)
