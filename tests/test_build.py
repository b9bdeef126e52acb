"""Model build and daily refresh: counts agree with the jobs, reruns change nothing."""

from __future__ import annotations

import os

from conftest import table_dir
from pedalflow.plans import jobs
from pedalflow.plans.build import TABLE_MODELS, build_model_graph
from pedalflow.plans.models import Models
from pedalflow.sources.storage import dataset_root


def files_under(path):
    out = {}
    for d, _, fs in os.walk(path):
        for f in fs:
            if f.endswith(".parquet") or f.endswith(".csv"):
                p = os.path.join(d, f)
                out[os.path.relpath(p, path)] = os.path.getsize(p)
    return out


def test_build_models_counts(spark):
    d = table_dir("sf0.001")
    built = {r["model"]: (r["kind"], r["rows"]) for r in jobs.build_models(spark, d).collect()}
    assert len(built) == 17
    assert {m for m, (k, _) in built.items() if k == "table"} == set(TABLE_MODELS)
    assert built["clean_group_lengths"][0] == "seed"
    for name in ("weekday_flow_strategic", "dominant_season_flows", "flow_change", "cycle_km_volume"):
        assert built[name][1] == getattr(jobs, name)(spark, d).count(), name


def test_refresh_twice_is_stable(spark):
    d = table_dir("sf0.001")
    first = sorted(tuple(r) for r in jobs.refresh_all(spark, d).collect())
    root = dataset_root(spark, d)
    stored_first = files_under(f"{root}/lake")
    second = sorted(tuple(r) for r in jobs.refresh_all(spark, d).collect())
    assert first == second
    assert {k.split("/")[0] for k in files_under(f"{root}/lake")} == {k.split("/")[0] for k in stored_first}
    names = dict(first)
    assert names["data_tests"] == 2 and names["merge_new_files"] >= names["ingest_cycleway_counts"]


def test_models_behind_the_flows_do_not_read_count_rows_again(spark, scratch):
    d = table_dir("sf0.001")
    built = {name: df for name, _, df in build_model_graph(spark, Models(spark, d), f"{scratch}/model_graph")}
    assert any("_counts.parquet" in f for f in built["fact_strategic"].inputFiles())
    for name in ("dominant_season_flows", "flow_change", "cycle_km_intensity"):
        assert not [f for f in built[name].inputFiles() if "_counts.parquet" in f], name
