"""Invariants of the models: independence from partitioning, preserved row counts and totals."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import table_dir
from helpers import same_rows
from pedalflow.operators import flows, lake, network
from pedalflow.plans.models import Models
from pedalflow.sources.tables import read_counts


def test_flows_do_not_depend_on_partitioning(spark):
    d = table_dir("odd")
    base = Models(spark, d)
    current = lake.current_versions(read_counts(spark, d))
    shuffled = Models(spark, d, lake_rows=current.repartition(7, F.xxhash64("site_id", "time_s")))
    for name in ("weekday_flow_strategic", "dominant_season_flows", "cycle_km_volume"):
        ok, why = same_rows(getattr(base, name).collect(), getattr(shuffled, name).collect())
        assert ok, (name, why)


def test_site_join_keeps_every_fact_row(spark):
    m = Models(spark, table_dir("odd"))
    assert m.enriched_strategic.count() == m.fact_strategic.count()
    assert m.enriched_cycleway.count() == m.fact_cycleway.count()


def test_cleaning_keeps_total_length(spark):
    raw = spark.read.parquet(f"{table_dir('odd')}/network_lengths.parquet")
    want = raw.filter(F.col("zone_min").isNotNull()).agg(F.sum("length")).first()[0] or 0.0
    got = network.clean_group_lengths(raw).agg(F.sum("length")).first()[0]
    assert math.isclose(got, want, rel_tol=1e-12)


def test_one_season_per_site_and_no_negative_change(spark):
    m = Models(spark, table_dir("sf0.01"))
    seasons = m.dominant_season_flows.groupBy("site_id").agg(F.count_distinct("season").alias("n"))
    assert seasons.filter(F.col("n") != 1).count() == 0
    change = flows.flow_change(m.dominant_season_flows, 2025)
    cols = ["pct_change_since_last_year", "pct_change_since_2019", "pct_change_since_2015"]
    assert change.filter(F.greatest(*[F.coalesce(F.col(c), F.lit(0.0)) for c in cols]) < 0).count() == 0
    assert change.filter(F.least(*[F.coalesce(F.col(c), F.lit(0.0)) for c in cols]) < 0).count() == 0
