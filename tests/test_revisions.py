"""The history of flows against the flows of the lake as it was at each publication."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import table_dir
from pedalflow.operators import lake, revisions
from pedalflow.plans.models import Models
from pedalflow.sources.tables import read_counts

KEYS = revisions.FLOW_KEYS
COUNTS = ("programme string, source_file string, published_at timestamp, wave string, site_id string, date date, weather string, time_s int, day string, "
          "round string, direction string, path string, mode string, count bigint")


def history(spark, folder, counts, instants) -> set:
    """Periods of equal flows, from a lake built anew for each instant."""
    values = defaultdict(dict)
    for i, at in enumerate(instants):
        flows = Models(spark, folder, lake.current_versions(counts.where(F.col("published_at") <= F.lit(at)))).tagged_flows
        for r in flows.collect():
            values[tuple(r[k] for k in KEYS)][i] = r.avg_weekday_daily_flow
    found = set()
    for key, flows in values.items():
        for i, flow in flows.items():
            if flows.get(i - 1) != flow:
                end = next((j for j in range(i, len(instants)) if flows.get(j) != flow), None)
                found.add((*key, instants[i], end if end is None else instants[end], flow))
    return found


def test_flows_of_every_publication(spark):
    """Made-up files: revised, emptied and returning rounds, a version equal to the one before, and NULL keys."""
    def row(file, day, site, part, count, mode="Cycles", programme="strategic", time=30000):
        return (programme, file, f"2024-01-0{day}", "2023 Q2", site, "2023-05-01", None, time, "Weekday", part, "N", "Road", mode, count)
    rows = [row("a", 1, "s", "A", 10), row("a", 2, "s", "A", 10), row("a", 2, "s", "B", 5), row("a", 4, "s", "B", 5), row("a", 4, "s", None, 0),
            row("b", 1, "t", "A", 3), row("b", 3, "t", "A", 3, "Pedestrians"), row("b", 5, "t", "A", 3), row("c", 3, "s", "A", 7), row("c", 5, None, "A", 7),
            row("d", 2, "s", "A", 4, "Cars", "cycleway"), row("d", 3, "s", "A", 4, "Pedestrians", "cycleway"), row("e", 4, "t", "A", 9, time=1000)]
    text = spark.createDataFrame(rows, COUNTS.replace("timestamp", "string").replace(" date date", " date string"))
    counts = text.withColumn("published_at", F.to_timestamp("published_at")).withColumn("date", F.to_date("date"))
    instants = [r[0] for r in counts.select("published_at").distinct().orderBy("published_at").collect()]
    got = [tuple(r) for r in revisions.flow_revisions(counts).collect()]
    assert len(got) == len(set(got)) and set(got) == history(spark, table_dir("sf0.001"), counts, instants)
    assert [r[4].day for r in got if r[:2] == ("strategic", "t")] in ([1, 5], [5, 1])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_open_periods_are_the_current_flows(spark, folder):
    counts = read_counts(spark, table_dir(folder))
    found = revisions.flow_revisions(counts).collect()
    now = Models(spark, table_dir(folder)).tagged_flows.select(*KEYS, "avg_weekday_daily_flow").collect()
    assert {(*r[:4], r[6]) for r in found if r.valid_to is None} == {tuple(r) for r in now}
    assert len({r[:5] for r in found}) == len(found) > 0
