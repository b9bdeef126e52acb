"""Metrics and quality reports against values worked out by hand on a few made-up count rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pedalflow.operators import flows, network, quality, staging

# Made-up counts: site, wave, round, direction, minutes after midnight, count, day, mode.
COUNTS = [
    ("A", "2015 Q2 spring", "A", "N", 360, 40, "Weekday", "Private cycles"),
    ("A", "2015 Q2 spring", "A", "N", 1305, 60, "Weekday", "Private cycles"),
    ("A", "2015 Q2 spring", "A", "N", 1320, 20, "Weekday", "Private cycles"),
    ("A", "2015 Q2 spring", "B", "N", 480, 200, "Weekday", "Private cycles"),
    ("A", "2019 Q2 spring", "A", "N", 480, 300, "Weekday", "Private cycles"),
    ("A", "2019 Q2 spring", "A", "S", 480, 100, "Weekday", "Private cycles"),
    ("A", "2019 Q2 spring", "A", "N", 480, 999, "Weekend", "Private cycles"),
    ("A", "2019 Q2 spring", "A", "N", 480, 999, "Weekday", "Pedestrians"),
    ("A", "2019 Q2 spring", "A", "N", 495, None, "Weekday", "Private cycles"),
    ("A", "2021 Q2 spring", "A", "N", 480, 240, "Weekday", "Private cycles"),
    ("A", "2021 Q4 autumn", "A", "N", 480, 900, "Weekday", "Private cycles"),
    ("B", "2019 Q2 spring", "A", "N", 480, 0, "Weekday", "Private cycles"),
    ("Z", "2019 Q2 spring", "A", "N", 480, 50, "Weekday", "Private cycles"),
]


@pytest.fixture(scope="module")
def staged(spark):
    rows = spark.createDataFrame(COUNTS, "site_id string, wave string, round string, direction string, minute int, "
                                         "count bigint, day string, mode string")
    return staging.stage_strategic(rows.select("*", (F.col("minute") * 60).alias("time_s"), F.lit(None).cast("date").alias("date"),
                                               F.lit("Dry").alias("weather"), F.lit("Carriageway").alias("path")))


@pytest.fixture(scope="module")
def locations(spark):
    """Sites A and B share a stratum; Z is not registered."""
    return spark.createDataFrame([(s, "A Road", "Central", "Camden", -0.1, 51.5) for s in "AB"],
                                 "site_id string, road_type string, functional_area string, borough string, "
                                 "longitude double, latitude double")


def test_weekday_flows_and_change(staged, locations):
    flow = flows.weekday_flow(staged, locations)
    got = {(r.site_id, r.wave[:7], r.direction): r.avg_weekday_daily_flow for r in flow.collect()}
    assert staged.count() == 11
    assert got == {("A", "2015 Q2", "N"): 150, ("A", "2019 Q2", "N"): 300, ("A", "2019 Q2", "S"): 100, ("A", "2021 Q2", "N"): 240,
                   ("A", "2021 Q4", "N"): 900, ("B", "2019 Q2", "N"): 0, ("Z", "2019 Q2", "N"): 50}
    dominant = flows.dominant_season_flows(flow)
    assert dominant.count() == 5
    change = {r.site_id: tuple(r)[1:] for r in flows.flow_change(dominant, 2022).collect()}
    assert change["A"] == (300, 240, 300, 150, 25.0, 0.0, 100.0)
    assert change["B"][0] == 0 and change["B"][4:] == (None, None, None)


def test_volume_and_intensity(spark, staged, locations):
    lengths = spark.createDataFrame([("Central", "A Road", 2000.0)], "functional_area string, road_type string, length double")
    volume = network.cycle_km_volume(staged, locations, lengths)
    got = {(r.functional_area, r.wave[:7]): (r.group_avg_flow, r.weekday_cycle_km) for r in volume.collect()}
    assert got == {("Central", "2015 Q2"): (80, 160), ("Central", "2019 Q2"): (100, 200), ("Central", "2021 Q2"): (240, 480),
                   ("Central", "2021 Q4"): (900, 1800), (None, "2019 Q2"): (50, None)}
    intensity = {r.functional_area: tuple(r)[1:] for r in network.cycle_km_intensity(volume).collect()}
    assert intensity == {"Central": (2640, 8.0, 330.0), None: (None, None, None)}


def test_reports_that_find_something(spark, locations):
    day = dt.date(2019, 5, 1)
    lake = spark.createDataFrame([
        ("strategic", "A", "2019 Q2 spring", "f1", day), ("cycleway", "A", "2019 Q2 spring", "f2", day),
        ("strategic", "Z", "2018 Q2 spring", "f1", day), ("strategic", "Z", "2018 Q2 spring", "f1", dt.date(2018, 5, 1)),
    ], "programme string, site_id string, wave string, source_file string, date date")
    assert [tuple(r) for r in quality.programme_overlap(lake).collect()] == [("A", 1, 1)]
    assert [tuple(r) for r in quality.orphan_count_sites(lake, locations).collect()] == [("strategic", "Z", 2, 1)]
    assert [tuple(r) for r in quality.date_wave_mismatch(lake).collect()] == [("strategic", "f1", "2018 Q2 spring", 1, 2)]


def test_failing_data_test_stops_the_run(spark):
    change = spark.createDataFrame([("A", 1.0), (None, 2.0), ("B", None), ("C", None)], "site_id string, latest_flow double")
    results = quality.data_tests(change)
    assert {r.test: (r.failures, r.status) for r in results.collect()} == {
        "not_null_site_id": (1, "fail"), "not_null_latest_flow": (2, "fail")}
    with pytest.raises(quality.DataTestFailure, match="not_null_site_id: 1"):
        quality.assert_data_tests(results)
