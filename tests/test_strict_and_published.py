"""Recovered lines, strict loading of whole files, and tables published under names."""

from __future__ import annotations

import csv
import datetime as dt

import pytest

from conftest import table_dir
from helpers import same_rows
from pedalflow import schemas
from pedalflow.operators import recovery
from pedalflow.plans import jobs, publish, strict

LINES = "source_file string, line_no bigint, line string"
HEAD = schemas.CSV_HEADER


def row(weather="Dry", count="5", more=""):
    return f"2019 Q2,S1,2019-05-01,{weather},07:00,Weekday,A,N,Road,Cycles,{count}{more}"


def test_quoted_and_surplus_commas_are_recovered(spark):
    """Made-up lines, each with its expected weather and count, or None if it stays refused."""
    cases = [
        (row('"Dry, cold"'), ("Dry, cold", 5)), (row('"a ""b"", c"'), ('a "b", c', 5)), (row(more=",,,"), ("Dry", 5)), (row(more=',""'), ("Dry", 5)),
        ("﻿ \t" + row('"x,y"', "12.0", ",") + "\t", ("x,y", 12)), (row('","', ""), (",", None)), (row('"N/A"', more=","), (None, 5)),
        (row('Dry "cold, wet"'), None), (row('"a,b'), None), (row('"a,b"c'), None), (row(' "a,b"'), None), (row(more=",x"), None), (row(more=",,x"), None),
        (row('"a,b"', "many"), None), (row('"a,b"', more=","), ("a,b", 5)), ("," * 15, None), (HEAD + ",", None), (row(), None), (row('"a,b"', more="," * 50_000), ("a,b", 5)),
        (row('"' + '""' * 30_000 + ',"'), ('"' * 30_000 + ",", 5)),
    ]
    lines = spark.createDataFrame([("f", i, line) for i, (line, _) in enumerate(cases)], LINES)
    got = {r.line_no: (r.weather, r["count"]) for r in recovery.recovered_rows(lines).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases) if want}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_recovered_lines_read_as_csv(spark, folder):
    d = table_dir(folder)
    wide = jobs.quarantine_count_lines(spark, d).where("reason = 'too_many_fields'").collect()
    got = {(r.source_file, r.line_no): r for r in jobs.recover_rejected_lines(spark, d).collect()}
    assert got
    for r in wide:
        fields = next(csv.reader([r.text]))
        found = got.pop((r.source_file, r.line_no), None)
        if found:
            assert not any(fields[11:]) and (found.weather or "") in (fields[3], "") and str(found["count"] or "") in (fields[10].split(".")[0], "")
        else:
            assert len(fields) < 11 or any(fields[11:]) or not fields[10].replace(".", "").isdigit()
    assert not got


def test_files_land_whole_or_not_at_all(spark, scratch):
    """Made-up files, one for each way in which a load can end."""
    files = {
        "good": ["﻿" + HEAD, row(), row(count=""), "", row("a,b"), "2019 Q2,", row(count="7")], "empty": ["", " "], "header": [HEAD.lower(), row(), row(count="x")],
        "count": [HEAD, row(), row(count="x"), row(count="y")], "gap": [HEAD, row(), row()], "unsigned": [HEAD, row()], "long": [HEAD, row(), row(count="x")], "bare": [HEAD],
    }
    lines = [(f, n, text) for f, body in files.items() for n, text in enumerate(body, 1) if (f, n) != ("gap", 2)]
    receipts = [(f, 2 if f == "long" else len(body)) for f, body in files.items() if f != "unsigned"] + [("unseen", 3)]
    got = strict.load_whole_files(spark.createDataFrame(lines + lines[:3], LINES), spark.createDataFrame(receipts, "source_file string, line_count bigint"), f"{scratch}/strict")
    assert sorted(map(tuple, got.collect())) == [
        ("bare", "loaded", None, 0, 0), ("count", "refused", 3, 0, 0), ("empty", "refused", None, 0, 0), ("gap", "waiting", None, 0, 0), ("good", "loaded", None, 3, 12),
        ("header", "refused", 1, 0, 0), ("long", "loaded", None, 1, 5), ("unsigned", "waiting", None, 0, 0)]
    landed = spark.read.parquet(f"{scratch}/strict/landed/strict/*")
    assert landed.count() == 4
    refused = spark.read.parquet(f"{scratch}/strict/quarantine/strict/*").collect()
    assert sorted((r.line_no, r.reason) for r in refused) == [(5, "too_many_fields"), (6, "incomplete_record")]


def test_strict_load_of_the_tables(spark):
    got = {r.source_file: r for r in jobs.strict_file_load(spark, table_dir("odd")).collect()}
    assert {r.status for r in got.values()} == {"waiting", "refused", "loaded"} or {r.status for r in got.values()} == {"waiting", "refused"}
    assert all((r.rows > 0) == (r.status == "loaded") for r in got.values())


def test_published_names_give_the_newest_rows(spark):
    day = dt.date(2024, 5, 1)
    old = spark.createDataFrame([("a", 1, day), ("b", None, day), ("b", 2, day)], "site_id string, count bigint, date date")
    new = old.where("count = 2").withColumnRenamed("date", "seen")

    def held(session):
        return sorted(map(tuple, session.table("published_test").collect()), key=repr)

    publish.publish_table(old, "published_test")
    folder = publish.published_tables(spark).where("table_name = 'published_test'").first().folder
    publish.publish_table(old.repartition(3), "published_test")
    assert publish.published_tables(spark).where("table_name = 'published_test'").first().folder == folder
    assert held(spark.newSession()) == sorted(map(tuple, old.collect()), key=repr)
    publish.publish_table(new, "published_test")
    assert spark.newSession().table("published_test").columns == ["site_id", "count", "seen"] and held(spark) == [("b", 2, day)]
    # A session whose catalog has lost the name gets it back from the list.
    spark.sql("DROP TABLE published_test")
    assert "published_test" in publish.open_published_tables(spark)
    assert held(spark) == [("b", 2, day)]
    spark.sql("DROP TABLE published_test")


def test_published_lake(spark):
    d = table_dir("sf0.001")
    first = jobs.publish_lake_tables(spark, d).collect()
    merged = jobs.merge_new_files(spark, d)
    later = spark.newSession()
    for name, programme in ((publish.STRATEGIC, "strategic"), (publish.CYCLEWAYS, "cycleway")):
        ok, why = same_rows(later.table(name).collect(), merged.where(f"programme = '{programme}'").collect())
        assert ok, why
    assert later.table(publish.LOCATIONS).count() == jobs.ingest_site_register(spark, d).count()
    assert sorted(map(tuple, jobs.publish_lake_tables(spark, d).collect())) == sorted(map(tuple, first))
    assert [r.total_count is None for r in sorted(first)] == [False, False, True]
