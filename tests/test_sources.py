"""Published file formats read back exactly: lines, count CSVs, the register CSV, the
length export, the cleaned lookup and listing pages."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest

from conftest import table_dir
from pedalflow.plans import ingest
from pedalflow.operators import network
from pedalflow.sources.files import (
    REGISTER_HEADERS, read_counts_csv, read_length_export, read_length_lookup, read_register_csv,
    refused_counts_csv, sanitize_columns,
)
from pedalflow.sources.lines import read_lines
from pedalflow.sources.listing import read_listing_xml


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_read_lines_numbers_physical_lines(spark, scratch):
    folder = f"{scratch}/lines"
    write(f"{folder}/a file (1).csv", "h1,h2\r\n\r\nx,y\r\n  \nlast")
    write(f"{folder}/b.csv", "one\ntwo\n")
    got = sorted(tuple(r) for r in read_lines(spark, folder, root=folder).collect())
    assert got == [("a file (1).csv", 1, "h1,h2"), ("a file (1).csv", 2, ""), ("a file (1).csv", 3, "x,y"),
                   ("a file (1).csv", 4, "  "), ("a file (1).csv", 5, "last"),
                   ("b.csv", 1, "one"), ("b.csv", 2, "two")]


def test_counts_csv(spark, scratch):
    path = f"{scratch}/counts/2024 W1 spring-Cycleways.csv"
    # Made-up rows, one with a quoted weather value holding a comma.
    write(path, "Wave,SiteID,Date,Weather,Time,Day,Round,Direction,Path,Mode,Count\n"
                '2024 W1 spring,S1,2024-04-02,"Dry, windy",08:00,Weekday,A,North,Track,Private cycles,5\n'
                "2024 W1 spring,S2,02/04/2024,NA,8:15:00,Weekday,B,South,,Cars,12.0\n")
    rows = sorted(tuple(r)[1:] for r in read_counts_csv(spark, path).collect())
    assert rows == [
        ("2024 W1 spring", "S1", dt.date(2024, 4, 2), "Dry, windy", 28800, "Weekday", "A", "North", "Track",
         "Private cycles", 5),
        ("2024 W1 spring", "S2", dt.date(2024, 4, 2), None, 29700, "Weekday", "B", "South", None, "Cars", 12)]


def test_counts_csv_with_faults(spark, scratch):
    """Made-up lines: a count that is a word, a line that is too short, and a file with two columns swapped."""
    head, good = "Wave,SiteID,Date,Weather,Time,Day,Round,Direction,Path,Mode,Count\n", "w,S1,2024-04-02,Dry,08:00,Weekday,A,N,Track,Cars,"
    write(f"{scratch}/faults/a.csv", head + good + "3\n" + good + "many\n" + "w,S1\n" + good + "\n")
    assert sorted(r["count"] or 0 for r in read_counts_csv(spark, f"{scratch}/faults/a.csv").collect()) == [0, 3]
    assert sorted((r.reason, r.text) for r in refused_counts_csv(spark, f"{scratch}/faults/a.csv").collect()) == [("bad_count", "many"), ("wrong_fields", "w,S1")]
    write(f"{scratch}/faults/b.csv", head.replace("Wave,SiteID", "SiteID,Wave") + good + "3\n")
    with pytest.raises(Exception, match="header"):
        read_counts_csv(spark, f"{scratch}/faults/b.csv").collect()


def test_register_csv_round_trip(spark, scratch):
    sites = spark.read.parquet(f"{table_dir('sf0.001')}/sites.parquet").toPandas().sort_values("line_no")
    frame = sites[[name for _, name in REGISTER_HEADERS]].copy()
    frame.columns = [header for header, _ in REGISTER_HEADERS]
    path = f"{scratch}/register/sites.csv"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    frame.to_csv(path, index=False, na_rep="", float_format="%.17g")
    got = read_register_csv(spark, path).toPandas().sort_values("line_no")
    want = sites.drop(columns=["line_no"]).reset_index(drop=True)
    got = got.drop(columns=["line_no"]).reset_index(drop=True)
    for col in want.columns:
        for a, b in zip(want[col], got[col]):
            if isinstance(a, float) and (a is None or math.isnan(a)):
                assert b is None or (isinstance(b, float) and math.isnan(b)), col
            elif a is None or (isinstance(a, float) and math.isnan(a)):
                assert b is None or pd.isna(b), col
            else:
                assert a == b or str(a) == str(b), (col, a, b)


def test_length_export_and_lookup_round_trip(spark, scratch):
    raw = spark.read.parquet(f"{table_dir('sf0.001')}/network_lengths.parquet")
    path = f"{scratch}/lengths/group_length.csv"
    lines = ["ZONE_min;function;None"] + [
        ";".join("" if v is None else repr(v) if isinstance(v, float) else v for v in r) for r in raw.collect()]
    write(path, "\r\r\n".join(lines) + "\r\r\n")
    back = read_length_export(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)
    cleaned = network.clean_group_lengths(back)
    ingest.store_seed(cleaned, f"{scratch}/seeds", "lengths")
    lookup = read_length_lookup(spark, f"{scratch}/seeds/seeds/lengths")
    assert sorted(map(tuple, lookup.collect())) == sorted(map(tuple, cleaned.collect()))


def test_sanitize_and_listing(spark, scratch):
    df = spark.createDataFrame([(1.0,)], "`Easting (UK Grid)` double")
    assert sanitize_columns(df).columns == ["Easting__UK_Grid_"]
    # Made-up listing page in the object-store namespace.
    write(f"{scratch}/listing/page0.xml",
          '<?xml version="1.0" encoding="UTF-8"?>'
          '<ListBucketResult xmlns="http://s3.amazonaws.com/doc/2006-03-01/">'
          "<Contents><Key>p/2019 Q2 spring-Cycleways.csv</Key><LastModified>2019-08-01T07:46:29.000Z</LastModified>"
          "<ETag>\"e1\"</ETag><Size>10</Size><StorageClass>STANDARD</StorageClass></Contents>"
          "<Contents><Key>p/notes.pdf</Key><LastModified>2019-08-02T00:00:00.000Z</LastModified>"
          "<ETag>\"e2\"</ETag><Size>5</Size><StorageClass>STANDARD</StorageClass></Contents>"
          "</ListBucketResult>")
    got = read_listing_xml(spark, f"{scratch}/listing", base_url="https://example.invalid/bucket")
    assert sorted(r["key"] for r in got.collect()) == ["p/2019 Q2 spring-Cycleways.csv", "p/notes.pdf"]
    assert sorted(r["url"] for r in got.collect())[0] == "https://example.invalid/bucket/p/2019 Q2 spring-Cycleways.csv"


def test_lines_of_a_file_in_many_splits(spark, scratch):
    """A made-up file that several tasks read, with blank lines and both kinds of line breaks."""
    folder = f"{scratch}/split_lines"
    os.makedirs(folder)
    texts = {"long +1.csv": [("é" * (i % 40) + f"{i}" if i % 9 else "") + "\r" * (i % 2) for i in range(3000)], "short.csv": ["one"], "empty.csv": []}
    for name, lines in texts.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(lines) + ("\n" if name != "short.csv" and lines else ""))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = read_lines(spark, folder, folder)
        assert found.rdd.getNumPartitions() > 5
        got = sorted(map(tuple, found.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted((name, n, line.removesuffix("\r")) for name, lines in texts.items() for n, line in enumerate(lines, 1))
