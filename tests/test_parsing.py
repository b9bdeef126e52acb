"""Field parsing and the small column expressions."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from conftest import table_dir
from pedalflow import schemas
from pedalflow.functions import (
    code_prefix, count_is_valid, object_name, parse_count, parse_date, parse_time_s, pct_change,
    strip_line, wave_season, wave_year,
)
from pedalflow.operators import repair


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,want", [
    ("2024-07-01", dt.date(2024, 7, 1)), ("01/07/2024", dt.date(2024, 7, 1)), ("1/7/2024", dt.date(2024, 7, 1)),
    ("31/02/2024", None), ("TBC", None), ("2024-7-1", None), ("", None), (None, None),
])
def test_parse_date(spark, text, want):
    assert one(spark, parse_date, text) == want


@pytest.mark.parametrize("text,want", [
    ("06:00", 21600), ("6:00", 21600), ("21:45:00", 78300), ("23:59:59", 86399), ("24:00", None),
    ("12:60", None), ("noon", None), ("", None), ("07:15:5", None),
])
def test_parse_time(spark, text, want):
    assert one(spark, parse_time_s, text) == want


@pytest.mark.parametrize("text,valid,value", [
    ("12", True, 12), ("12.0", True, 12), ("-3", True, -3), ("12.5", False, None), ("twelve", False, None),
    ("-", False, None), ("99999999999999999999", False, None),
])
def test_count(spark, text, valid, value):
    assert one(spark, count_is_valid, text) is valid
    if valid:
        assert one(spark, parse_count, text) == value


@pytest.mark.parametrize("wave,year,season", [
    ("2019 Q2 spring (Apr-Jun)", 2019, "spring"), (" 2019 Q2 spring", None, "spring"),
    ("2023 W2 Autumn", 2023, "autumn"), ("2022 W3", 2022, None), ("spring-autumn 2020", None, "spring"),
    (None, None, None),
])
def test_wave_parts(spark, wave, year, season):
    assert one(spark, wave_year, wave) == year
    assert one(spark, wave_season, wave) == season


def test_small_expressions(spark):
    assert one(spark, code_prefix, "01 Central") == "01"
    assert one(spark, code_prefix, "Central") == "Central"
    assert one(spark, object_name, "p/2019 Q2 spring-Cycleways.csv") == "2019 Q2 spring-Cycleways.parquet"
    assert one(spark, object_name, "p/notes.csv.csv") == "notes.parquet.csv"
    assert one(spark, object_name, "p/readme.txt") == "readme.txt"
    assert one(spark, strip_line, "\ufeff \tWave,x\t ") == "Wave,x"
    row = spark.createDataFrame([(1.005, 1.0), (3.0, 0.0), (2.0, None)], "a double, b double").select(
        pct_change(F.col("a"), F.col("b")).alias("p")).collect()
    assert [r["p"] for r in row] == [0.5, None, None]


DATE_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}$")
DATE_DMY = re.compile(r"^\d{1,2}/\d{1,2}/\d{4}$")
TIME = re.compile(r"^(\d{1,2}):(\d{2})(?::(\d{2}))?$")
COUNT = re.compile(r"^[+-]?\d+(\.0+)?$")


def py_date(t):
    for pattern, fmt in ((DATE_ISO, "%Y-%m-%d"), (DATE_DMY, "%d/%m/%Y")):
        if t is not None and pattern.match(t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


def py_time(t):
    m = TIME.match(t) if t is not None else None
    if not m:
        return None
    h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0)
    return h * 3600 + mi * 60 + s if h < 24 and mi < 60 and s < 60 else None


def test_parse_records_on_odd_lines(spark):
    """Typed rows of the odd table set's repaired records, against plain Python parsing."""
    lines = spark.read.parquet(f"{table_dir('odd')}/count_lines.parquet")
    records, _ = repair.repair_lines(lines)
    data, _ = repair.split_header(records)
    got = {(r["source_file"], r["line_no"]): r for r in repair.parse_records(data).collect()}
    assert got
    tokens = set(schemas.MISSING_TOKENS)
    for (source, line_no), r in got.items():
        fields = [None if f in tokens else f for f in r["record"].split(",")]
        assert len(fields) == 11
        count = fields[10]
        if count is not None and not COUNT.match(count):
            assert r["status"] == "bad_count"
            continue
        assert r["status"] == ("empty" if all(f is None for f in fields) else "kept")
        assert r["wave"] == fields[0] and r["site_id"] == fields[1] and r["mode"] == fields[9]
        assert r["date"] == py_date(fields[2])
        assert r["time_s"] == py_time(fields[4])
        assert r["count"] == (None if count is None else int(count.split(".")[0]))
