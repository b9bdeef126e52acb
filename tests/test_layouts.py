"""Files with renamed and reordered columns load as if they had the usual layout."""

from __future__ import annotations

import random

from conftest import table_dir
from pedalflow import schemas
from pedalflow.plans import jobs, layouts

NAMES = ["Survey wave", "Site ID", "survey_date", "Weather", "Start Time", "Day", "Survey round", "Direction", "Path", "Transport mode", "Total count"]
ROW = ["2019 Q2", "S1", "2019-05-01", "N/A", "07:00", "Weekday", "A", "N", "Road", "Cycles", "5"]


def test_order_and_names_do_not_matter(spark, scratch):
    """Made-up files: three orders of the columns, the usual header, unknown and doubled columns, and a file without receipt."""
    body = [ROW, [*ROW[:10], "12.0"], [*ROW[:10], "many"], [""] * 11, [*ROW[:3], "Wet", *ROW[4:]]]
    files = {}
    for i in range(3):
        order = random.Random(i).sample(range(11), 11)
        files[f"mixed{i}"] = ["﻿" * (i == 1) + ",".join(r[j] for j in order) for r in [NAMES, *body]]
    usual = [",".join(r) for r in body]
    files |= {"usual": [schemas.CSV_HEADER, *usual], "unknown": [",".join([*NAMES[:10], "Number"]), *usual],
              "doubled": [",".join([*NAMES[:10], "Mode"]), *usual], "waiting": [",".join(NAMES), *usual]}
    lines = spark.createDataFrame([(f, n, line) for f, text in files.items() for n, line in enumerate(text, 1)], schemas.LINE_SCHEMA)
    receipts = spark.createDataFrame([(f, len(text)) for f, text in files.items() if f != "waiting"], "source_file string, line_count bigint")
    got = layouts.load_changed_layouts(lines.union(lines.limit(3)), receipts, f"{scratch}/layouts").collect()
    assert {r.source_file for r in got} == {"mixed0", "mixed1", "mixed2"}
    for name in ("mixed0", "mixed1", "mixed2"):
        rows = sorted((r for r in got if r.source_file == name), key=lambda r: r.line_no)
        assert [(r.line_no, r.weather, r["count"]) for r in rows] == [(2, None, 5), (3, None, 12), (6, "Wet", 5)]
        assert all((r.wave, r.site_id, str(r.date), r.time_s, r.mode) == ("2019 Q2", "S1", "2019-05-01", 25200, "Cycles") for r in rows)
    refused = spark.read.parquet(f"{scratch}/layouts/quarantine/layouts/*").collect()
    assert sorted((r.reason, r.line_no) for r in refused) == sorted([("bad_count", 4)] * 3 + [("unknown_layout", n) for n in range(1, 7)] * 2)


def test_survey_files_are_strictly_loaded_or_have_another_layout(spark):
    d = table_dir("sf0.01")
    status = {r.source_file: r for r in jobs.strict_file_load(spark, d).collect()}
    got = jobs.load_changed_layouts(spark, d)
    assert got.columns == ["source_file", "line_no", *schemas.COUNT_COLUMNS]
    files = {r.source_file for r in got.select("source_file").distinct().collect()}
    assert files and all(status[f].status == "refused" for f in files)
