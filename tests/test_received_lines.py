"""Refused lines of files in delivery: the same for every order of arrival, and equal to a plain reading of each file."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from conftest import table_dir
from pedalflow import schemas
from pedalflow.streaming import received_lines
from test_repair import sequential_repair

LINES, RECEIPTS = "source_file string, line_no bigint, line string", "source_file string, line_count bigint"
GOOD = "2019 Q2,S1,2019-05-01,Dry,07:00,Weekday,A,N,Road,Cycles,5"


def refusals(lines, receipts):
    """Refused lines of each file's unbroken beginning; a record that is open at its end counts once the file is finished."""
    files, out = defaultdict(dict), []
    for source, number, line in lines:
        files[source][number] = line
    for source, held in files.items():
        read_to = 0
        while read_to + 1 in held and read_to < receipts.get(source, read_to + 1):
            read_to += 1
        records, rejects = sequential_repair([(source, n, held[n]) for n in range(1, read_to + 1)], unfinished="open")
        out += [(*r[:3], "incomplete_record") if r[3] == "open" else r for r in rejects if r[3] != "open" or receipts.get(source) == read_to]
        for i, (_, number, record, _) in enumerate(records):
            count = record.split(",")[10]
            if i == 0 and record != schemas.CSV_HEADER:
                out.append((source, number, record, "bad_header"))
            elif i and count not in schemas.MISSING_TOKENS and not re.fullmatch(r"[+-]?[0-9]+(\.0+)?", count):
                out.append((source, number, record, "bad_count"))
    return sorted(out)


def receive(spark, root, batches):
    """Batches of lines and receipts, written one after another; the ones with a repeated number are run again."""
    write = received_lines.write_batch(root)
    for number, (lines, receipts) in batches:
        write(received_lines.feed(spark.createDataFrame(lines, LINES), spark.createDataFrame(receipts, RECEIPTS)), number)
    return sorted(map(tuple, received_lines.refused_lines(spark, root).collect()))


def test_arriving_lines_in_any_order(spark, scratch):
    d = table_dir("odd")
    lines = [tuple(r) for r in spark.read.parquet(f"{d}/arriving_lines.parquet").select("source_file", "line_no", "line").collect()]
    receipts = [tuple(r) for r in spark.read.parquet(f"{d}/file_receipts.parquet").select("source_file", "line_count").collect()]
    want = refusals(lines, dict(receipts))
    assert want
    random.Random(4).shuffle(lines)
    third = len(lines) // 3
    first, second, last = (lines[:third], receipts[::2]), (lines[third - 50:2 * third], []), (lines[2 * third:], receipts[1::2])
    # The second batch is stopped once and run again under its number.
    assert receive(spark, f"{scratch}/arriving", [(0, first), (1, second), (1, second), (2, last)]) == want


def test_receipts_decide_about_open_records(spark, scratch):
    """Made-up files that break off in a record, with receipts before, after and inside it."""
    body = [schemas.CSV_HEADER, GOOD, "2019 Q2,S1,", "2019-05-01,", "a,b,c,d,e,f,g,h,i,j,k,l", "Dry,07:00,"]
    lines = [(f"{name}.csv", n, text) for name in ("late", "none", "short", "more", "gap") for n, text in enumerate(body, 1) if name != "gap" or n != 2]
    root = f"{scratch}/open_records"
    assert receive(spark, root, [(0, (lines, []))]) == refusals(lines, {})
    # One file ends where its lines end, one ended before its open record did, one goes on, one lacks a line.
    receipts = {"late.csv": 6, "short.csv": 3, "more.csv": 8, "gap.csv": 6}
    got = receive(spark, root, [(1, ([], list(receipts.items())))])
    assert got == refusals(lines, receipts)
    assert ("late.csv", 3, "2019 Q2,S1,2019-05-01,Dry,07:00,", "incomplete_record") in got and ("short.csv", 3, "2019 Q2,S1,", "incomplete_record") in got
    rest = [("more.csv", 7, "Weekday,A,N,Road,Cycles,x"), ("more.csv", 8, "tail"), ("gap.csv", 2, GOOD), ("late.csv", 7, "beyond the end")]
    got = receive(spark, root, [(2, (rest, []))])
    assert got == refusals(lines + rest, receipts)
    assert {r[3] for r in got if r[0] == "more.csv"} == {"too_many_fields", "bad_count", "incomplete_record"}
