"""Loading files into the lake: discovery, landed objects per file, reruns, quarantine,
quality profile, merging and the model build."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pedalflow.plans import ingest
from pedalflow.sources.listing import NoFilesFound, discover

HEADER = "Wave,SiteID,Date,Weather,Time,Day,Round,Direction,Path,Mode,Count"
T0 = dt.datetime(2024, 10, 1, 12, 0, 0)

# Made-up count files: a clean file, a damaged one (split record, wide line,
# bad count, empty record, duplicate), and a file with a wrong header.
FILES = {
    "p/2024 W1 spring-Set0001-Cycleways.csv": [
        HEADER,
        "2024 W1 spring,S1,2024-04-02,Dry,08:00,Weekday,A,North,Track,Private cycles,5",
        "2024 W1 spring,S1,2024-04-02,Dry,08:15,Weekday,A,North,Track,Private cycles,7.0",
    ],
    "p/2024 W1 spring-Set0002-Cycleways.csv": [
        "\ufeff" + HEADER,
        "2024 W1 spring,S2,02/04/2024,Dry,08:00,",
        "Weekday,A,North,Track,Cars,3",
        "2024 W1 spring,S2,02/04/2024,\"Dry, windy\",08:00,Weekday,A,North,Track,Cars,3",
        "2024 W1 spring,S2,02/04/2024,Dry,08:30,Weekday,A,North,Track,Cars,twelve",
        ",,,,,,,,,,",
        "2024 W1 spring,S2,TBC,Dry,08:45,Weekday,A,North,NA,Cars,N/A",
        "2024 W1 spring,S2,TBC,Dry,08:45,Weekday,A,North,NA,Cars,N/A",
        "",
    ],
    "p/2024 W1 spring-Inner-Set0003.csv": [
        "wave,site,date",
        "2024 W1 spring,S3,2024-04-03,Dry,09:00,Weekday,A,South,Road,Private cycles,4",
    ],
}


def lines_df(spark, files=FILES):
    rows = [(name, i, text) for name, lines in files.items() for i, text in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def listing_df(spark, when=T0):
    keys = list(FILES) + ["p/notes about spring.pdf", "p/2024 W2 autumn-Inner.csv"]
    return spark.createDataFrame([(k, when, 1, "e", "STANDARD", 0) for k in keys],
                                 "key string, last_modified timestamp, size_bytes bigint, etag string, "
                                 "storage_class string, page int")


def parquet_objects(path):
    return sorted(os.path.relpath(os.path.join(d, f), path)
                  for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet"))


def test_discovery_rules(spark):
    listing = listing_df(spark)
    cyc = {r["key"]: r["object_name"] for r in discover(listing, "cycleway").collect()}
    assert cyc == {"p/2024 W1 spring-Set0001-Cycleways.csv": "2024 W1 spring-Set0001-Cycleways.parquet",
                   "p/2024 W1 spring-Set0002-Cycleways.csv": "2024 W1 spring-Set0002-Cycleways.parquet"}
    strat = {r["key"] for r in discover(listing, "strategic").collect()}
    assert strat == {"p/2024 W1 spring-Inner-Set0003.csv", "p/notes about spring.pdf"}
    with pytest.raises(NoFilesFound):
        discover(listing.filter(F.col("key").contains("autumn")), "cycleway")


def test_load_and_rerun(spark, scratch):
    root = f"{scratch}/load_and_rerun"
    result = ingest.load_counts(spark, lines_df(spark), listing_df(spark), "cycleway", root)
    rows = sorted(tuple(r) for r in result.rows.collect())
    assert [(r[0][-15:], r[1], r[3], r[12]) for r in rows] == [
        ("1-Cycleways.csv", 2, "S1", 5), ("1-Cycleways.csv", 3, "S1", 7),
        ("2-Cycleways.csv", 2, "S2", 3), ("2-Cycleways.csv", 7, "S2", None), ("2-Cycleways.csv", 8, "S2", None)]
    reasons = sorted((r["line_no"], r["reason"]) for r in result.quarantine.collect())
    assert reasons == [(4, "too_many_fields"), (5, "bad_count")]
    profile = {r["source_file"][-15:]: r.asDict() for r in result.profile.collect()}
    p2 = profile["2-Cycleways.csv"]
    assert (p2["rows_kept"], p2["empty_rows"], p2["duplicate_rows"], p2["invalid_dates"],
            p2["missing_path"], p2["missing_count"]) == (3, 1, 1, 2, 2, 2)
    landed = f"{root}/landed/cycleway"
    before = parquet_objects(landed)
    assert {p.split("/")[1] for p in before} == {
        "source_file=p%2F2024 W1 spring-Set0001-Cycleways.csv", "source_file=p%2F2024 W1 spring-Set0002-Cycleways.csv"}

    # A load of only the first file returns that file; the earlier load's result stays readable.
    only_first = {k: v for k, v in FILES.items() if k.endswith("Set0001-Cycleways.csv")}
    again = ingest.load_counts(spark, lines_df(spark, only_first), listing_df(spark), "cycleway", root)
    after = parquet_objects(landed)
    second = [p for p in before if "Set0002" in p]
    assert second == [p for p in after if "Set0002" in p]
    assert sorted(tuple(r) for r in again.rows.collect()) == [r for r in rows if r[0].endswith("Set0001-Cycleways.csv")]
    assert sorted(tuple(r) for r in result.rows.collect()) == rows


def test_corrected_and_spoilt_files(spark, scratch):
    """A file's rows and rejects are those of its latest load alone (the lines are made up for the test)."""
    root, name = f"{scratch}/corrected", next(k for k in FILES if k.endswith("Set0001-Cycleways.csv"))
    good = {name: FILES[name]}
    bad = {name: [FILES[name][0], "spoilt"]}
    for files, n_rows, n_rejects in ((bad, 0, 1), (good, 2, 0), (bad, 0, 1)):
        result = ingest.load_counts(spark, lines_df(spark, files), listing_df(spark), "cycleway", root)
        assert (result.rows.count(), result.quarantine.count()) == (n_rows, n_rejects)


def test_bad_header_quarantined(spark, scratch):
    result = ingest.load_counts(spark, lines_df(spark), listing_df(spark), "strategic", f"{scratch}/header")
    # The short header line is an incomplete record; the first whole record then
    # stands in as the header, does not match it, and is not loaded as data.
    assert sorted((r["line_no"], r["reason"]) for r in result.quarantine.collect()) == [
        (1, "incomplete_record"), (2, "bad_header")]
    assert result.rows.count() == 0


def test_merge_is_idempotent(spark, scratch):
    root = f"{scratch}/merge"
    loaded = ingest.load_counts(spark, lines_df(spark), listing_df(spark), "cycleway", root)
    incoming = ingest.loaded_as_lake_rows(loaded, "cycleway")
    old = incoming.withColumn("published_at", F.lit(dt.datetime(2020, 1, 1))).withColumn("count", F.lit(1).cast("long"))
    kept = old.withColumn("source_file", F.lit("p/older-file.csv"))
    current = old.unionByName(kept)
    def rows_of(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))

    first = rows_of(ingest.merge_into_lake(spark, current, incoming, root))
    second = rows_of(ingest.merge_into_lake(spark, current, incoming, root))
    assert first == second
    files = {r[1] for r in first}
    assert "p/older-file.csv" in files
    merged_counts = {r[-1] for r in first if r[1] != "p/older-file.csv"}
    assert merged_counts == {5, 7, 3, None}
    # Published again in the count tables after the merge: the new version replaces the old rows.
    newer = kept.withColumn("published_at", F.lit(dt.datetime(2031, 1, 1))).limit(1)
    third = rows_of(ingest.merge_into_lake(spark, old.unionByName(newer), incoming, root))
    assert len([r for r in third if r[1] == "p/older-file.csv"]) == 1
