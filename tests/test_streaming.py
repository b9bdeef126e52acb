"""Continuous jobs: results equal the batch jobs whatever the batching, across stops and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import table_dir
from helpers import same_rows
from pedalflow.plans.models import Models
from pedalflow.sources.tables import TABLE_SCHEMAS
from pedalflow.streaming.received_lines import feed, refused_lines, start_line_stream, typed_rows
from pedalflow.streaming.weekday_flow import current_flows, start_weekday_flow_stream
from pedalflow.plans import ingest, jobs


def test_count_files_stream_restarts(spark, scratch):
    d = table_dir("odd")
    root = f"{scratch}/stream_lines"
    lines = spark.read.parquet(f"{d}/count_lines.parquet")
    listing = spark.read.parquet(f"{d}/listing.parquet")
    receipts = spark.read.parquet(f"{d}/file_receipts.parquet")
    # Lines arrive in four parts, each with lines from all over every file; two come after a restart, and the receipts last.
    parts = lines.withColumn("part", F.pmod(F.xxhash64("line_no"), F.lit(4)))
    receipts.limit(0).write.parquet(f"{root}/file_receipts.parquet")

    def run(chosen):
        for part in chosen:
            parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{root}/count_lines.parquet")
        received = feed(*[jobs._stream_source(spark, root, name, max_files=1) for name in ("count_lines", "file_receipts")])
        start_line_stream(received, f"{root}/out", f"{root}/ckpt", {"availableNow": True}).awaitTermination()

    def batch(rows):
        loads = [(p, ingest.load_counts(spark, rows, listing, p, f"{root}/batch")) for p in ("cycleway", "strategic")]
        typed = [load.rows.withColumn("programme", F.lit(p)) for p, load in loads]
        return typed[0].unionByName(typed[1]), loads[0][1].quarantine.unionByName(loads[1][1].quarantine)

    def same(got, want):
        ok, why = same_rows(got.collect(), want.select(*got.columns).collect())
        assert ok, why

    run([0, 1])
    # Files have gaps so far; their whole records count already.
    same(typed_rows(spark, f"{root}/out", listing), batch(parts.where("part < 2").drop("part"))[0])
    run([2, 3])
    run([])
    receipts.coalesce(1).write.mode("append").parquet(f"{root}/file_receipts.parquet")
    run([])
    typed, refused = batch(lines)
    got = typed_rows(spark, f"{root}/out", listing)
    assert got.count() > 0
    same(got, typed)
    same(refused_lines(spark, f"{root}/out").join(refused.select("source_file").distinct(), "source_file", "left_semi"), refused)


def test_streams_read_tables_kept_as_folders(spark, scratch):
    d, folder = table_dir("sf0.001"), f"{scratch}/folder_tables"
    for name in ("count_lines", "file_receipts", "listing", "strategic_counts", "cycleway_counts", "sites"):
        spark.read.parquet(f"{d}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (jobs.stream_count_files, jobs.stream_weekday_flow):
        rows = job(spark, folder).collect()
        assert rows
        ok, why = same_rows(rows, job(spark, d).collect())
        assert ok, why


def test_weekday_flow_stream_retracts_republished_files(spark, scratch):
    d = table_dir("sf0.001")
    root = f"{scratch}/stream_flows"
    counts = None
    for p in ("strategic", "cycleway"):
        part = spark.read.parquet(f"{d}/{p}_counts.parquet").withColumn("programme", F.lit(p))
        counts = part if counts is None else counts.unionByName(part)
    # Land the input in published_at order, one file version per batch.
    versions = sorted({(r[0], r[1]) for r in counts.select("source_file", "published_at").distinct().collect()},
                      key=lambda v: v[1])
    chunks = [versions[i::3] for i in range(3)]
    schema = TABLE_SCHEMAS["strategic_counts"] + ", programme string"
    for i, chunk in enumerate(sorted(chunks, key=lambda c: min(v[1] for v in c))):
        keys = spark.createDataFrame(chunk, "source_file string, published_at timestamp")
        counts.join(keys, ["source_file", "published_at"], "left_semi").coalesce(1).write.parquet(
            f"{root}/in/batch{i}")
    # A made-up republication of one file, newer than everything: it replaces that file's rows.
    first_file = versions[0][0]
    newer = (counts.filter(F.col("source_file") == first_file)
             .withColumn("published_at", F.lit(dt.datetime(2030, 1, 1)))
             .withColumn("count", F.col("count") * 2))
    newer.coalesce(1).write.parquet(f"{root}/in/batch9")

    def run():
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(f"{root}/in"))
        start_weekday_flow_stream(stream, f"{root}/state", f"{root}/ckpt", {"availableNow": True}).awaitTermination()

    run()
    run()
    models = Models(spark, d, lake_rows=None)
    got = current_flows(spark, f"{root}/state", models.dim_locations)

    from pedalflow.operators import lake, flows, staging
    republished = counts.unionByName(newer.select(*counts.columns))
    current = lake.current_versions(republished)
    m2 = Models(spark, d, lake_rows=current)
    want = (flows.weekday_flow(staging.to_fact(m2.stage_strategic), m2.dim_locations).withColumn("programme", F.lit("strategic"))
            .unionByName(flows.weekday_flow(staging.to_fact(m2.stage_cycleway), m2.dim_locations)
                         .withColumn("programme", F.lit("cycleway"))))
    ok, why = same_rows(got.collect(), want.select(*got.columns).collect())
    assert ok, why
