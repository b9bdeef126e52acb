"""Loading jobs: raw count lines into the typed lake, the site register, merges and stored models.

Every job writes under one folder (`root`, see `pedalflow.sources.storage`):

    root/landed/<programme>/<load>      typed count rows, one partition per source file
    root/quarantine/<programme>/<load>  rejected lines and records, one partition per source file
    root/quality/<programme>/<load>     per-file quality profile, one partition per source file
    root/register                the loaded site register
    root/lake                    the count lake, one partition per source file and version
    root/lake_versions           the versions that the lake holds
    root/models/<model>          stored models (dimensions and wide facts)
    root/seeds/clean_group_lengths  the cleaned length lookup as a header CSV

Nothing that a result was returned from is overwritten: every load has a folder
of its own, and a lake partition is named by the version's content. A load that
yields no rows for a file leaves none behind from an earlier load, and results
stay readable after later loads.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow import schemas
from pedalflow.operators import lake as lake_ops
from pedalflow.operators import quality, repair, staging
from pedalflow.sources.listing import discover
from pedalflow.sources.sinks import register_path, write_csv_lookup, write_partitioned, write_table
from pedalflow.sources.storage import read_or_none, stored

LANDED_SCHEMA = ("line_no bigint, wave string, site_id string, date date, weather string, time_s int, "
                 "day string, round string, direction string, path string, mode string, count bigint, "
                 "source_file string")
QUARANTINE_SCHEMA = "line_no bigint, text string, reason string, source_file string"
PROFILE_SCHEMA = ("rows_kept bigint, empty_rows bigint, duplicate_rows bigint, invalid_dates bigint, "
                  "missing_path bigint, missing_count bigint, source_file string")
LAKE_SCHEMA = ("programme string, published_at timestamp, wave string, site_id string, date date, "
               "weather string, time_s int, day string, round string, direction string, path string, "
               "mode string, count bigint, source_file string, version string")
VERSION_SCHEMA = "source_file string, version string"
ACCEPTED = ("kept", "empty", "header")  # states of records that are not refused


@dataclass
class LoadResult:
    """What one load produced: typed rows, rejects and the per-file profile."""

    rows: DataFrame
    quarantine: DataFrame
    profile: DataFrame
    files: DataFrame
    table: str


def stage_count_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Repair, header check and parsing of the chosen files' lines, as one stored table of
    (source_file, line_no, text, status, typed columns). status is 'kept', 'empty',
    'header', or the reject reason; only refused lines and records have their text."""
    chosen = lines.join(files.select(F.col("key").alias("source_file")), "source_file", "left_semi")
    records, rejects = repair.repair_lines(chosen)
    text = F.when(~F.col("status").isin(*ACCEPTED), F.col("record")).alias("text")
    typed = repair.typed_records(records).select("source_file", "line_no", text, "status", *schemas.COUNT_COLUMNS)
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.COUNT_SCHEMA.fields]
    refused = rejects.select("source_file", "line_no", "text", F.col("reason").alias("status"), *nulls)
    return stored(typed.unionByName(refused))


def load_counts(spark: SparkSession, lines: DataFrame, listing: DataFrame, programme: str,
                root: str) -> LoadResult:
    """Load the programme's published count files from raw lines into the lake.

    Fails when discovery finds no file. Writes typed rows, quarantine and the
    quality profile, each partitioned by source file, and registers the landed
    folder as `landed_<programme>_counts`.
    """
    files = discover(listing, programme)
    staged = stage_count_lines(lines, files)

    kept = staged.filter(F.col("status") == "kept").select("source_file", "line_no", *schemas.COUNT_COLUMNS)
    refused = (staged.filter(~F.col("status").isin(*ACCEPTED))
               .select("source_file", "line_no", "text", F.col("status").alias("reason")))
    present = lines.select("source_file").distinct().join(
        files.select(F.col("key").alias("source_file")), "source_file", "left_semi")
    profile = repair.quality_profile(staged, present)

    load = uuid.uuid4().hex
    landed_path, quarantine_path, profile_path = (
        f"{root}/{kind}/{programme}/{load}" for kind in ("landed", "quarantine", "quality"))
    write_partitioned(kept, landed_path)
    write_partitioned(refused, quarantine_path)
    write_partitioned(profile, profile_path)

    table = f"landed_{programme}_counts"
    rows = register_path(spark, table, landed_path, LANDED_SCHEMA).select("source_file", "line_no", *schemas.COUNT_COLUMNS)
    quarantine = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).select(*repair.REJECT_COLUMNS)
    prof = spark.read.schema(PROFILE_SCHEMA).parquet(profile_path).select(
        "source_file", "rows_kept", "empty_rows", "duplicate_rows", "invalid_dates", "missing_path", "missing_count")
    return LoadResult(rows, quarantine, prof, files, table)


def loaded_as_lake_rows(result: LoadResult, programme: str) -> DataFrame:
    """Loaded rows in lake form: programme and published_at (the listing's last_modified)."""
    published = result.files.select(F.col("key").alias("source_file"), F.col("last_modified").alias("published_at"))
    return (result.rows.join(published, "source_file")
            .withColumn("programme", F.lit(programme))
            .select(*lake_ops.LAKE_COLUMNS))


def store_lake(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Keep lake rows under root/lake and return them from there.

    A file's version is named by its publication time, row count and row hashes. Versions that the lake holds
    already are not written again, a changed file gets a partition of its own, and only the versions of `rows`
    are returned. Running it again with the same rows writes nothing.
    """
    path, known = f"{root}/lake", f"{root}/lake_versions"
    contents = lake_ops.contents("programme", *schemas.COUNT_COLUMNS)
    versions = stored(rows.groupBy("source_file", "published_at").agg(
        F.concat_ws("_", F.unix_micros("published_at"), contents).alias("version")))
    held = read_or_none(spark, known, VERSION_SCHEMA)
    new = versions if held is None else versions.join(held, ["source_file", "version"], "left_anti")
    new = stored(new)
    if not new.isEmpty():
        write_partitioned(rows.join(new, ["source_file", "published_at"]), path, ["source_file", "version"])
        new.select("source_file", "version").write.mode("append").parquet(known)
    lake = read_or_none(spark, path, LAKE_SCHEMA)
    if lake is None:
        return rows
    return lake.join(versions.select("source_file", "version"), ["source_file", "version"], "left_semi").select(*lake_ops.LAKE_COLUMNS)


def merge_into_lake(spark: SparkSession, current: DataFrame, incoming: DataFrame, root: str) -> DataFrame:
    """Merge newly loaded files with the current lake, per file by publication time, and store the result."""
    return store_lake(spark, lake_ops.merge_files(current, incoming), root)


def load_register(spark: SparkSession, sites: DataFrame, root: str) -> DataFrame:
    """Load the site register (first row per site), store it and register it as `site_register`."""
    path = f"{root}/register"
    write_table(staging.ingest_site_register(sites), path)
    return register_path(spark, "site_register", path).select(*schemas.SITE_COLUMNS)


def store_model(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Store a model as a table (Parquet under root/models) and register it by name."""
    path = f"{root}/models/{name}"
    write_table(df, path)
    return register_path(spark, name, path)


def store_seed(df: DataFrame, root: str, name: str) -> None:
    """Store a lookup as a header CSV under root/seeds."""
    write_csv_lookup(df, f"{root}/seeds/{name}")


def run_data_tests(change: DataFrame) -> DataFrame:
    """Data tests on the change model; raises when one fails."""
    return quality.assert_data_tests(quality.data_tests(change))
