"""Strict loading: a count file lands whole, or nothing of it does.

A file is loaded once its receipt is met, that is, when all the lines that the receipt names are there. A wrong
header or a single count that is not a number then refuses the file. Lines that are too wide and records that break off
are set aside and refuse nothing, as in the tolerant load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow import schemas
from pedalflow.operators import repair
from pedalflow.plans.ingest import LANDED_SCHEMA
from pedalflow.sources.sinks import write_partitioned
from pedalflow.sources.storage import stored


def received_files(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per file of the lines: line_count of its receipt, and whether all these lines are there (`complete`)."""
    numbers = lines.select("source_file", "line_no").distinct().join(receipts.select("source_file", "line_count"), "source_file", "left")
    there = F.count_if(F.col("line_no").between(1, F.col("line_count")))
    return numbers.groupBy("source_file").agg(F.max("line_count").alias("line_count"), there.alias("there")).select(
        "source_file", "line_count", F.coalesce(F.col("there") == F.col("line_count"), F.lit(False)).alias("complete"))


def complete_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines that the receipts of complete files name, each once; `files` as from `received_files`."""
    whole = lines.join(files.where("complete"), "source_file").where("line_no between 1 and line_count")
    return whole.dropDuplicates(["source_file", "line_no"]).select("source_file", "line_no", "line")


def load_whole_files(lines: DataFrame, receipts: DataFrame, root: str) -> DataFrame:
    """Load complete and faultless files into a folder of their own, and report on every file.

    Returns source_file, status ('waiting', 'refused' or 'loaded'), the first line that refuses the file, the landed
    rows and the sum of their counts, measured in what was written. Refused lines of loaded files go to quarantine.
    """
    spark = lines.sparkSession
    files = stored(received_files(lines, receipts))
    records, rejects = repair.repair_lines(complete_lines(lines, files))
    parsed = stored(repair.typed_records(records).drop("record"))

    fault = F.col("status").isin("bad_header", "bad_count")
    headed = parsed.groupBy("source_file").agg(F.min(F.when(fault, F.col("line_no"))).alias("error_line_no"), F.lit(True).alias("headed"))
    status = (F.when(~F.col("complete"), "waiting").when(F.col("headed").isNull() | F.col("error_line_no").isNotNull(), "refused")
              .otherwise("loaded"))
    verdicts = stored(files.join(headed, "source_file", "left")
                      .select("source_file", status.alias("status"), "error_line_no"))

    loaded = verdicts.where("status = 'loaded'").select("source_file")
    load = uuid.uuid4().hex
    landed = f"{root}/landed/strict/{load}"
    write_partitioned(parsed.where("status = 'kept'").join(loaded, "source_file", "left_semi").select("source_file", "line_no", *schemas.COUNT_COLUMNS), landed)
    write_partitioned(rejects.join(loaded, "source_file", "left_semi").select(*repair.REJECT_COLUMNS), f"{root}/quarantine/strict/{load}")

    sums = spark.read.schema(LANDED_SCHEMA).parquet(landed).groupBy("source_file").agg(F.count("*").alias("rows"), F.sum("count").alias("total_count"))
    none = F.lit(0).cast("bigint")
    return verdicts.join(sums, "source_file", "left").select(
        "source_file", "status", "error_line_no", F.coalesce("rows", none).alias("rows"), F.coalesce("total_count", none).alias("total_count"))
