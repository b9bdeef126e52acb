"""Loading of count files whose publisher renamed or reordered the columns.

A column is recognised by the end of its name, whatever its case, spaces and punctuation: 'Survey round' is Round. A
file is loaded if its eleven names are the eleven known columns in any order, and goes to quarantine otherwise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow import schemas
from pedalflow.operators import repair
from pedalflow.plans.ingest import LANDED_SCHEMA
from pedalflow.plans.strict import complete_lines, received_files
from pedalflow.sources.sinks import write_partitioned
from pedalflow.sources.storage import cut_lineage, stored


def column_places(header: Column) -> Column:
    """Where each known column stands in a header line, counted from 0; NULL unless each is there exactly once."""
    names = F.transform(F.split(header, ",", -1), lambda name: F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", "")))
    known = F.array(*[F.lit(name.lower()) for name in schemas.CSV_HEADER.split(",")])
    fits = F.transform(known, lambda column: F.filter(F.transform(names, lambda name, i: F.when(F.endswith(name, column), i)), lambda i: i.isNotNull()))
    return F.when((F.size(names) == schemas.CSV_FIELDS) & F.forall(fits, lambda at: F.size(at) == 1), F.flatten(fits))


def load_changed_layouts(lines: DataFrame, receipts: DataFrame, root: str) -> DataFrame:
    """Land the rows of complete files with a header other than the expected one, and return them as landed.

    To quarantine go files with unknown columns, records with a bad count, and lines that make no record.
    """
    files = stored(received_files(lines, receipts))
    records, rejects = repair.repair_lines(complete_lines(lines, files))
    records = cut_lineage(records)
    first = records.groupBy("source_file").agg(F.min_by("record", "line_no").alias("header"), F.min("line_no").alias("header_line"))
    layouts = stored(first.where(F.col("header") != schemas.CSV_HEADER).select("source_file", "header_line", column_places(F.col("header")).alias("places")))

    found = records.join(layouts, "source_file")
    fields = found.where("places is not null and line_no > header_line").withColumn("fields", F.split("record", ",", -1))
    fields = fields.withColumn("parts", F.transform("places", lambda at: F.get(F.col("fields"), at)))
    parsed = repair.parse_records(fields, parts=F.col("parts"))

    refused = [
        found.where("places is null").select("source_file", "line_no", F.col("record").alias("text"), F.lit("unknown_layout").alias("reason")),
        parsed.where("status = 'bad_count'").select("source_file", "line_no", F.col("record").alias("text"), F.lit("bad_count").alias("reason")),
    ]
    load = uuid.uuid4().hex
    landed = f"{root}/landed/layouts/{load}"
    write_partitioned(parsed.where("status = 'kept'").select("source_file", "line_no", *schemas.COUNT_COLUMNS), landed)
    write_partitioned(rejects.join(layouts, "source_file", "left_semi").select(*repair.REJECT_COLUMNS).union(refused[0]).union(refused[1]),
                      f"{root}/quarantine/layouts/{load}")
    return lines.sparkSession.read.schema(LANDED_SCHEMA).parquet(landed).select("source_file", "line_no", *schemas.COUNT_COLUMNS)
