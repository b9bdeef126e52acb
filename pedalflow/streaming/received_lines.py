"""Continuous load of count files from lines and receipts that arrive in any order.

A file is read as far as its lines are there without a gap, and no further than the number of lines that its receipt
names. Each micro-batch repairs and parses only what is new of the files that it touches: it starts again behind the
last line that is settled, where no record is open. A record that is still open at the end waits, with its lines, for
more; once the file is finished, it is refused. So what is known of a file is one small row, and everything else follows
from the lines kept in the store.

All that a batch writes is filed under its id, and it reads only what earlier batches wrote. A batch that is run again
after a stop therefore replaces its own rows, which together with the stream's checkpoint loses and repeats nothing. If
a receipt says that a file ended earlier than it was read, the file is read again from its start, and its rows get a new
version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow import schemas
from pedalflow.operators import repair
from pedalflow.sources.listing import cycleway_keys, strategic_keys
from pedalflow.sources.sinks import write_part, write_partitioned
from pedalflow.sources.storage import read_or_none, stored

# Parts that files are filed in by their names; a batch reads only the parts of its own files.
BUCKETS = 64
LINES_SCHEMA = "source_file string, line_no bigint, line string, bucket int, batch_id bigint"
# What is known of a file: its receipt, the last line without a gap before it, the last settled line, the line of its
# header, and the first batch with a line that is not settled (`waiting` of them).
FILES_SCHEMA = ("source_file string, bucket int, line_count bigint, read_to bigint, settled bigint, header_line bigint, "
                "oldest bigint, waiting bigint, version int, batch_id bigint")
STAGED_SCHEMA = ("source_file string, version int, line_no bigint, text string, status string, wave string, site_id string, "
                 "date date, weather string, time_s int, day string, round string, direction string, path string, mode string, "
                 "count bigint, batch_id bigint")
OPEN, HEADER = "open_record", "header"


def feed(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Lines (source_file, line_no, line) and receipts (source_file, line_count) as one stream."""
    none = F.lit(None)
    return lines.select("source_file", "line_no", "line", none.cast("bigint").alias("line_count")).unionByName(
        receipts.select("source_file", none.cast("bigint").alias("line_no"), none.cast("string").alias("line"), "line_count"))


def _known_files(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The newest row of each file, from batches before the given one."""
    files = read_or_none(spark, f"{root}/files", FILES_SCHEMA)
    if files is None:
        return spark.createDataFrame([], FILES_SCHEMA)
    if before is not None:
        files = files.where(F.col("batch_id") < before)
    return files.groupBy("source_file").agg(F.max_by(F.struct(*files.columns), "batch_id").alias("f")).select("f.*")


def _unsettled_lines(spark: SparkSession, root: str, files: DataFrame, upto: int | None = None) -> DataFrame:
    """Lines behind the settled ones of the given files, each once, with the batch that brought them first."""
    lines = read_or_none(spark, f"{root}/lines", LINES_SCHEMA)
    parts = files.groupBy("bucket").agg(F.min("oldest").alias("oldest")).collect()  # one row for each bucket at most
    if lines is None or not parts:
        return spark.createDataFrame([], LINES_SCHEMA).drop("bucket")
    wanted = reduce(lambda a, b: a | b, [(F.col("bucket") == p.bucket) & (F.col("batch_id") >= p.oldest) for p in parts])
    if upto is not None:
        wanted = wanted & (F.col("batch_id") <= upto)
    open_part = (F.col("line_no") > F.col("settled")) & (F.col("line_no") <= F.coalesce("line_count", "line_no"))
    return (lines.where(wanted).drop("bucket").join(files.select("source_file", "settled", "line_count"), "source_file").where(open_part)
            .groupBy("source_file", "line_no").agg(F.first("line").alias("line"), F.min("batch_id").alias("batch_id")))


def _read_to(lines: DataFrame, files: DataFrame) -> DataFrame:
    """(source_file, read_to): the last line before the first missing one. A missing number follows a line that is there."""
    there = lines.select("source_file", "line_no", F.lit(1).alias("there"))
    after = lines.select("source_file", F.col("line_no") + 1, F.lit(0)).union(files.select("source_file", F.col("settled") + 1, F.lit(0)))
    missing = there.union(after).groupBy("source_file", "line_no").agg(F.max("there").alias("there")).where("there = 0")
    return missing.groupBy("source_file").agg((F.min("line_no") - 1).alias("read_to"))


def _outcomes(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every record and refused line with its status, from lines that begin where no record is open.

    The status is that of the batch load, `header` for a right header, or `open_record` for a record that the lines break off in.
    """
    records, rejects = repair.repair_lines(lines, unfinished=OPEN)
    first = records.groupBy("source_file").agg(F.min("line_no").alias("first"))
    heads = stored(files.select("source_file", "header_line").join(first, "source_file")
                   .select("source_file", F.coalesce("header_line", "first").alias("header_line")))
    tagged = records.join(heads, "source_file")
    typed = repair.parse_records(tagged.where("line_no > header_line")).select(
        "source_file", "line_no", F.col("record").alias("text"), "status", *schemas.COUNT_COLUMNS)
    verdict = F.when(F.col("record") == schemas.CSV_HEADER, HEADER).otherwise("bad_header")
    refused = tagged.where("line_no = header_line").select("source_file", "line_no", F.col("record").alias("text"), verdict.alias("reason")).union(
        rejects.select(*repair.REJECT_COLUMNS))
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.COUNT_SCHEMA.fields]
    return typed.union(refused.select("source_file", "line_no", "text", "reason", *nulls))


def write_batch(root: str):
    """foreachBatch function: file the batch's lines and receipts and read the files that they belong to further."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, this = batch.sparkSession, F.lit(batch_id).cast("bigint").alias("batch_id")
        batch = batch.withColumn("bucket", F.pmod(F.xxhash64("source_file"), F.lit(BUCKETS)).cast("int"))
        write_partitioned(batch.where("line_no is not null").select("source_file", "line_no", "line", "bucket", this), f"{root}/lines", ["bucket", "batch_id"])

        touched = batch.groupBy("source_file", "bucket").agg(F.max("line_count").alias("receipt"))
        before = _known_files(spark, root, batch_id).drop("bucket", "batch_id", "waiting")
        files = touched.join(before, "source_file", "left").withColumn("line_count", F.coalesce("receipt", "line_count")).drop("receipt")
        over = F.coalesce(F.col("line_count") < F.col("read_to"), F.lit(False))
        start = {c: F.when(over, 0).otherwise(F.coalesce(c, F.lit(0))).cast("bigint") for c in ("read_to", "settled")}
        start |= {"oldest": F.when(over, 0).otherwise(F.coalesce("oldest", F.lit(batch_id))).cast("bigint"), "header_line": F.when(~over, F.col("header_line")),
                  "version": (F.coalesce("version", F.lit(0)) + over.cast("int")).cast("int")}
        files = stored(files.select("source_file", "bucket", "line_count", *[value.alias(name) for name, value in start.items()]))

        lines = stored(_unsettled_lines(spark, root, files, batch_id))
        now = stored(files.withColumnRenamed("read_to", "read_before").join(_read_to(lines, files), "source_file"))
        body = lines.join(now.select("source_file", "read_to"), "source_file").where("line_no <= read_to").select("source_file", "line_no", "line")
        found = stored(_outcomes(body, files))

        marks = found.groupBy("source_file").agg(F.max(F.when(F.col("status") == OPEN, F.col("line_no"))).alias("open_line"),
                                                 F.min(F.when(F.col("status").isin(HEADER, "bad_header"), F.col("line_no"))).alias("new_header"))
        finished = F.coalesce(F.col("line_count") == F.col("read_to"), F.lit(False))
        now = (now.join(marks, "source_file", "left").withColumn("finished", finished).withColumn("header_line", F.coalesce("header_line", "new_header"))
               .withColumn("settled", F.when(~F.col("finished") & F.col("open_line").isNotNull(), F.col("open_line") - 1).otherwise(F.col("read_to"))))
        now = stored(now)
        # Too wide lines behind an open record were refused when they were first read.
        new = (F.col("status") != "too_many_fields") | (F.col("line_no") > F.col("read_before"))
        status = F.when(F.col("status") == OPEN, "incomplete_record").otherwise(F.col("status"))
        rows = (found.join(now.select("source_file", "version", "read_before", "finished"), "source_file")
                .where(new & (F.col("status") != HEADER) & (F.col("finished") | (F.col("status") != OPEN)))
                .select("source_file", "version", "line_no", "text", status.alias("status"), *schemas.COUNT_COLUMNS, this))
        write_part(rows, f"{root}/staged", "batch_id")
        left = (lines.drop("line").join(now.select("source_file", "settled"), "source_file").where("line_no > settled").groupBy("source_file")
                .agg(F.min("batch_id").alias("first_left"), F.count("*").alias("waiting")))
        known = now.drop("oldest").join(left, "source_file", "left").select(
            "source_file", "bucket", "line_count", "read_to", "settled", "header_line", F.coalesce("first_left", F.lit(batch_id + 1)).alias("oldest"),
            F.coalesce("waiting", F.lit(0)).alias("waiting"), "version", this)
        write_part(known, f"{root}/files", "batch_id")

    return write


def start_line_stream(received: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Start the continuous load of a stream from `feed` into folders under `root`."""
    writer = received.writeStream.foreachBatch(write_batch(root)).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """All outcomes so far, in each file's newest version."""
    staged = read_or_none(spark, f"{root}/staged", STAGED_SCHEMA)
    if staged is None:
        staged = spark.createDataFrame([], STAGED_SCHEMA)
    return staged.join(stored(_known_files(spark, root).select("source_file", "version")), ["source_file", "version"], "left_semi")


def refused_lines(spark: SparkSession, root: str) -> DataFrame:
    """Refused lines and records so far, with the reason. A record that waits for the rest of its file is not among them."""
    return read_outcomes(spark, root).where("status not in ('kept', 'empty')").select("source_file", "line_no", "text", F.col("status").alias("reason"))


def typed_rows(spark: SparkSession, root: str, listing: DataFrame) -> DataFrame:
    """Typed count rows of all listed files so far, with their programme.

    A file may be listed after its lines have arrived. Whole records behind a gap count, too: they are parsed when read.
    """
    columns = ["source_file", "line_no", *schemas.COUNT_COLUMNS]
    rows = read_outcomes(spark, root).where("status = 'kept'").select(*columns)
    waiting = _known_files(spark, root).where("waiting > 0")
    if not waiting.isEmpty():
        waiting = stored(waiting)
        behind = _outcomes(_unsettled_lines(spark, root, waiting).select("source_file", "line_no", "line"), waiting)
        rows = rows.union(behind.where("status = 'kept'").select(*columns))
    files = (cycleway_keys(listing).select(F.col("key").alias("source_file"), F.lit("cycleway").alias("programme"))
             .union(strategic_keys(listing).select("key", F.lit("strategic"))))
    return rows.join(files, "source_file").select("programme", *columns)
