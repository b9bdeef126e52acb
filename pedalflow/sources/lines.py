"""Raw text files as numbered physical lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.sources.storage import stored


def read_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """(source_file, line_no, line) for every physical line of the text files at `path`.

    Large files are read by several tasks, each with a split of its own. The lines of every split are counted first, and
    a line's 1-based number is its place in its split after the lines of the splits before. `source_file` is the file
    path relative to `root` when given. A final line break does not start an extra line, and an empty file has no line.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("start"),
        F.regexp_replace("value", r"\r\z", "").alias("line"), F.monotonically_increasing_id().alias("row"))
    earlier = Window.partitionBy("file_path").orderBy("start")
    splits = raw.groupBy("file_path", "start").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    splits = stored(splits.select("file_path", "start", (F.sum("n").over(earlier) - F.col("n") - F.col("first") + 1).alias("shift")))
    name = F.url_decode(F.regexp_replace("file_path", r"\+", "%2B"))
    if root is not None:
        # The scanned path carries a scheme ("file:", "hdfs://host"), the root may not.
        prefix = root.split(":", 1)[-1].lstrip("/").rstrip("/") + "/"
        at = F.instr(name, prefix)
        name = F.when(at > 0, name.substr(at + F.lit(len(prefix)), F.lit(1 << 30))).otherwise(name)
    return raw.join(splits, ["file_path", "start"]).select(name.alias("source_file"), (F.col("row") + F.col("shift")).alias("line_no"), "line")
