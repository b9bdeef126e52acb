"""The count lake: current file versions, merges of new files, duplicates and version diffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow import schemas
from pedalflow.sources.storage import stored

LAKE_COLUMNS = ["programme", "source_file", "published_at", *schemas.COUNT_COLUMNS]


def contents(*columns: str) -> Column:
    """Aggregate that names the rows of a group by their number and hashes, whatever their order."""
    row = F.xxhash64(*columns)
    # Sums of signed half hashes fit a bigint, which is much faster to sum than a decimal.
    return F.concat_ws("_", F.count("*"), F.sum(F.shiftright(row, 32)), F.sum(F.shiftright(F.shiftleft(row, 32), 32)))


def current_versions(counts: DataFrame) -> DataFrame:
    """Rows of each source file's latest published version; older versions vanish entirely.

    The latest version per file is found by a grouped max and kept as a small
    table, so Spark knows its size and broadcasts it: the count rows are
    filtered where they are read and never shuffled by file.
    """
    latest = stored(counts.groupBy("source_file").agg(F.max("published_at").alias("published_at")))
    return counts.join(latest, ["source_file", "published_at"], "left_semi").select(*LAKE_COLUMNS)


def merge_files(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per source file, the rows of whichever side was published later (incoming wins a tie).

    Files present on only one side are kept whole. Both inputs carry the lake
    columns; the decision is taken on one small row per file and side.
    """
    old_v = existing.groupBy("source_file").agg(F.max("published_at").alias("old_at"))
    new_v = incoming.groupBy("source_file").agg(F.max("published_at").alias("new_at"))
    versions = stored(old_v.join(new_v, "source_file", "full"))
    take_new = versions.filter(F.col("new_at").isNotNull() & (F.col("old_at").isNull() | (F.col("new_at") >= F.col("old_at"))))
    take_old = versions.filter(F.col("old_at").isNotNull() & (F.col("new_at").isNull() | (F.col("new_at") < F.col("old_at"))))
    kept_old = existing.join(take_old.select("source_file"), "source_file", "left_semi")
    kept_new = incoming.join(take_new.select("source_file"), "source_file", "left_semi")
    return kept_old.select(*LAKE_COLUMNS).unionByName(kept_new.select(*LAKE_COLUMNS))


def dedup_observations(lake: DataFrame) -> DataFrame:
    """Distinct count rows (programme plus the eleven data columns) with their number of copies.

    A plain grouped count: partial aggregation collapses copies before the
    shuffle, and NULLs group together as equal values.
    """
    keys = ["programme", *schemas.COUNT_COLUMNS]
    return lake.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).select(*keys, "copies")


def duplicate_count_rows(lake: DataFrame) -> DataFrame:
    """Per programme and file: rows, and rows beyond the first copy of each distinct row."""
    per_row = (lake.groupBy("programme", "source_file", *schemas.COUNT_COLUMNS)
               .agg(F.count(F.lit(1)).alias("n")))
    return (per_row.groupBy("programme", "source_file")
            .agg(F.sum("n").alias("rows"), (F.sum("n") - F.count(F.lit(1))).alias("extra_copies")))


def file_version_changes(counts: DataFrame) -> DataFrame:
    """Newest against previous version of every republished file, as multisets of data rows."""
    versions = counts.groupBy("source_file", "published_at").agg(F.count(F.lit(1)).alias("n"))
    ranked = versions.groupBy("source_file").agg(
        F.max_by(F.struct("published_at", "n"), "published_at").alias("new"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    # The version before the newest: the greatest published_at below it.
    prev = (versions.join(ranked.select("source_file", F.col("new.published_at").alias("new_at"),
                                        "n_versions"), "source_file")
            .filter((F.col("n_versions") >= 2) & (F.col("published_at") < F.col("new_at")))
            .groupBy("source_file", "new_at")
            .agg(F.max_by(F.struct("published_at", "n"), "published_at").alias("old")))
    pairs = stored(prev.select("source_file", F.col("old.published_at").alias("old_at"), "new_at"))
    tagged = (counts.join(pairs, "source_file")
              .filter((F.col("published_at") == F.col("old_at")) | (F.col("published_at") == F.col("new_at")))
              .withColumn("is_new", F.col("published_at") == F.col("new_at")))
    per_row = (tagged.groupBy("source_file", "old_at", "new_at", *schemas.COUNT_COLUMNS)
               .agg(F.count_if("is_new").alias("c_new"), F.count_if(~F.col("is_new")).alias("c_old")))
    return (per_row.groupBy("source_file", "old_at", "new_at")
            .agg(F.sum("c_old").alias("rows_old"), F.sum("c_new").alias("rows_new"),
                 F.sum(F.greatest(F.col("c_new") - F.col("c_old"), F.lit(0))).alias("only_in_new"),
                 F.sum(F.greatest(F.col("c_old") - F.col("c_new"), F.lit(0))).alias("only_in_old"))
            .select("source_file", F.col("old_at").alias("old_published_at"),
                    F.col("new_at").alias("new_published_at"), "rows_old", "rows_new",
                    "only_in_new", "only_in_old"))
