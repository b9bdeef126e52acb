"""Continuously maintained average weekday flows, with republished files retracting old rows.

Count rows stream in (both programmes). Each micro-batch is reduced to partial
sums per (programme, source file, published version, site, wave, round,
direction) plus the list of file versions it carried, and both are written
under the batch id with overwrite. A replayed batch therefore rewrites the
same files, which makes the sink idempotent and the job exactly-once together
with the stream checkpoint.

The current flows are a batch query over these partials: per source file only
the newest version counts (an older version's sums simply drop out, even when
the new version has fewer rows), partial sums add up to daily totals per
round, and the mean over rounds gives the flow, with the site attributes
joined at the end. The partials are small: one row per file version and
survey unit, not per 15-minute count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow import schemas
from pedalflow.functions import wave_year
from pedalflow.operators.flows import FLOW_ATTRIBUTES, FLOW_COLUMNS, weekday_window

PARTIAL_KEYS = ["programme", "source_file", "published_at", "site_id", "wave", "round", "direction"]
PARTIAL_SCHEMA = ("programme string, source_file string, published_at timestamp, site_id string, wave string, "
                  "round string, direction string, total bigint, batch_id bigint")
VERSION_SCHEMA = "programme string, source_file string, published_at timestamp, batch_id bigint"


def staged_rows(rows: DataFrame) -> DataFrame:
    """Rows that count towards flows: a count, an allowed mode, weekday daytime."""
    ok_mode = F.col("mode").isNotNull() & (
        ((F.col("programme") == "strategic") & (F.col("mode") != schemas.PEDESTRIANS))
        | ((F.col("programme") == "cycleway") & ~F.col("mode").isin(schemas.MOTOR_MODES)))
    return weekday_window(rows.filter(F.col("count").isNotNull() & ok_mode))


def batch_partials(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(partial sums, file versions) of one batch of count rows."""
    partials = staged_rows(rows).groupBy(*PARTIAL_KEYS).agg(F.sum("count").alias("total"))
    versions = rows.select("programme", "source_file", "published_at").distinct()
    return partials, versions


def write_batch(root: str):
    """foreachBatch function writing a batch's partials and versions under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        partials, versions = batch_partials(batch)
        for name, df in (("partials", partials), ("versions", versions)):
            (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{root}/{name}"))
    return write


def current_flows(spark: SparkSession, root: str, locations: DataFrame) -> DataFrame:
    """Average weekday flows from the partials of each file's newest version."""
    partials = spark.read.schema(PARTIAL_SCHEMA).parquet(f"{root}/partials")
    versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{root}/versions")
    newest = versions.groupBy("source_file").agg(F.max("published_at").alias("published_at"))
    live = partials.join(newest, ["source_file", "published_at"], "left_semi")
    totals = live.groupBy("programme", "site_id", "wave", "round", "direction").agg(
        F.sum("total").alias("daily_total"))
    wide = totals.join(locations.select("site_id", *FLOW_ATTRIBUTES), "site_id", "left")
    flows = (wide.groupBy("programme", "site_id", "wave", "direction", *FLOW_ATTRIBUTES)
             .agg(F.avg("daily_total").alias("avg_weekday_daily_flow")))
    return flows.select("programme", wave_year("wave").alias("year"), *FLOW_COLUMNS[1:])


def start_weekday_flow_stream(counts: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Start the continuous job over a stream of count rows with a programme column."""
    writer = (counts.writeStream.foreachBatch(write_batch(root))
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
