"""History of the weekday flows: what each figure was after every publication of count files.

A file version counts from its publication until the file's next one. Each version adds its sums to the rounds it
covers when it comes and takes them away when it is replaced, so running sums over these few changes give every flow at
every time. The count rows are read once, however many publications there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow import schemas
from pedalflow.operators.flows import weekday_window
from pedalflow.operators.staging import counted_rows
from pedalflow.sources.storage import stored

FLOW_KEYS = ["programme", "site_id", "wave", "direction"]


def _so_far(keys: list[str]) -> tuple[Column, Column]:
    """Running sums of `total` and `n` of each key up to each instant."""
    so_far = Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("total").over(so_far), F.sum("n").over(so_far)


def flow_revisions(counts: DataFrame) -> DataFrame:
    """Each period in which a flow had one value, from `valid_from` until `valid_to` (NULL: still valid).

    `counts` has the rows of all versions of all files of both programmes.
    """
    versions = counts.select("source_file", "published_at").distinct()
    following = F.lead("published_at").over(Window.partitionBy("source_file").orderBy("published_at"))
    versions = stored(versions.withColumn("replaced_at", following))

    strategic = counted_rows(counts.where("programme = 'strategic'"), [schemas.PEDESTRIANS])
    cycleway = counted_rows(counts.where("programme = 'cycleway'"), schemas.MOTOR_MODES)
    sums = (weekday_window(strategic.unionByName(cycleway)).groupBy(*FLOW_KEYS, "round", "source_file", "published_at")
            .agg(F.sum("count").alias("total"), F.count("*").alias("n")))
    comes = F.struct(F.col("published_at").alias("at"), "total", "n")
    goes = F.struct(F.col("replaced_at").alias("at"), (-F.col("total")).alias("total"), (-F.col("n")).alias("n"))
    rounds = (sums.join(versions, ["source_file", "published_at"])
              .select(*FLOW_KEYS, "round", F.explode(F.array(comes, goes)).alias("e")).where("e.at is not null")
              .groupBy(*FLOW_KEYS, "round", F.col("e.at").alias("at")).agg(F.sum("e.total").alias("total"), F.sum("e.n").alias("n")))

    # A round counts in the mean while any row of it is there.
    _, there = _so_far([*FLOW_KEYS, "round"])
    counted = (F.col("there") > 0).cast("long") - (F.col("there") > F.col("n")).cast("long")
    flows = (rounds.withColumn("there", there).select(*FLOW_KEYS, "at", "total", counted.alias("n"))
             .groupBy(*FLOW_KEYS, "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    total, n = _so_far(FLOW_KEYS)
    in_order = Window.partitionBy(*FLOW_KEYS).orderBy("at")
    flow = F.when(F.col("rounds") > 0, F.col("sum").cast("double") / F.col("rounds"))
    return (flows.select(*FLOW_KEYS, "at", total.alias("sum"), n.alias("rounds")).withColumn("flow", flow)
            .withColumn("earlier", F.lag("flow").over(in_order)).where(~F.col("flow").eqNullSafe(F.col("earlier")))
            .withColumn("valid_to", F.lead("at").over(in_order)).where("flow is not null")
            .select(*FLOW_KEYS, F.col("at").alias("valid_from"), "valid_to", F.col("flow").alias("avg_weekday_daily_flow")))
