"""How many objects the writers leave for a partition."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pedalflow.operators import lake
from pedalflow.sources.sinks import write_part, write_partitioned
from pedalflow.sources.storage import spread


def objects(folder):
    return [f for f in os.listdir(folder) if f.endswith(".parquet")]


def test_a_small_source_file_is_one_object(spark, scratch):
    rows = spark.range(0, 2000, 1, 8).select("id", F.concat(F.lit("f"), F.col("id") % 3).alias("source_file"))
    write_partitioned(rows, f"{scratch}/one_object")
    assert [len(objects(f"{scratch}/one_object/source_file=f{i}")) for i in range(3)] == [1, 1, 1]
    assert spark.read.parquet(f"{scratch}/one_object").count() == 2000


def test_a_batch_is_written_by_all_its_tasks(spark, scratch):
    rows = spark.range(0, 2000, 1, 40).withColumn("batch_id", F.lit(7))
    for _ in range(2):  # a batch that is run again replaces its rows
        write_part(rows, f"{scratch}/batches", "batch_id")
    assert len(objects(f"{scratch}/batches/batch_id=7")) == 40
    assert spark.read.parquet(f"{scratch}/batches").count() == 2000


def test_small_rows_are_not_gathered_in_few_tasks(spark):
    rows = spark.range(0, 20_000).withColumn("same", F.lit("x" * 50))
    tasks = spread(rows, "id").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions")) and sum(r["count"] for r in tasks) == 20_000


def test_contents_name_rows_in_any_order(spark):
    rows = spark.range(0, 500).select("id", F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("text"))

    def named(df):
        return df.agg(lake.contents("id", "text")).first()[0]

    others = [rows.where("id > 0"), rows.union(rows.limit(1)), rows.withColumn("text", F.lit("a")), rows.where("id < 0")]
    assert named(rows.orderBy(F.desc("id"))) == named(rows)
    assert len({named(rows), *map(named, others)}) == 5
