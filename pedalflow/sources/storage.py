"""Where jobs keep what they write: the lake, stored models and checkpoints.

Everything goes under one shared root. It is read from the session:
``spark.pedalflow.lake.dir`` when set, else the cluster's ``spark.checkpoint.dir``,
else the session's warehouse folder. A job never picks a machine-local folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LAKE_CONF = "spark.pedalflow.lake.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def shared_root(spark: SparkSession) -> str:
    """Shared folder for lake tables and job state."""
    root = _conf(spark, LAKE_CONF) or _conf(spark, "spark.checkpoint.dir")
    if root is None:
        root = spark.sparkContext.getCheckpointDir()
    if root is None:
        root = _conf(spark, "spark.sql.warehouse.dir")
    if root is None:
        raise RuntimeError("no shared folder configured: set spark.checkpoint.dir or spark.pedalflow.lake.dir")
    return root.rstrip("/")


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Lake folder for the tables of one input folder, so different inputs never mix."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/pedalflow/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the shared root only when it is unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_root(spark)}/pedalflow/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared checkpoint folder (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A stored Parquet table, or None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def stored(df: DataFrame) -> DataFrame:
    """Write a result that others join to the shared store and read it back.

    Spark then knows its true size, so it broadcasts a small table by its own threshold instead of
    shuffling the large side, and a lost executor costs no recomputation.
    """
    folder = f"{shared_root(df.sparkSession)}/pedalflow/stored-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Rows dealt out by columns to as many tasks as the session shuffles to.

    Spark merges shuffled partitions up to a size in compressed bytes. Narrow, repetitive rows compress so well that
    a task would then hold tens of millions of them, which a sort or a count by row keeps in memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
