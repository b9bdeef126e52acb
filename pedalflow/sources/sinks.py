"""Writers: the per-file Parquet lake, stored tables and header CSV lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_partitioned(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write one Parquet object set per partition value, replacing only the partitions written.

    Dynamic partition overwrite keeps every other partition, so a rerun over the
    same files replaces their objects and leaves the rest of the lake untouched.
    Rows are rebalanced by the partition columns (default: source_file): a partition value is one object
    unless it is large, and Spark splits a large one over several tasks by its size.
    """
    columns = partition_by or ["source_file"]
    _replace_partitions(df.hint("rebalance", *columns), path, columns)


def write_part(df: DataFrame, path: str, column: str) -> None:
    """Write rows that all have the same value of a column as that partition, replacing it; every task writes its own rows."""
    _replace_partitions(df, path, [column])


def _replace_partitions(df: DataFrame, path: str, columns: list[str]) -> None:
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*columns)
       .parquet(path))


def write_table(df: DataFrame, path: str) -> None:
    """Store a whole result as Parquet, replacing an earlier copy."""
    df.write.mode("overwrite").parquet(path)


def write_csv_lookup(df: DataFrame, path: str) -> None:
    """Store a small lookup as one header CSV file (no index column)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def register_path(spark: SparkSession, name: str, path: str, schema: str | None = None) -> DataFrame:
    """Expose a landed folder under a name, as an external table would."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    df.createOrReplaceTempView(name)
    return spark.table(name)
