"""Tables under fixed names that other sessions can query.

The rows of each table are stored as Parquet in a folder that is never written again, and the name is switched to the new
folder at once, so readers see either the old or the new contents. Names live in the session's catalog. With a
metastore they last by themselves; a session without one gets them from the list kept beside the tables
(`open_published_tables`).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators import lake
from pedalflow.sources.storage import read_or_none, shared_root

STRATEGIC, CYCLEWAYS, LOCATIONS = "active_counts_external_table", "cycleways_external_table", "monitoring_locations_external_table"
NAMES_SCHEMA = "table_name string, folder string, contents string, columns string, published_ms bigint"


def _list_folder(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/pedalflow/published/names"


def published_tables(spark: SparkSession) -> DataFrame:
    """The newest entry of each published name: its folder, contents and columns."""
    names = read_or_none(spark, _list_folder(spark), NAMES_SCHEMA)
    if names is None:
        return spark.createDataFrame([], NAMES_SCHEMA)
    return names.groupBy("table_name").agg(F.max_by(F.struct(*names.columns), "published_ms").alias("n")).select("n.*")


def _point(spark: SparkSession, name: str, folder: str, columns: str) -> None:
    """Make the name give the rows of the folder."""
    place = folder.replace("'", "\\'")
    if spark.catalog.tableExists(name) and spark.table(name).schema.toDDL() == columns:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # an external table: its files stay
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{place}'")
    spark.catalog.refreshTable(name)


def publish_table(rows: DataFrame, name: str) -> DataFrame:
    """Store the rows and publish them under a name; the same rows again are not stored again. Returns the named table."""
    spark = rows.sparkSession
    columns = rows.schema.toDDL()
    contents = rows.agg(lake.contents(*rows.columns)).first()[0]
    last = published_tables(spark).where(F.col("table_name") == name).first()
    if last is not None and (last.contents, last.columns) == (contents, columns):
        folder = last.folder
    else:
        folder = f"{shared_root(spark)}/pedalflow/published/{name}/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        entry = [(name, folder, contents, columns, time.time_ns() // 1_000_000)]
        spark.createDataFrame(entry, NAMES_SCHEMA).coalesce(1).write.mode("append").parquet(_list_folder(spark))
    _point(spark, name, folder, columns)
    return spark.table(name)


def open_published_tables(spark: SparkSession) -> list[str]:
    """Make all published names known to a session whose catalog does not keep them."""
    entries = published_tables(spark).collect()  # one row for each name
    for entry in entries:
        _point(spark, entry.table_name, entry.folder, entry.columns)
    return sorted(e.table_name for e in entries)


def table_summary(table: DataFrame, name: str) -> DataFrame:
    """One row: table_name, rows, distinct sites and the sum of counts (NULL for a table without counts)."""
    total = F.sum("count") if "count" in table.columns else F.lit(None).cast("bigint")
    return table.agg(F.count("*").alias("rows"), F.count_distinct("site_id").alias("sites"), total.alias("total_count")).select(
        F.lit(name).alias("table_name"), "rows", "sites", "total_count")
