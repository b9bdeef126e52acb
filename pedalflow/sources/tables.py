"""Named survey tables stored as Parquet under one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow import schemas


# Declared schemas of the survey tables. Reading with a declared schema skips
# schema inference (one job per read) and pins the column types.
TABLE_SCHEMAS = {
    "strategic_counts": (
        "source_file string, published_at timestamp, wave string, site_id string, date date, "
        "weather string, time_s int, day string, round string, direction string, path string, "
        "mode string, count bigint"),
    "count_lines": "source_file string, line_no bigint, line string",
    "arriving_lines": "source_file string, line_no bigint, line string",
    "file_receipts": "source_file string, line_count bigint, issued_at timestamp",
    "sites": (
        "site_id string, location_description string, borough string, functional_area string, "
        "road_type string, strategic_panel bigint, legacy_site_id string, easting double, "
        "northing double, latitude double, longitude double, line_no bigint"),
    "listing": (
        "key string, last_modified timestamp, size_bytes bigint, etag string, "
        "storage_class string, page int"),
    "network_lengths": "zone_min string, road_class string, length double",
    "zones": "zone string, ring array<struct<x: double, y: double>>, zone_code bigint",
    "road_segments": "segment_id bigint, road_class string, x1 double, y1 double, x2 double, y2 double",
    "scheme_openings": "site_id string, scheme string, opened_on date",
}
TABLE_SCHEMAS["cycleway_counts"] = TABLE_SCHEMAS["strategic_counts"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; Spark prunes columns and pushes filters into the Parquet reader."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both landed count tables as one DataFrame with a `programme` column."""
    parts = [
        read_table(spark, data_dir, table).withColumn("programme", F.lit(programme))
        for programme, table in schemas.COUNT_TABLES.items()
    ]
    return parts[0].unionByName(parts[1])
