"""Bucket listings: reading saved listing pages and choosing the count files to load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions import object_name

# Namespace of the object-store listing XML (ListBucketResult).
LISTING_NAMESPACE = "http://s3.amazonaws.com/doc/2006-03-01/"


class NoFilesFound(RuntimeError):
    """Raised when discovery selects no file: an empty load is an error, not a no-op."""


def read_listing_xml(spark: SparkSession, path: str, base_url: str | None = None) -> DataFrame:
    """Every `Contents` entry of one or many saved listing pages: key, last_modified,
    size_bytes, etag, storage_class, and the object URL when `base_url` is given."""
    raw = (spark.read.format("xml").option("rowTag", "Contents")
           .schema("Key string, LastModified timestamp, Size bigint, ETag string, StorageClass string")
           .load(path))
    out = raw.select(F.col("Key").alias("key"), F.col("LastModified").alias("last_modified"),
                     F.col("Size").alias("size_bytes"), F.col("ETag").alias("etag"),
                     F.col("StorageClass").alias("storage_class"))
    if base_url is not None:
        out = out.withColumn("url", F.concat(F.lit(base_url.rstrip("/") + "/"), F.col("key")))
    return out


def cycleway_keys(listing: DataFrame) -> DataFrame:
    """Keys containing 'Cycleways.csv' (case-sensitive)."""
    return listing.filter(F.col("key").contains("Cycleways.csv"))


def strategic_keys(listing: DataFrame) -> DataFrame:
    """Keys mentioning spring and not autumn (any case) and not 'Cycleways' (exact case).

    The extension is not checked, so notes or spreadsheets that mention spring
    are selected too.
    """
    low = F.lower(F.col("key"))
    return listing.filter(low.contains("spring") & ~low.contains("autumn") & ~F.col("key").contains("Cycleways"))


def with_object_names(keys: DataFrame) -> DataFrame:
    """key, the lake object name it lands as, and last_modified."""
    return keys.select("key", object_name("key").alias("object_name"), "last_modified")


def require_files(files: DataFrame, what: str) -> DataFrame:
    """The files, or NoFilesFound when there are none (checks one row only)."""
    if files.isEmpty():
        raise NoFilesFound(f"no {what} files found in the listing")
    return files


def discover(listing: DataFrame, programme: str) -> DataFrame:
    """Files of one programme to load, failing when there are none."""
    chosen = cycleway_keys(listing) if programme == "cycleway" else strategic_keys(listing)
    return require_files(with_object_names(chosen), programme)
