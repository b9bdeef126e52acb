"""Readers for the survey's published file formats: count CSVs, the site register CSV, the
semicolon network-length export and the cleaned length lookup."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow import schemas
from pedalflow.functions import count_is_valid, null_token, parse_count, parse_date, parse_time_s
from pedalflow.sources.lines import read_lines

# Headers of the site register file, in file order, and the names they load as.
REGISTER_HEADERS = [
    ("Site ID", "site_id"),
    ("Location description", "location_description"),
    ("Borough", "borough"),
    ("Functional area for monitoring", "functional_area"),
    ("Road type", "road_type"),
    ("Is it on the strategic CIO panel?", "strategic_panel"),
    ("Old site ID (legacy)", "legacy_site_id"),
    ("Easting (UK Grid)", "easting"),
    ("Northing (UK Grid)", "northing"),
    ("Latitude", "latitude"),
    ("Longitude", "longitude"),
]
REGISTER_TYPES = {"strategic_panel": "bigint", "easting": "double", "northing": "double",
                  "latitude": "double", "longitude": "double"}


def sanitize_name(name: str) -> str:
    """Column name with every character other than a letter, digit or '_' made '_'."""
    return re.sub(r"[^0-9A-Za-z_]", "_", name)


def sanitize_columns(df: DataFrame) -> DataFrame:
    """All column names sanitised, e.g. 'Easting (UK Grid)' becomes 'Easting__UK_Grid_'."""
    return df.toDF(*[sanitize_name(c) for c in df.columns])


def _file_name(path_col: str = "_metadata.file_path"):
    return F.url_decode(F.regexp_replace(F.col(path_col), r"\+", "%2B"))


COUNT_HEADERS = schemas.CSV_HEADER.split(",")


def _counts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Fields as text, tokens for missing values made NULL, and lines with a wrong number of fields in `broken`.

    Reading fails on a file whose header has other names or another order. All columns are parsed, or short lines would pass.
    """
    columns = ", ".join(f"`{h}` string" for h in [*COUNT_HEADERS, "broken"])
    raw = (spark.read.option("header", True).option("enforceSchema", False).option("columnPruning", False).option("escape", '"').option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "broken").schema(columns).csv(path))
    return raw.select(_file_name().alias("source_file"), *[null_token(F.col(h)).alias(h) for h in COUNT_HEADERS], "broken")


def _has_bad_count():
    return F.col("Count").isNotNull() & ~count_is_valid(F.col("Count"))


def read_counts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Well-formed count CSV files (quotes honoured) as typed count rows with their source file.

    Dates, times and counts are parsed with the same rules as the raw-line load. Lines that are broken or have an
    invalid count are left out; `refused_counts_csv` has them.
    """
    f = {h: F.col(h) for h in COUNT_HEADERS}
    return _counts_csv(spark, path).where(F.col("broken").isNull() & ~_has_bad_count()).select(
        "source_file",
        f["Wave"].alias("wave"), f["SiteID"].alias("site_id"), parse_date(f["Date"]).alias("date"),
        f["Weather"].alias("weather"), parse_time_s(f["Time"]).alias("time_s"), f["Day"].alias("day"),
        f["Round"].alias("round"), f["Direction"].alias("direction"), f["Path"].alias("path"),
        f["Mode"].alias("mode"), parse_count(f["Count"]).alias("count"))


def refused_counts_csv(spark: SparkSession, path: str) -> DataFrame:
    """What `read_counts_csv` leaves out: source_file, the reason, and the broken line or the count's text."""
    reason = F.when(F.col("broken").isNotNull(), "wrong_fields").otherwise("bad_count")
    return _counts_csv(spark, path).where(F.col("broken").isNotNull() | _has_bad_count()).select(
        "source_file", reason.alias("reason"), F.coalesce("broken", "Count").alias("text"))


def read_register_csv(spark: SparkSession, path: str) -> DataFrame:
    """The site register CSV as landed rows with their position in the file (`line_no`).

    Lines are read in order and parsed with `from_csv`, so the first row of a
    repeated site can be found later. Missing-value tokens become NULL; the
    header line is skipped.
    """
    if not path.endswith(".csv"):
        raise ValueError(f"the site register must be a .csv file: {path}")
    lines = read_lines(spark, path).filter(F.col("line_no") > 1).filter(F.trim("line") != "")
    text_schema = ", ".join(f"`{name}` string" for _, name in REGISTER_HEADERS)
    parsed = lines.select("line_no", F.from_csv("line", text_schema).alias("r"))
    cols = []
    for _, name in REGISTER_HEADERS:
        value = null_token(F.col(f"r.{name}"))
        if name in REGISTER_TYPES:
            value = value.try_cast(REGISTER_TYPES[name])
        cols.append(value.alias(name))
    return parsed.select(*cols, (F.col("line_no") - 1).alias("line_no"))


def read_length_export(spark: SparkSession, path: str) -> DataFrame:
    """The semicolon-separated network length export as zone_min, road_class, length (metres)."""
    raw = (spark.read.option("header", True).option("sep", ";")
           .schema("ZONE_min string, function string, `None` string").csv(path))
    return raw.select(F.col("ZONE_min").alias("zone_min"), F.col("function").alias("road_class"),
                      F.col("None").try_cast("double").alias("length"))


def read_length_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned length lookup CSV (functional_area, road_type, length)."""
    return (spark.read.option("header", True)
            .schema("functional_area string, road_type string, length double").csv(path))

