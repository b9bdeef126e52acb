"""Staging, the site register and the star schema: dimensions, facts and wide facts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow import schemas
from pedalflow.functions import code_prefix, decode


def counted_rows(rows: DataFrame, excluded_modes: Iterable[str]) -> DataFrame:
    """Rows that have a count and a mode outside the deny-list (exact match), with all their columns."""
    return rows.filter(F.col("count").isNotNull() & F.col("mode").isNotNull() & ~F.col("mode").isin(list(excluded_modes)))


def stage_counts(rows: DataFrame, excluded_modes: Iterable[str]) -> DataFrame:
    """Typed count rows that have a count and a mode outside the deny-list."""
    return counted_rows(rows, excluded_modes).select(*schemas.COUNT_COLUMNS)


def stage_strategic(rows: DataFrame) -> DataFrame:
    """Strategic staging: every mode but pedestrians."""
    return stage_counts(rows, [schemas.PEDESTRIANS])


def stage_cycleway(rows: DataFrame) -> DataFrame:
    """Cycleway staging: every mode but the nine motor-vehicle modes (pedestrians stay)."""
    return stage_counts(rows, schemas.MOTOR_MODES)


def to_fact(staged: DataFrame) -> DataFrame:
    """Fact column order: time before weather."""
    return staged.select(*schemas.FACT_COLUMNS)


def drop_empty_rows(df: DataFrame, data_columns: Iterable[str]) -> DataFrame:
    """Drop rows whose data columns are all NULL (lineage columns do not count)."""
    return df.na.drop(how="all", subset=list(data_columns))


def ingest_site_register(sites: DataFrame) -> DataFrame:
    """Register rows, empty rows dropped, each site keeping its first row in file order.

    NULL site ids form one key. `min_by` keeps the earliest row per site in one
    aggregation; the register holds one row per site, so groups stay small.
    """
    data = drop_empty_rows(sites, schemas.SITE_COLUMNS)
    first = data.groupBy("site_id").agg(F.min_by(F.struct(*schemas.SITE_COLUMNS), "line_no").alias("r"))
    return first.select("r.*")


def register_duplicates(sites: DataFrame) -> DataFrame:
    """Register rows discarded as repeats, with the line kept instead and whether they agree."""
    data = drop_empty_rows(sites, schemas.SITE_COLUMNS)
    kept = (data.groupBy("site_id")
            .agg(F.min_by(F.struct("line_no", *schemas.SITE_COLUMNS), "line_no").alias("k"),
                 F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))
    joined = data.alias("d").join(kept.alias("g"), F.col("d.site_id").eqNullSafe(F.col("g.site_id")))
    same = None
    for c in schemas.SITE_COLUMNS:
        term = F.col(f"d.{c}").eqNullSafe(F.col(f"g.k.{c}"))
        same = term if same is None else same & term
    return (joined.filter(F.col("d.line_no") > F.col("g.k.line_no"))
            .select(F.col("d.site_id").alias("site_id"), F.col("d.line_no").alias("line_no"),
                    F.col("g.k.line_no").alias("kept_line_no"), same.alias("same_attributes")))


def stage_locations(register: DataFrame) -> DataFrame:
    """Registered sites with the code prefixes of their functional area and road type."""
    return (register.filter(F.col("site_id").isNotNull())
            .select("site_id", "location_description", "borough",
                    code_prefix("functional_area").alias("functional_area_prefix"),
                    code_prefix("road_type").alias("road_type_prefix"),
                    F.col("easting").alias("easting_uk_grid"),
                    F.col("northing").alias("northing_uk_grid"),
                    "latitude", "longitude"))


def _code_dimension(locations: DataFrame, prefix_col: str, labels: dict[str, str]) -> DataFrame:
    return (locations.filter(F.col(prefix_col).isNotNull())
            .select(F.col(prefix_col).alias("prefix")).distinct()
            .select("prefix", decode("prefix", labels).alias("description")))


def dim_functional_areas(locations: DataFrame) -> DataFrame:
    """Functional-area codes present in the register with their labels."""
    return _code_dimension(locations, "functional_area_prefix", schemas.FUNCTIONAL_AREA_LABELS)


def dim_road_types(locations: DataFrame) -> DataFrame:
    """Road-type codes present in the register with their labels."""
    return _code_dimension(locations, "road_type_prefix", schemas.ROAD_TYPE_LABELS)


def dim_locations(locations: DataFrame) -> DataFrame:
    """Site dimension with decoded labels.

    Looking a code up in its code dimension is the same as decoding it with the
    fixed code list (the dimension holds every code that occurs), so the lookup
    is a CASE expression rather than two joins.
    """
    return locations.select(
        "site_id", "location_description", "borough",
        decode("functional_area_prefix", schemas.FUNCTIONAL_AREA_LABELS).alias("functional_area"),
        decode("road_type_prefix", schemas.ROAD_TYPE_LABELS).alias("road_type"),
        "easting_uk_grid", "northing_uk_grid", "latitude", "longitude",
    )


def enrich(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Fact rows widened with site attributes; unmatched rows (and NULL ids) keep NULLs.

    The site dimension holds one row per site, so the left join preserves the
    fact row count. It is small, so Spark broadcasts it and the fact rows are
    never shuffled for the join.
    """
    return fact.join(locations, "site_id", "left").select(
        *schemas.FACT_COLUMNS, *[c for c in schemas.LOCATION_COLUMNS if c != "site_id"])


def sample_rows(df: DataFrame, n: int = 100) -> DataFrame:
    """A small arbitrary sample for a development build (the first rows Spark returns)."""
    return df.limit(n)
