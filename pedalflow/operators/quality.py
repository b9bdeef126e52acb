"""Data-quality reports over the count lake and the register, and the data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow import schemas
from pedalflow.functions import safe_ratio, wave_season, wave_year


def survey_completeness(lake: DataFrame) -> DataFrame:
    """Distinct quarter-hour slots of 06:00-22:00 present per site, wave, round and direction."""
    keys = ["programme", "site_id", "wave", "round", "direction"]
    rows = lake.filter((F.col("time_s") >= schemas.DAY_START_S) & (F.col("time_s") < schemas.DAY_END_S))
    # The day's 64 slots are the bits of one long, so a single aggregation finds the distinct ones.
    slot = F.floor((F.col("time_s") - schemas.DAY_START_S) / schemas.SLOT_S).cast("int")
    seen = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), slot))
    return (rows.groupBy(*keys).agg(F.bit_count(seen).cast("bigint").alias("slots"))
            .withColumn("completeness", F.col("slots") / F.lit(float(schemas.DAY_SLOTS))))


def orphan_count_sites(lake: DataFrame, locations: DataFrame) -> DataFrame:
    """Counted sites with no register entry (exact, case-sensitive id match)."""
    per_site = (lake.filter(F.col("site_id").isNotNull())
                .groupBy("programme", "site_id")
                .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("wave").alias("waves")))
    return per_site.join(locations.select("site_id"), "site_id", "left_anti").select(
        "programme", "site_id", "rows", "waves")


def unknown_site_codes(dims: DataFrame, locations: DataFrame) -> DataFrame:
    """Registered sites whose functional area or road type decodes to Unknown."""
    joined = dims.select("site_id", "functional_area", "road_type").join(
        locations.select("site_id", "functional_area_prefix", "road_type_prefix"), "site_id")
    return (joined.filter((F.col("functional_area") == schemas.UNKNOWN) | (F.col("road_type") == schemas.UNKNOWN))
            .select("site_id", "functional_area_prefix", "road_type_prefix", "functional_area", "road_type"))


def wave_catalog(lake: DataFrame) -> DataFrame:
    """Every wave text as written per programme, with parsed year and season, size and dates."""
    # Distinct counts repeat their input for each counted column, so rows are summed up per file and site first.
    per_site = lake.groupBy("programme", "wave", "source_file", "site_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    per_wave = per_site.groupBy("programme", "wave").agg(
        F.sum("rows").alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("site_id").alias("sites"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"))
    return per_wave.select("programme", "wave", wave_year("wave").alias("year"), wave_season("wave").alias("season"),
                           "rows", "files", "sites", "first_date", "last_date")


def date_wave_mismatch(lake: DataFrame) -> DataFrame:
    """Files and waves holding rows whose calendar year differs from the wave's year."""
    rows = lake.filter(F.col("date").isNotNull() & wave_year("wave").isNotNull())
    per_file = rows.groupBy("programme", "source_file", "wave").agg(
        F.count_if(F.year("date") != wave_year("wave")).alias("mismatched_rows"),
        F.count(F.lit(1)).alias("rows"))
    return per_file.filter(F.col("mismatched_rows") > 0)


def day_label_mismatch(lake: DataFrame) -> DataFrame:
    """Per file, rows whose Weekday/Weekend label contradicts the calendar date."""
    rows = lake.filter(F.col("date").isNotNull() & F.col("day").isin("Weekday", "Weekend"))
    expected = F.when(F.dayofweek("date").isin(1, 7), "Weekend").otherwise("Weekday")
    per_file = rows.groupBy("programme", "source_file").agg(
        F.count_if(F.col("day") != expected).alias("mismatched_rows"),
        F.count(F.lit(1)).alias("checked_rows"))
    return per_file.filter(F.col("mismatched_rows") > 0)


def missing_counts_by_site(lake: DataFrame) -> DataFrame:
    """Share of count rows without a count per programme, site and wave."""
    return (lake.groupBy("programme", "site_id", "wave")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("count").isNull()).alias("missing"))
            .withColumn("missing_share", F.col("missing") / F.col("rows")))


def mode_share(lake: DataFrame) -> DataFrame:
    """Share of counted traffic by mode in each programme and wave.

    The wave total is a window sum over the aggregated rows (one per mode).
    """
    per_mode = (lake.filter(F.col("count").isNotNull())
                .groupBy("programme", "wave", "mode").agg(F.sum("count").alias("total")))
    wave_total = F.sum("total").over(Window.partitionBy("programme", "wave"))
    return per_mode.select("programme", "wave", "mode", "total",
                           safe_ratio(F.col("total").cast("double"), wave_total).alias("share"))


def programme_overlap(lake: DataFrame) -> DataFrame:
    """Sites with rows in both programmes and their row counts in each."""
    per_site = (lake.filter(F.col("site_id").isNotNull())
                .groupBy("site_id")
                .agg(F.count_if(F.col("programme") == "strategic").alias("strategic_rows"),
                     F.count_if(F.col("programme") == "cycleway").alias("cycleway_rows")))
    return per_site.filter((F.col("strategic_rows") > 0) & (F.col("cycleway_rows") > 0))


def data_tests(change: DataFrame) -> DataFrame:
    """Not-null tests on the change model's site id and latest flow: failures and status."""
    counts = change.agg(F.count_if(F.col("site_id").isNull()).alias("a"),
                        F.count_if(F.col("latest_flow").isNull()).alias("b"))
    tests = F.array(
        F.struct(F.lit("not_null_site_id").alias("test"), F.col("a").alias("failures")),
        F.struct(F.lit("not_null_latest_flow").alias("test"), F.col("b").alias("failures")))
    return (counts.select(F.explode(tests).alias("t"))
            .select("t.test", "t.failures",
                    F.when(F.col("t.failures") == 0, "pass").otherwise("fail").alias("status")))


class DataTestFailure(RuntimeError):
    """Raised when a data test finds failing rows."""


def assert_data_tests(results: DataFrame) -> DataFrame:
    """Fail the run when any data test failed; returns the (small) results otherwise."""
    failed = results.filter(F.col("status") != "pass").select("test", "failures").collect()
    if failed:
        raise DataTestFailure(", ".join(f"{r['test']}: {r['failures']} failing rows" for r in failed))
    return results
