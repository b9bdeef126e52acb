"""Weekday flows, the dominant-season selection and change against baseline years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow import schemas
from pedalflow.functions import pct_change, wave_season, wave_year

FLOW_ATTRIBUTES = ["road_type", "functional_area", "borough", "longitude", "latitude"]
FLOW_COLUMNS = [
    "year", "wave", "site_id", "road_type", "functional_area", "borough",
    "longitude", "latitude", "direction", "avg_weekday_daily_flow",
]


def weekday_window(df: DataFrame, start_s: int = schemas.DAY_START_S, end_s: int = schemas.DAY_END_S) -> DataFrame:
    """Rows labelled 'Weekday' whose interval starts in [start_s, end_s); NULL times drop out."""
    return df.filter((F.col("day") == "Weekday") & (F.col("time_s") >= start_s) & (F.col("time_s") < end_s))


def round_totals(fact: DataFrame) -> DataFrame:
    """Daily total per site, wave, round and direction: modes, paths and dates pooled."""
    return (weekday_window(fact)
            .groupBy("site_id", "wave", "round", "direction")
            .agg(F.sum("count").alias("daily_total")))


def weekday_flow(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Average weekday daily flow per site, wave and direction, with site attributes.

    Counts are summed per site, wave, round and direction before the site
    attributes are joined: every attribute is a function of the site id (one
    register row per site), so grouping by them adds nothing, and the join then
    sees one row per round total instead of one per 15-minute count. Partial
    aggregation runs before the shuffle, so a site holding many rows costs no
    skew. NULL keys group together; a NULL round is one round.
    """
    totals = round_totals(fact)
    attrs = locations.select("site_id", *FLOW_ATTRIBUTES)
    wide = totals.join(attrs, "site_id", "left")
    keys = ["site_id", "wave", "direction", *FLOW_ATTRIBUTES]
    flows = wide.groupBy(*keys).agg(F.avg("daily_total").alias("avg_weekday_daily_flow"))
    return flows.select(wave_year("wave").alias("year"), *FLOW_COLUMNS[1:])


def with_season(flows: DataFrame) -> DataFrame:
    return flows.withColumn("season", wave_season("wave"))


def dominant_season_flows(flows: DataFrame) -> DataFrame:
    """Flows of sites with a functional area, restricted to each site's most surveyed season.

    Seasons are ranked per site by their number of flow rows, ties broken by
    season name with NULL last. All rows of one season share its row count, so
    a dense rank over (count desc, season) marks exactly the rows of the top
    season with 1; a site whose top season is NULL loses all its rows. The
    flows are read once, and both windows work per site on aggregated flow
    rows (a few per wave and direction), never on raw counts.
    """
    seasoned = with_season(flows.filter(F.col("functional_area").isNotNull()))
    per_season = Window.partitionBy("site_id", "season")
    ranking = Window.partitionBy("site_id").orderBy(F.desc("season_count"), F.asc_nulls_last("season"))
    return (seasoned.withColumn("season_count", F.count(F.lit(1)).over(per_season))
            .withColumn("season_rank", F.dense_rank().over(ranking))
            .filter((F.col("season_rank") == 1) & F.col("season").isNotNull() & F.col("site_id").isNotNull())
            .select(*FLOW_COLUMNS, "season"))


def _baseline_aggs(as_of_year: int, baseline_years: tuple[int, ...]) -> list:
    year = F.col("year")
    flow = F.col("avg_weekday_daily_flow")
    aggs = [F.max(F.when(year == as_of_year - 1, flow)).alias("flow_last_year")]
    aggs += [F.max(F.when(year == y, flow)).alias(f"flow_{y}") for y in baseline_years]
    return aggs


def _change_columns(baseline_years: tuple[int, ...]) -> list:
    latest = F.col("latest_flow")
    cols = [pct_change(latest, F.col("flow_last_year")).alias("pct_change_since_last_year")]
    cols += [pct_change(latest, F.col(f"flow_{y}")).alias(f"pct_change_since_{y}") for y in baseline_years]
    return cols


def flow_change(dominant: DataFrame, as_of_year: int,
                baseline_years: tuple[int, ...] = schemas.BASELINE_YEARS) -> DataFrame:
    """Per site: the peak flow over all rows as `latest_flow`, the maximum flow of last year
    and of each baseline year, and the percentage change of the peak against each."""
    per_site = dominant.groupBy("site_id").agg(
        F.max("avg_weekday_daily_flow").alias("latest_flow"), *_baseline_aggs(as_of_year, baseline_years))
    return per_site.select(
        "site_id", "latest_flow", "flow_last_year", *[f"flow_{y}" for y in baseline_years],
        *_change_columns(baseline_years))


def flow_change_most_recent(dominant: DataFrame, as_of_year: int,
                            baseline_years: tuple[int, ...] = schemas.BASELINE_YEARS) -> DataFrame:
    """As `flow_change`, but `latest_flow` is the largest flow of the site's newest year."""
    newest = F.max(F.when(F.col("year").isNotNull(), F.struct("year", "avg_weekday_daily_flow")))
    per_site = dominant.groupBy("site_id").agg(newest.alias("n"), *_baseline_aggs(as_of_year, baseline_years))
    return per_site.select(
        "site_id", F.col("n.year").alias("latest_year"),
        F.col("n.avg_weekday_daily_flow").alias("latest_flow"),
        "flow_last_year", *[f"flow_{y}" for y in baseline_years],
        *_change_columns(baseline_years))
