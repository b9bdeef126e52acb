"""Network lengths and the cycle-km expansion: volume, intensity and their roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow import schemas
from pedalflow.functions import safe_ratio

VOLUME_COLUMNS = ["wave", "functional_area", "road_type", "group_avg_flow", "group_length_km", "weekday_cycle_km"]


def recode_road_class(c: str = "road_class"):
    """Raw network classes to survey road types; NULL is Unclassified, others pass through."""
    col = F.col(c)
    expr = F.when(col.isNull(), F.lit(schemas.UNCLASSIFIED))
    for raw, survey in schemas.ROAD_CLASS_RECODE.items():
        expr = expr.when(col == raw, F.lit(survey))
    return expr.otherwise(col)


def clean_group_lengths(raw: DataFrame) -> DataFrame:
    """One length in metres per functional area and survey road type.

    Rows without a zone are dropped; NULL lengths are ignored and an all-NULL
    group sums to 0.0, so the total length is preserved.
    """
    return (raw.filter(F.col("zone_min").isNotNull())
            .select(F.col("zone_min").alias("functional_area"), recode_road_class().alias("road_type"), "length")
            .groupBy("functional_area", "road_type")
            .agg(F.coalesce(F.sum("length"), F.lit(0.0)).alias("length")))


def _expand(group_flows: DataFrame, lengths: DataFrame) -> DataFrame:
    """Join stratum lengths (km) onto stratum mean flows and multiply; no match gives NULL."""
    km = lengths.select("functional_area", "road_type", (F.col("length") / 1000.0).alias("group_length_km"))
    return (group_flows.join(km, ["functional_area", "road_type"], "left")
            .withColumn("weekday_cycle_km", F.col("group_avg_flow") * F.col("group_length_km"))
            .select(*VOLUME_COLUMNS))


def _site_means(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean weekday count per site and wave (every time of day, pedestrians excluded), with the site's stratum."""
    rows = fact.filter((F.col("day") == "Weekday") & (F.col("mode") != schemas.PEDESTRIANS))
    site_means = rows.groupBy("site_id", "wave").agg(F.avg("count").alias("site_mean"))
    return site_means.join(locations.select("site_id", "functional_area", "road_type"), "site_id", "left")


def cycle_km_volume(fact: DataFrame, locations: DataFrame, lengths: DataFrame) -> DataFrame:
    """Stratified expansion: per wave and stratum, the unweighted mean of site mean counts
    (weekday rows, every time of day, pedestrians excluded) times the stratum's network km.

    Site means are taken per site and wave before the site attributes are
    joined, since the attributes are a function of the site id.
    """
    strata = (_site_means(fact, locations)
              .groupBy("wave", "functional_area", "road_type")
              .agg(F.avg("site_mean").alias("group_avg_flow")))
    return _expand(strata, lengths)


def cycle_km_volume_daily(flows: DataFrame, lengths: DataFrame) -> DataFrame:
    """As `cycle_km_volume`, with each site measured by its two-way average weekday daily flow."""
    site_flows = (flows.groupBy("site_id", "wave", "functional_area", "road_type")
                  .agg(F.sum("avg_weekday_daily_flow").alias("site_flow")))
    strata = (site_flows.groupBy("wave", "functional_area", "road_type")
              .agg(F.avg("site_flow").alias("group_avg_flow")))
    return _expand(strata, lengths)


def volume_confidence(fact: DataFrame, locations: DataFrame, lengths: DataFrame) -> DataFrame:
    """Sampling error of the stratified cycle-km, and the share of the network in sampled strata, per wave.

    One row per functional area and one for the whole city (NULL area). A stratum's error comes from the variance of
    its site means; a stratum with a single site takes the variance of all the wave's sites.
    """
    km = lengths.select("functional_area", "road_type", (F.col("length") / 1000.0).alias("km"))
    sites = _site_means(fact, locations).join(km, ["functional_area", "road_type"])
    strata = sites.groupBy("wave", "functional_area", "road_type", "km").agg(
        F.count("*").alias("n"), F.avg("site_mean").alias("mean"), F.var_samp("site_mean").alias("own"))
    waves = sites.groupBy(F.col("wave").alias("of_wave")).agg(F.var_samp("site_mean").alias("all"))
    variance = F.col("km") * F.col("km") * F.when(F.col("n") > 1, F.col("own")).otherwise(F.col("all")) / F.col("n")
    parts = strata.join(waves, F.col("wave").eqNullSafe(F.col("of_wave"))).withColumn("variance", variance)
    totals = parts.rollup("wave", "functional_area").agg(
        F.sum(F.col("mean") * F.col("km")).alias("cycle_km"), F.sum("km").alias("sampled_km"),
        F.when(F.count("variance") == F.count("*"), F.sqrt(F.sum("variance"))).alias("std_error"), F.grouping_id().alias("level"))
    network = km.rollup(F.col("functional_area").alias("of_area")).agg(F.sum("km").alias("network_km"))
    margin = F.col("std_error") * 1.96
    return totals.where("level < 2").join(network, F.col("functional_area").eqNullSafe(F.col("of_area"))).select(
        "wave", "functional_area", "cycle_km", "std_error", (F.col("cycle_km") - margin).alias("low_95"), (F.col("cycle_km") + margin).alias("high_95"),
        safe_ratio(F.col("sampled_km"), F.col("network_km")).alias("sampled_share"))


def cycle_km_intensity(volume: DataFrame) -> DataFrame:
    """Cycle-km per network km per functional area, summed over waves and road types."""
    totals = volume.groupBy("functional_area").agg(
        F.sum("weekday_cycle_km").alias("total_cycle_km"),
        F.sum("group_length_km").alias("total_network_km"))
    return totals.withColumn("cycle_km_per_km", safe_ratio(F.col("total_cycle_km"), F.col("total_network_km")))


def volume_rollup(volume: DataFrame) -> DataFrame:
    """Cycle-km, network km and intensity per wave for each area and for the whole city.

    One grouping-sets aggregate; `grouping_id` tells a city row from an area
    row whose area is NULL.
    """
    rolled = (volume.rollup("wave", "functional_area")
              .agg(F.sum("weekday_cycle_km").alias("cycle_km"),
                   F.sum("group_length_km").alias("network_km"),
                   F.grouping_id("wave", "functional_area").alias("gid")))
    return (rolled.filter(F.col("gid") < 2)
            .select("wave",
                    F.when(F.col("gid") == 0, F.lit("area")).otherwise(F.lit("city")).alias("level"),
                    "functional_area", "cycle_km", "network_km",
                    safe_ratio(F.col("cycle_km"), F.col("network_km")).alias("intensity")))


def road_type_share(volume: DataFrame) -> DataFrame:
    """Each road type's share of the wave's estimated cycle-km."""
    per_type = (volume.filter(F.col("weekday_cycle_km").isNotNull())
                .groupBy("wave", "road_type").agg(F.sum("weekday_cycle_km").alias("cycle_km")))
    wave_total = F.sum("cycle_km").over(Window.partitionBy("wave"))
    return per_type.select("wave", "road_type", "cycle_km", safe_ratio(F.col("cycle_km"), wave_total).alias("share"))


def intensity_ranking(rollup: DataFrame) -> DataFrame:
    """Areas ranked by intensity within each wave, flagged when below the city figure."""
    city = rollup.filter(F.col("level") == "city").select("wave", F.col("intensity").alias("city_intensity"))
    areas = rollup.filter((F.col("level") == "area") & F.col("intensity").isNotNull())
    rank = F.dense_rank().over(Window.partitionBy("wave").orderBy(F.desc("intensity")))
    joined = areas.join(city, areas["wave"].eqNullSafe(city["wave"]), "left").drop(city["wave"])
    return joined.select(
        "wave", "functional_area", "intensity", rank.cast("int").alias("rank"), "city_intensity",
        F.when(F.col("city_intensity").isNotNull(), F.col("intensity") < F.col("city_intensity")).alias("below_city"))


def network_coverage(lengths: DataFrame) -> DataFrame:
    """Network km per functional area and its share of the whole network."""
    per_area = lengths.groupBy("functional_area").agg((F.sum("length") / 1000.0).alias("network_km"))
    total = F.sum("network_km").over(Window.partitionBy())
    return per_area.select("functional_area", "network_km", safe_ratio(F.col("network_km"), total).alias("share"))
