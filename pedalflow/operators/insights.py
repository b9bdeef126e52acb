"""Analyses over the flow and count models: rankings, trends, profiles, sketches and outliers.

Wherever raw count rows are involved, they are aggregated per site first and
the site attributes are joined afterwards (attributes are a function of the
site id), so joins and windows only ever see aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions import pct_change, round2, safe_ratio, wave_season, wave_year
from pedalflow.operators.flows import weekday_window


def top_sites(dominant: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest sites per wave by two-way flow, ties by site id.

    `row_number() <= k` is planned as a window group limit, so each task keeps
    only its local top k per wave before the shuffle.
    """
    per_site = dominant.groupBy("wave", "site_id").agg(F.sum("avg_weekday_daily_flow").alias("flow"))
    order = Window.partitionBy("wave").orderBy(F.desc("flow"), F.asc("site_id"))
    return (per_site.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("wave", F.col("rank").cast("int").alias("rank"), "site_id", "flow"))


def seasonal_variation(flows: DataFrame) -> DataFrame:
    """Per site: mean spring and autumn flow and the autumn-on-spring percentage difference."""
    season = wave_season("wave")
    flow = F.col("avg_weekday_daily_flow")
    per_site = (flows.filter(F.col("site_id").isNotNull())
                .groupBy("site_id")
                .agg(F.avg(F.when(season == "spring", flow)).alias("spring_flow"),
                     F.avg(F.when(season == "autumn", flow)).alias("autumn_flow")))
    return per_site.withColumn("pct_difference", pct_change(F.col("autumn_flow"), F.col("spring_flow")))


def flow_by_borough(dominant: DataFrame) -> DataFrame:
    """Mean site flow, distinct sites and flow rows per year, functional area and borough."""
    return (dominant.groupBy("year", "functional_area", "borough")
            .agg(F.avg("avg_weekday_daily_flow").alias("mean_flow"),
                 F.count_distinct("site_id").alias("sites"),
                 F.count(F.lit(1)).alias("flow_rows")))


def flow_trend(dominant: DataFrame, index_year: int = 2019) -> DataFrame:
    """Per site and year: flow, change from the previous surveyed year, a trend label
    and an index against `index_year`. Windows run per site over one row per year."""
    per_year = (dominant.filter(F.col("year").isNotNull())
                .groupBy("site_id", "year").agg(F.avg("avg_weekday_daily_flow").alias("flow")))
    by_year = Window.partitionBy("site_id").orderBy("year")
    whole_site = Window.partitionBy("site_id")
    prev_flow = F.lag("flow").over(by_year)
    base = F.max(F.when(F.col("year") == index_year, F.col("flow"))).over(whole_site)
    out = (per_year
           .withColumn("prev_year", F.lag("year").over(by_year))
           .withColumn("prev_flow", prev_flow)
           .withColumn("base_flow", base)
           .withColumn("change", F.col("flow") - F.col("prev_flow")))
    trend = (F.when(F.col("prev_year").isNull(), F.lit(None).cast("string"))
             .when(F.col("change") > 0, "growing").when(F.col("change") < 0, "declining")
             .when(F.col("change") == 0, "stable"))
    return out.select(
        "site_id", "year", "flow", "prev_year", "change",
        F.when(F.col("prev_flow") != 0, round2(F.col("change") / F.col("prev_flow") * 100.0)).alias("pct_change"),
        trend.alias("trend"),
        safe_ratio(F.col("flow"), F.col("base_flow")).alias("_ix"),
    ).withColumn("index_2019", F.col("_ix") * 100.0).drop("_ix")


def peak_periods(facts: DataFrame) -> DataFrame:
    """Busiest weekday hour per programme, site and wave (earliest on a tie) and its share.

    Hourly volumes are one grouped sum; the peak is the maximum of
    (volume, -hour) within the same second aggregation that sums the day.
    """
    hourly = (facts.filter((F.col("day") == "Weekday") & F.col("time_s").isNotNull())
              .withColumn("hour", F.floor(F.col("time_s") / 3600).cast("int"))
              .groupBy("programme", "site_id", "wave", "hour").agg(F.sum("count").alias("volume")))
    per_day = hourly.groupBy("programme", "site_id", "wave").agg(
        F.max(F.struct(F.col("volume"), (-F.col("hour")).alias("neg_hour"))).alias("peak"),
        F.sum("volume").alias("day_volume"))
    return per_day.select(
        "programme", "site_id", "wave",
        (-F.col("peak.neg_hour")).cast("int").alias("peak_hour"),
        F.col("peak.volume").alias("peak_volume"),
        safe_ratio(F.col("peak.volume").cast("double"), F.col("day_volume")).alias("share"))


def direction_shift(dominant: DataFrame, y0: int = 2019, y1: int = 2024) -> DataFrame:
    """Each direction's share of a site's flow in two years and the change between them."""
    year = F.col("year")
    flow = F.col("avg_weekday_daily_flow")
    per_dir = (dominant.filter(year.isin(y0, y1))
               .groupBy("site_id", "direction")
               .agg(F.sum(F.when(year == y0, flow)).alias("f0"), F.sum(F.when(year == y1, flow)).alias("f1"),
                    F.count_if(year == y0).alias("n0"), F.count_if(year == y1).alias("n1")))
    site = Window.partitionBy("site_id")
    totals = (per_dir.withColumn("t0", F.sum("f0").over(site)).withColumn("t1", F.sum("f1").over(site))
              .withColumn("m0", F.sum("n0").over(site)).withColumn("m1", F.sum("n1").over(site)))
    qualified = totals.filter((F.col("m0") > 0) & (F.col("m1") > 0) & (F.col("t0") > 0) & (F.col("t1") > 0))
    share0 = F.coalesce(F.col("f0"), F.lit(0.0)) / F.col("t0")
    share1 = F.coalesce(F.col("f1"), F.lit(0.0)) / F.col("t1")
    return qualified.select("site_id", "direction", share0.alias("share_y0"), share1.alias("share_y1"),
                            (share1 - share0).alias("share_change"))


def before_after(flows: DataFrame, openings: DataFrame) -> DataFrame:
    """Mean cycleway flow before and from each site's scheme opening year, and the change."""
    opened = (openings.filter(F.col("opened_on").isNotNull())
              .groupBy("site_id").agg(F.year(F.min("opened_on")).cast("long").alias("opening_year")))
    rows = flows.filter(F.col("year").isNotNull()).select("site_id", "year", "avg_weekday_daily_flow")
    joined = opened.join(rows, "site_id", "left")
    year, flow, oy = F.col("year"), F.col("avg_weekday_daily_flow"), F.col("opening_year")
    per_site = joined.groupBy("site_id", "opening_year").agg(
        F.avg(F.when(year < oy, flow)).alias("before_flow"),
        F.avg(F.when(year >= oy, flow)).alias("after_flow"))
    return per_site.withColumn("pct_change", pct_change(F.col("after_flow"), F.col("before_flow")))


def scheme_impact(rows: DataFrame, openings: DataFrame) -> DataFrame:
    """Change of traffic since each scheme opened, per mode, beside the change at sites without any scheme.

    Sites are measured by their mean count per year. A site's change is its mean after the opening year began less its mean
    before, and the control sites are split at the same year; sites without flows on both sides are left out.
    """
    counted = weekday_window(rows).where("site_id is not null and mode is not null and count is not null")
    flows = (counted.withColumn("year", wave_year("wave")).where("year is not null")
             .groupBy("site_id", "mode", "year").agg(F.avg("count").alias("flow")))
    opened = openings.where("opened_on is not null").groupBy("scheme", "site_id").agg(F.year(F.min("opened_on")).alias("opened"))

    def change(value: str, n: Column) -> Column:
        """Mean after less mean before, from sums of a value and their numbers; NULL if a side has none."""
        after = F.col("year") >= F.col("opened")
        return (F.sum(F.when(after, F.col(value))) / F.sum(F.when(after, n))) - (F.sum(F.when(~after, F.col(value))) / F.sum(F.when(~after, n)))

    sites = opened.join(flows, "site_id").groupBy("scheme", "site_id", "mode", "opened").agg(change("flow", F.lit(1)).alias("change"))
    # Control sites are summed up per year first, so that each opening year meets one row for each year and mode.
    control = (flows.join(openings.select("site_id"), "site_id", "left_anti").groupBy("mode", "year")
               .agg(F.sum("flow").alias("flow"), F.count("*").alias("n")))
    asked = sites.select("mode", "opened").distinct()
    control = control.join(asked, "mode").groupBy("mode", "opened").agg(change("flow", F.col("n")).alias("control"))
    both = sites.join(control, ["mode", "opened"]).where("change is not null and control is not null")
    return both.groupBy("scheme", "mode").agg(
        F.count("*").alias("sites"), F.avg("change").alias("change"), F.avg("control").alias("control_change"),
        (F.avg("change") - F.avg("control")).alias("net_change"))


def _site_partials(facts: DataFrame, key_cols: list, value) -> DataFrame:
    """Sum and row count of `value` per programme, site and extra keys."""
    return (facts.groupBy("programme", "site_id", *key_cols)
            .agg(F.sum(value).alias("s"), F.count(F.lit(1)).alias("n")))


def hourly_profile(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Typical weekday hourly flow (4 x mean quarter-hour count) per programme, area and hour."""
    rows = (facts.filter((F.col("day") == "Weekday") & F.col("time_s").isNotNull())
            .withColumn("hour", F.floor(F.col("time_s") / 3600).cast("int")))
    partial = _site_partials(rows, ["hour"], F.col("count"))
    wide = partial.join(locations.select("site_id", "functional_area"), "site_id", "left")
    return (wide.groupBy("programme", "functional_area", "hour")
            .agg(F.sum("s").alias("s"), F.sum("n").alias("rows"))
            .select("programme", "functional_area", "hour",
                    (F.col("s").cast("double") / F.col("rows") * 4.0).alias("hourly_flow"), "rows"))


def weather_class(c: str = "weather"):
    """Weather label lower-cased with surrounding white space removed."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def weather_effect(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean weekday daytime count per programme, area and tidied weather label."""
    rows = weekday_window(facts).withColumn("weather_class", weather_class())
    partial = _site_partials(rows, ["weather_class"], F.col("count"))
    wide = partial.join(locations.select("site_id", "functional_area"), "site_id", "left")
    return (wide.groupBy("programme", "functional_area", "weather_class")
            .agg(F.sum("s").alias("s"), F.sum("n").alias("rows"))
            .select("programme", "functional_area", "weather_class",
                    (F.col("s").cast("double") / F.col("rows")).alias("mean_count"), "rows"))


def approx_distinct_sites(lake: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct sites per programme and wave from mergeable HLL sketches.

    A DataSketches HLL keeps exact coupon lists while a group is small, so small
    counts come out exact, and the relative error at lg_k = 14 is under 1%.
    """
    return (lake.filter(F.col("site_id").isNotNull())
            .groupBy("programme", "wave")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site_id", lg_k)).cast("double").alias("approx_sites")))


def approx_flow_quantiles(tagged_flows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of site flow per programme and year."""
    q = F.percentile_approx("avg_weekday_daily_flow", [0.5, 0.9, 0.99], accuracy)
    return (tagged_flows.filter(F.col("year").isNotNull() & F.col("avg_weekday_daily_flow").isNotNull())
            .groupBy("programme", "year").agg(q.alias("q"))
            .select("programme", "year", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


IMPUTE_KEYS = ["programme", "site_id", "wave", "direction", "mode", "time_s"]


def impute_missing_counts(lake: DataFrame) -> DataFrame:
    """Missing counts filled with the mean count of the same site, wave, direction, mode and slot.

    The slot means are one grouped aggregate; only rows with a missing count
    are joined to them, and a NULL in any key matches nothing. There are nearly
    as many slots as count rows, so the means are merged in and never broadcast.
    """
    keys_ok = None
    for k in IMPUTE_KEYS:
        term = F.col(k).isNotNull()
        keys_ok = term if keys_ok is None else keys_ok & term
    means = (lake.filter(keys_ok & F.col("count").isNotNull())
             .groupBy(*IMPUTE_KEYS).agg(F.avg("count").alias("imputed_count")))
    missing = lake.filter(F.col("count").isNull())
    return (missing.join(means.hint("merge"), IMPUTE_KEYS, "left")
            .select("programme", "source_file", "site_id", "wave", "date", "round", "direction",
                    "mode", "time_s", "imputed_count"))


def site_activity_span(tagged_flows: DataFrame) -> DataFrame:
    """Per site: first and last surveyed year, distinct waves and programmes."""
    return (tagged_flows.filter(F.col("site_id").isNotNull())
            .groupBy("site_id")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.count_distinct("wave").alias("waves"), F.count_distinct("programme").alias("programmes")))


OUTLIER_KEYS = ["programme", "site_id", "mode", "direction"]


def count_outliers(lake: DataFrame, min_count: int = 500, factor: float = 20.0) -> DataFrame:
    """Counts of at least `min_count` and above `factor` times their site, mode and direction mean.

    Baselines come from one grouped mean (partial aggregation absorbs a site
    with many rows); only the few candidate rows at or above `min_count` are
    joined to them, NULL keys matching NULL keys.
    """
    rows = lake.filter(F.col("count").isNotNull())
    baselines = rows.groupBy(*OUTLIER_KEYS).agg(F.avg("count").alias("baseline"))
    candidates = rows.filter(F.col("count") >= min_count)
    cond = [candidates[k].eqNullSafe(baselines[k]) for k in OUTLIER_KEYS]
    joined = candidates.join(baselines, cond, "inner")
    return (joined.filter(candidates["count"] > F.lit(factor) * baselines["baseline"])
            .select(*[candidates[c] for c in ["programme", "source_file", "site_id", "wave", "date", "time_s",
                                               "direction", "mode", "count"]], baselines["baseline"]))


def programme_facts(strategic: DataFrame, cycleway: DataFrame) -> DataFrame:
    """Both programmes' fact rows with a programme column."""
    return (strategic.withColumn("programme", F.lit("strategic"))
            .unionByName(cycleway.withColumn("programme", F.lit("cycleway"))))


# Hours of the day counted as the morning and the evening peak.
AM_PEAK_HOURS = (7, 8, 9)
PM_PEAK_HOURS = (16, 17, 18)


def peak_share_by_area(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Share of weekday volume in the morning and evening peak hours per programme,
    functional area and survey year, to follow how commuting-shaped each area's cycling is.

    Volumes are summed per programme, site and wave before the area is joined.
    """
    hour = F.floor(F.col("time_s") / 3600)
    rows = facts.filter((F.col("day") == "Weekday") & F.col("time_s").isNotNull())
    per_site = rows.groupBy("programme", "site_id", "wave").agg(
        F.sum("count").alias("volume"),
        F.sum(F.when(hour.isin(*AM_PEAK_HOURS), F.col("count"))).alias("am"),
        F.sum(F.when(hour.isin(*PM_PEAK_HOURS), F.col("count"))).alias("pm"),
        F.count(F.lit(1)).alias("n"))
    wide = per_site.join(locations.select("site_id", "functional_area"), "site_id", "left")
    per_area = wide.groupBy("programme", "functional_area", wave_year("wave").alias("year")).agg(
        F.sum("volume").alias("volume"), F.coalesce(F.sum("am"), F.lit(0)).alias("am"),
        F.coalesce(F.sum("pm"), F.lit(0)).alias("pm"), F.sum("n").alias("rows"))
    return per_area.select(
        "programme", "functional_area", "year", "volume",
        safe_ratio(F.col("am").cast("double"), F.col("volume")).alias("am_peak_share"),
        safe_ratio(F.col("pm").cast("double"), F.col("volume")).alias("pm_peak_share"),
        "rows")


def site_flow_index(dominant: DataFrame) -> DataFrame:
    """Each site's yearly flow as an index against its own first surveyed year (= 100),
    so that growth compares across sites whose surveys began in different years."""
    per_year = (dominant.filter(F.col("year").isNotNull())
                .groupBy("site_id", "year").agg(F.avg("avg_weekday_daily_flow").alias("flow")))
    site = Window.partitionBy("site_id")
    first_year = F.min("year").over(site)
    base = F.min_by("flow", "year").over(site)
    return per_year.select(
        "site_id", "year", "flow", first_year.alias("first_year"),
        (safe_ratio(F.col("flow"), base) * 100.0).alias("index_first_year"))
