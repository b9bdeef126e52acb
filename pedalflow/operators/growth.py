"""Growth of cycling since a base year: an index that does not depend on which sites each year surveyed, and the parts
of the city where flows changed more than chance explains."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.matching import nearest_points
from pedalflow.sources.storage import stored

BASE_YEAR = 2019
NEIGHBOURS = 8
# Two-sided 5 % level of a standard normal score.
SIGNIFICANT = 1.96


def year_factors(flows: np.ndarray, base: int) -> np.ndarray:
    """Factor of each year (column) against the column `base`, NaN for years that no chain of rows links to it.

    Each row holds the summed flows of sites surveyed in the same years (0: not surveyed). With a factor for every
    site and year, their products add up to the flows' totals per site and per year. Given the years' factors, those
    of the sites follow, and only the years' are left to find: the minimum of a convex function, by Newton's method.
    """
    held = flows > 0
    linked = np.arange(flows.shape[1]) == base
    while (more := held[held[:, linked].any(axis=1)].any(axis=0) | linked).sum() > linked.sum():
        linked = more
    factors = np.full(flows.shape[1], np.nan)
    rows = held[:, linked].any(axis=1)
    held, flows = held[rows][:, linked], flows[rows][:, linked]
    per_row, per_year = flows.sum(axis=1), flows.sum(axis=0)
    free = np.flatnonzero(np.flatnonzero(linked) != base)

    def shares(logs: np.ndarray) -> tuple[np.ndarray, float]:
        weights = held * np.exp(logs)
        return weights / weights.sum(axis=1, keepdims=True), per_row @ np.log(weights.sum(axis=1)) - per_year @ logs

    logs = np.zeros(len(per_year))
    share, value = shares(logs)
    for _ in range(200):
        excess = per_row @ share - per_year
        if not len(free) or np.abs(excess / per_year).max() < 1e-13:
            break
        curve = np.diag(per_row @ share) - share.T @ (per_row[:, None] * share)
        step = np.zeros(len(logs))
        step[free] = np.linalg.solve(curve[np.ix_(free, free)], excess[free])
        step /= max(1.0, np.abs(step).max() / 5)
        while np.abs(step).max() > 1e-15:
            share, new = shares(logs - step)
            if new <= value + 1e-13 * abs(value):
                break
            step /= 2
        logs, value = logs - step, new
        if np.abs(step).max() <= 1e-15:
            break
    factors[linked] = np.exp(logs)
    return factors


def growth_index(trend: DataFrame, locations: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Per functional area and for the whole city (NULL), each year's factor as an index with the base year at 100.

    Sites surveyed in the same years are summed first, so a fit sees one row for each such set of years and year,
    however many sites there are.
    """
    flows = trend.where("flow > 0").select("site_id", "year", "flow")
    surveyed = flows.groupBy("site_id").agg(F.array_join(F.sort_array(F.collect_set("year")), ",").alias("years"))
    placed = flows.join(surveyed, "site_id").join(locations.select("site_id", "functional_area"), "site_id", "left")
    areas = (placed.groupBy("functional_area", "years", "year").agg(F.sum("flow").alias("flow"), F.count("*").alias("sites")))
    city = areas.groupBy(F.lit(None).cast("string").alias("functional_area"), "years", "year").agg(F.sum("flow").alias("flow"), F.sum("sites").alias("sites"))

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot(index="years", columns="year", values="flow").fillna(0.0)
        years = table.columns.to_numpy()
        at = np.flatnonzero(years == base_year)
        index = year_factors(table.to_numpy(), int(at[0])) * 100 if len(at) else np.full(len(years), np.nan)
        return pd.DataFrame({"functional_area": rows["functional_area"].iloc[0], "year": years,
                             "sites": rows.groupby("year")["sites"].sum().loc[years].to_numpy(), "index": index})

    fits = areas.where("functional_area is not null").unionByName(city).groupBy("functional_area")
    found = fits.applyInPandas(fitted, "functional_area string, year bigint, sites bigint, index double")
    return found.withColumn("index", F.when(~F.isnan("index"), F.col("index")))


def growth_hotspots(changes: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean change around each site since 2019, scored against what as many sites drawn at random would show.

    `changes` has latest_year, latest_flow and flow_2019 of each site. A site's surroundings are itself and the eight
    other sites nearest to it.
    """
    x, y = F.col("easting_uk_grid"), F.col("northing_uk_grid")
    finite = (F.abs(x) < float("inf")) & (F.abs(y) < float("inf"))  # NaN is above infinity
    sites = stored(changes.where((F.col("latest_year") > BASE_YEAR) & (F.col("latest_flow") > 0) & (F.col("flow_2019") > 0))
                   .join(locations.where(finite), "site_id")
                   .select("site_id", x.alias("x"), y.alias("y"), F.log(F.col("latest_flow") / F.col("flow_2019")).alias("change")))
    n, mean, spread, low, high = sites.agg(F.count("*"), F.avg("change"), F.stddev_pop("change"), F.min("change"), F.max("change")).first()

    near = nearest_points(sites.withColumnRenamed("site_id", "id"), NEIGHBOURS)
    around = (near.join(sites.select(F.col("site_id").alias("other"), "change"), "other")
              .groupBy(F.col("id").alias("site_id")).agg(F.sum("change").alias("others"), F.count("*").alias("n_others")))
    size = F.coalesce("n_others", F.lit(0)) + 1
    scored = sites.join(around, "site_id", "left").select(
        "site_id", size.alias("w"), ((F.col("change") + F.coalesce("others", F.lit(0.0))) / size).alias("local_change"))
    score = F.lit(None).cast("double")
    if n > 1 and high - low > 1e-12:  # less is rounding of equal changes
        w = F.col("w")
        score = F.when(w < n, w * (F.col("local_change") - mean) / (spread * F.sqrt((n * w - w * w) / (n - 1))))
    trend = F.when(F.col("z_score") >= SIGNIFICANT, "growing").when(F.col("z_score") <= -SIGNIFICANT, "declining").otherwise("stable")
    return scored.withColumn("z_score", score).select("site_id", "local_change", "z_score", trend.alias("trend"))
