"""Flow estimates for registered sites in the periods in which nobody counted there.

On a log scale, a site's flow is the sum of a level for its kind of place (area and road type), its own difference from
that, and the period's difference from other periods. Each part is the mean of what the others leave, drawn towards
zero where few surveys speak for it, so a site that was never surveyed gets its kind's level. All parts come
from grouped sums over one row per site and period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions import wave_season
from pedalflow.sources.storage import stored

# Surveys that a part's zero weighs as much as, and passes over the parts.
WEIGHT = {"kind": 4.0, "site": 0.5, "period": 4.0}
PASSES = 3
KEYS = {"kind": ["functional_area", "road_type"], "site": ["site_id"], "period": ["year", "season"]}


def observed_flows(tagged_flows: DataFrame) -> DataFrame:
    """(site_id, year, season, flow): two-way weekday flow per programme and wave, averaged over those of a period."""
    waves = (tagged_flows.withColumn("season", wave_season("wave")).where("site_id is not null and year is not null and season is not null")
             .groupBy("programme", "site_id", "wave", "year", "season").agg(F.sum("avg_weekday_daily_flow").alias("flow")))
    return waves.groupBy("site_id", "year", "season").agg(F.avg("flow").alias("flow"))


def _places(locations: DataFrame) -> DataFrame:
    """Sites with their kind of place; a missing area or road type is a kind of its own."""
    return locations.select("site_id", *[F.coalesce(c, F.lit("")).alias(c) for c in KEYS["kind"]])


def fit_parts(observed: DataFrame, locations: DataFrame) -> dict[str, DataFrame | float]:
    """The overall level, and a small table with the part `kind`, `site` and `period` of each key."""
    kinds = F.col("functional_area"), F.col("road_type")
    rows = (observed.join(_places(locations), "site_id", "left")
            .select("site_id", "year", "season", *[F.coalesce(c, F.lit("")).alias(n) for c, n in zip(kinds, KEYS["kind"])], F.log1p("flow").alias("log_flow")))
    rows = stored(rows)
    parts: dict[str, DataFrame | float] = {"level": rows.agg(F.avg("log_flow")).first()[0] or 0.0}
    for _ in range(PASSES):
        for name, keys in KEYS.items():
            left, rest = rows, F.col("log_flow") - parts["level"]
            for other in KEYS:
                if other != name and other in parts:
                    left = left.join(parts[other], KEYS[other])
                    rest = rest - F.col(other)
            mean = F.sum(rest) / (F.count("*") + WEIGHT[name])
            parts[name] = stored(left.groupBy(*keys).agg(mean.alias(name)))
    return parts


def _estimate(rows: DataFrame, parts: dict) -> tuple[DataFrame, Column]:
    """Rows with the parts of their keys, and the flow that these add up to. Unknown keys count as average."""
    total = F.lit(parts["level"])
    for name, keys in KEYS.items():
        rows = rows.join(parts[name], keys, "left")
        total = total + F.coalesce(name, F.lit(0.0))
    return rows, F.greatest(F.expm1(total), F.lit(0.0))


def unsurveyed_flows(observed: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimated flow of every registered site in each surveyed period in which it has no flow."""
    observed = stored(observed)
    parts = fit_parts(observed, locations)
    # Four seasons of each surveyed year at most.
    periods = [F.struct(F.lit(r.year).cast("bigint").alias("year"), F.lit(r.season).alias("season"))
               for r in observed.select("year", "season").distinct().sort("year", "season").collect()]
    every = F.array(*periods) if periods else F.array().cast("array<struct<year: bigint, season: string>>")
    missing = _places(locations).withColumn("period", F.explode(every)).select("*", "period.*").drop("period").join(
        observed, ["site_id", "year", "season"], "left_anti")
    rows, flow = _estimate(missing, parts)
    return rows.select("site_id", "year", "season", flow.alias("estimated_flow"))


def estimate_errors(observed: DataFrame, locations: DataFrame, share: float = 0.2, seed: int = 1) -> DataFrame:
    """Mean absolute error on a withheld share of the surveys, beside that of always answering the others' mean.

    One row: withheld, learned (numbers of surveys), model_error, mean_error.
    """
    draw = F.pmod(F.xxhash64("site_id", "year", "season", F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000)
    observed = stored(observed.withColumn("withheld", draw))
    learned = observed.where(~F.col("withheld")).drop("withheld")
    mean = learned.agg(F.avg("flow"), F.count("*")).first()
    rows, flow = _estimate(observed.where("withheld").join(_places(locations), "site_id", "left"), fit_parts(learned, locations))
    return rows.agg(F.count("*").alias("withheld"), F.lit(mean[1]).alias("learned"), F.avg(F.abs(flow - F.col("flow"))).alias("model_error"),
                    F.avg(F.abs(F.col("flow") - F.lit(mean[0] or 0.0))).alias("mean_error"))
