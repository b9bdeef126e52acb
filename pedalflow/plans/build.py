"""Building the model graph and the daily refresh.

`build_models` materialises the graph the way a warehouse build does: the three
dimensions and the two wide facts are stored as tables, the cleaned lengths as
a CSV lookup, and every other model is defined as a named view over them. Each
model is built after the models it reads. Views that sum up all count rows read
these sums from storage, so that the models behind them do not go through the
count rows again. `refresh_all` is the daily entry
point: discovery, loads, merge, model build and data tests, in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.operators import flows, network, staging
from pedalflow.plans import ingest
from pedalflow.plans.models import AS_OF_YEAR, Models
from pedalflow.sources.listing import discover
from pedalflow.sources.storage import dataset_root, stored
from pedalflow.sources.tables import read_table

TABLE_MODELS = ("dim_functional_areas", "dim_road_types", "dim_locations", "enriched_strategic", "enriched_cycleway")


def _view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def build_model_graph(spark: SparkSession, models: Models, root: str,
                      as_of_year: int = AS_OF_YEAR) -> list[tuple[str, str, DataFrame]]:
    """Build every model in dependency order; returns (model, kind, DataFrame) triples."""
    built: list[tuple[str, str, DataFrame]] = []

    def add(name: str, kind: str, df: DataFrame) -> DataFrame:
        if kind == "table":
            df = ingest.store_model(spark, df, root, name)
        elif kind == "seed":
            ingest.store_seed(df, root, name)
            df = _view(df, name)
        else:
            df = _view(df, name)
        built.append((name, kind, df))
        return df

    s_strat = add("stage_strategic", "view", models.stage_strategic)
    s_cyc = add("stage_cycleway", "view", models.stage_cycleway)
    locs = add("stage_locations", "view", models.stage_locations)
    add("dim_functional_areas", "table", staging.dim_functional_areas(locs))
    add("dim_road_types", "table", staging.dim_road_types(locs))
    dims = add("dim_locations", "table", staging.dim_locations(locs))
    f_strat = add("fact_strategic", "view", staging.to_fact(s_strat))
    f_cyc = add("fact_cycleway", "view", staging.to_fact(s_cyc))
    add("enriched_strategic", "table", staging.enrich(f_strat, dims))
    add("enriched_cycleway", "table", staging.enrich(f_cyc, dims))
    w_strat = add("weekday_flow_strategic", "view", stored(flows.weekday_flow(f_strat, dims)))
    w_cyc = add("weekday_flow_cycleway", "view", stored(flows.weekday_flow(f_cyc, dims)))
    dominant = add("dominant_season_flows", "view", flows.dominant_season_flows(w_cyc.unionByName(w_strat)))
    add("flow_change", "view", flows.flow_change(dominant, as_of_year))
    lengths = add("clean_group_lengths", "seed", network.clean_group_lengths(models.table("network_lengths")))
    volume = add("cycle_km_volume", "view", stored(network.cycle_km_volume(f_strat, dims, lengths)))
    add("cycle_km_intensity", "view", network.cycle_km_intensity(volume))
    return built


def model_row_counts(spark: SparkSession, built: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """(model, kind, rows) for the built models; each count is one Spark job."""
    rows = [(name, kind, df.count()) for name, kind, df in built]
    return spark.createDataFrame(rows, "model string, kind string, rows bigint")


def build_models(spark: SparkSession, data_dir: str, lake_rows: DataFrame | None = None,
                 as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Build the whole model graph from the lake (the current lake unless given) and register."""
    models = Models(spark, data_dir, lake_rows)
    built = build_model_graph(spark, models, dataset_root(spark, data_dir), as_of_year)
    return model_row_counts(spark, built)


def refresh_all(spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Daily refresh: discover, load both programmes and the register, merge into the lake,
    rebuild all models on the merged lake and run the data tests (failing the run on a
    failed test). Returns (name, rows) for every produced result."""
    root = dataset_root(spark, data_dir)
    listing = read_table(spark, data_dir, "listing")
    lines = read_table(spark, data_dir, "count_lines")
    produced: list[tuple[str, DataFrame]] = []

    files = {p: discover(listing, p) for p in ("cycleway", "strategic")}
    produced += [("discover_cycleway_files", files["cycleway"]), ("discover_strategic_files", files["strategic"])]
    loads = {p: ingest.load_counts(spark, lines, listing, p, root) for p in ("cycleway", "strategic")}
    produced += [("ingest_cycleway_counts", loads["cycleway"].rows),
                 ("ingest_strategic_counts", loads["strategic"].rows)]
    register = ingest.load_register(spark, read_table(spark, data_dir, "sites"), root)
    produced.append(("ingest_site_register", register))

    current = Models(spark, data_dir).lake
    incoming = ingest.loaded_as_lake_rows(loads["cycleway"], "cycleway").unionByName(
        ingest.loaded_as_lake_rows(loads["strategic"], "strategic"))
    merged = ingest.merge_into_lake(spark, current, incoming, root)
    produced.append(("merge_new_files", merged))

    models = Models(spark, data_dir, merged)
    built = build_model_graph(spark, models, root, as_of_year)
    produced += [(name, df) for name, _, df in built]
    change = next(df for name, _, df in built if name == "flow_change")
    tests = ingest.run_data_tests(change)
    produced.append(("data_tests", tests))
    rows = [(name, df.count()) for name, df in produced]
    return spark.createDataFrame(rows, "name string, rows bigint")

