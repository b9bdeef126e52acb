"""Query functions: each takes a SparkSession and the folder holding the survey tables
and returns the result DataFrame of one named job.

These are the entry points a scheduler or notebook calls. They read the named
Parquet tables of the folder (`strategic_counts`, `cycleway_counts`, `sites`,
`network_lengths`, ...) and compose the operators of `pedalflow.operators`.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators import estimates, growth, insights, lake, matching, network, quality, recovery, repair, revisions, staging
from pedalflow.plans import ingest, layouts, publish, strict
from pedalflow.plans.models import AS_OF_YEAR, Models
from pedalflow.sources.listing import discover
from pedalflow.sources.storage import dataset_root, stored
from pedalflow.sources.tables import read_counts, read_table
from pedalflow.streaming import received_lines

log = logging.getLogger(__name__)


# --- lake, staging and star schema ---------------------------------------------------

def current_lake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows of each file's latest published version, both programmes together."""
    return Models(spark, data_dir).lake


def stage_strategic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategic rows with a count, pedestrians excluded."""
    return Models(spark, data_dir).stage_strategic


def stage_cycleway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycleway rows with a count, the nine motor modes excluded."""
    return Models(spark, data_dir).stage_cycleway


def fact_strategic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategic count fact (time before weather)."""
    return Models(spark, data_dir).fact_strategic


def fact_cycleway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycleway count fact (time before weather)."""
    return Models(spark, data_dir).fact_cycleway


def stage_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered sites with functional-area and road-type code prefixes."""
    return Models(spark, data_dir).stage_locations


def dim_functional_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Functional-area codes in the register with labels."""
    return Models(spark, data_dir).dim_functional_areas


def dim_road_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road-type codes in the register with labels."""
    return Models(spark, data_dir).dim_road_types


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site dimension with decoded labels and coordinates, stored as a table."""
    m = Models(spark, data_dir)
    return ingest.store_model(spark, m.dim_locations, dataset_root(spark, data_dir), "dim_locations")


def enriched_strategic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategic facts widened with site attributes, stored as a table."""
    m = Models(spark, data_dir)
    return ingest.store_model(spark, m.enriched_strategic, dataset_root(spark, data_dir), "enriched_strategic")


def enriched_cycleway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycleway facts widened with site attributes, stored as a table."""
    m = Models(spark, data_dir)
    return ingest.store_model(spark, m.enriched_cycleway, dataset_root(spark, data_dir), "enriched_cycleway")


# --- flows -----------------------------------------------------------------------------

def weekday_flow_strategic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average weekday 06:00-22:00 flow per strategic site, wave and direction."""
    return Models(spark, data_dir).weekday_flow_strategic


def weekday_flow_cycleway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average weekday 06:00-22:00 flow per cycleway site, wave and direction."""
    return Models(spark, data_dir).weekday_flow_cycleway


def dominant_season_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both programmes' flows, each site restricted to its most surveyed season."""
    return Models(spark, data_dir).dominant_season_flows


def flow_change(spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Peak flow per site and its change against last year, 2019 and 2015."""
    return Models(spark, data_dir).flow_change(as_of_year)


def flow_change_most_recent(spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Change against last year, 2019 and 2015 from the site's newest surveyed year."""
    return Models(spark, data_dir).flow_change_most_recent(as_of_year)


# --- network ---------------------------------------------------------------------------

def clean_group_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network length per functional area and survey road type, also stored as a CSV lookup."""
    lengths = Models(spark, data_dir).clean_group_lengths
    ingest.store_seed(lengths, dataset_root(spark, data_dir), "clean_group_lengths")
    return lengths


def cycle_km_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratum mean flow expanded by network length, per wave and stratum."""
    return Models(spark, data_dir).cycle_km_volume


def cycle_km_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycle-km with sites measured by two-way average weekday daily flow."""
    return Models(spark, data_dir).cycle_km_volume_daily


def cycle_km_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycle-km per network km per functional area, summed over waves."""
    return Models(spark, data_dir).cycle_km_intensity


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycle-km, network km and intensity per wave for each area and the city."""
    return Models(spark, data_dir).volume_rollup


def road_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each road type's share of the wave's cycle-km."""
    return network.road_type_share(Models(spark, data_dir).cycle_km_volume)


def volume_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling error of the cycle-km and share of the network sampled, per wave, area and city."""
    m = Models(spark, data_dir)
    return network.volume_confidence(m.fact_strategic, m.dim_locations, m.clean_group_lengths)


def intensity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas ranked by intensity per wave, flagged below the city figure."""
    return network.intensity_ranking(Models(spark, data_dir).volume_rollup)


def network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network km per functional area and its share of the network."""
    return network.network_coverage(Models(spark, data_dir).clean_group_lengths)


# --- analyses ------------------------------------------------------------------------

def top_sites(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest sites per wave by two-way average weekday flow."""
    return insights.top_sites(Models(spark, data_dir).dominant_season_flows, k)


def seasonal_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: spring and autumn mean flow and their percentage difference."""
    return insights.seasonal_variation(Models(spark, data_dir).all_flows)


def flow_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean site flow and number of sites per year, area and borough."""
    return insights.flow_by_borough(Models(spark, data_dir).dominant_season_flows)


def flow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and year: flow, change from the previous year, trend and 2019 index."""
    return insights.flow_trend(Models(spark, data_dir).dominant_season_flows)


def site_flow_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and year: flow indexed against the site's first surveyed year."""
    return insights.site_flow_index(Models(spark, data_dir).dominant_season_flows)


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest weekday hour per programme, site and wave with its share of the day."""
    m = Models(spark, data_dir)
    return insights.peak_periods(insights.programme_facts(m.fact_strategic, m.fact_cycleway))


def direction_shift(spark: SparkSession, data_dir: str, y0: int = 2019, y1: int = 2024) -> DataFrame:
    """Each direction's share of site flow in two years and the difference."""
    return insights.direction_shift(Models(spark, data_dir).dominant_season_flows, y0, y1)


def before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cycleway flow before and after each site's scheme opened."""
    m = Models(spark, data_dir)
    return insights.before_after(m.weekday_flow_cycleway, m.table("scheme_openings"))


def scheme_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each mode's traffic since each scheme opened, set against sites without a scheme."""
    m = Models(spark, data_dir)
    return insights.scheme_impact(m.programme_rows("cycleway"), m.table("scheme_openings"))


def growth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth per area and year against 2019, whichever sites each year surveyed."""
    m = Models(spark, data_dir)
    return growth.growth_index(insights.flow_trend(m.dominant_season_flows), m.dim_locations)


def growth_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites around which cycling has grown or declined since 2019 more than chance explains."""
    m = Models(spark, data_dir)
    return growth.growth_hotspots(m.flow_change_most_recent(), m.dim_locations)


def flow_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that each weekday flow has had, with the time for which it was the current one."""
    return revisions.flow_revisions(read_counts(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical weekday hourly flow per programme, functional area and hour."""
    m = Models(spark, data_dir)
    return insights.hourly_profile(insights.programme_facts(m.fact_strategic, m.fact_cycleway), m.dim_locations)


def weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekday daytime count per programme, area and tidied weather."""
    m = Models(spark, data_dir)
    return insights.weather_effect(insights.programme_facts(m.fact_strategic, m.fact_cycleway), m.dim_locations)


def peak_share_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of weekday volume in the morning and evening peaks per programme, area and year."""
    m = Models(spark, data_dir)
    return insights.peak_share_by_area(insights.programme_facts(m.fact_strategic, m.fact_cycleway), m.dim_locations)


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct sites per programme and wave."""
    return insights.approx_distinct_sites(Models(spark, data_dir).lake)


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate flow quantiles per programme and year."""
    return insights.approx_flow_quantiles(Models(spark, data_dir).tagged_flows)


def impute_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts filled from the same site, wave, direction, mode and slot."""
    return insights.impute_missing_counts(Models(spark, data_dir).lake)


def site_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: first and last year, waves and programmes surveyed."""
    return insights.site_activity_span(Models(spark, data_dir).tagged_flows)


def count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausibly large counts against their site, mode and direction mean."""
    return insights.count_outliers(Models(spark, data_dir).lake)


# --- data quality ----------------------------------------------------------------------

def register_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows discarded as repeats, with the kept line."""
    return staging.register_duplicates(Models(spark, data_dir).table("sites"))


def survey_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the 64 daytime quarter-hour slots present per survey unit."""
    return quality.survey_completeness(Models(spark, data_dir).lake)


def orphan_count_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted sites missing from the register."""
    m = Models(spark, data_dir)
    return quality.orphan_count_sites(m.lake, m.stage_locations)


def unknown_site_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered sites whose codes decode to Unknown."""
    m = Models(spark, data_dir)
    return quality.unknown_site_codes(m.dim_locations, m.stage_locations)


def wave_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wave labels as written with parsed year, season, size and dates."""
    return quality.wave_catalog(Models(spark, data_dir).lake)


def date_wave_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose date year differs from their wave year, per file and wave."""
    return quality.date_wave_mismatch(Models(spark, data_dir).lake)


def day_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose day label contradicts the calendar, per file."""
    return quality.day_label_mismatch(Models(spark, data_dir).lake)


def duplicate_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per current file version."""
    return lake.duplicate_count_rows(Models(spark, data_dir).lake)


def missing_counts_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows without a count per site and wave."""
    return quality.missing_counts_by_site(Models(spark, data_dir).lake)


def mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of counted traffic by mode per programme and wave."""
    return quality.mode_share(Models(spark, data_dir).lake)


def programme_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites counted by both programmes."""
    return quality.programme_overlap(Models(spark, data_dir).lake)


def dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count rows of the current lake with their number of copies."""
    return lake.dedup_observations(Models(spark, data_dir).lake)


def file_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest against previous version of each republished file."""
    from pedalflow.sources.tables import read_counts
    return lake.file_version_changes(read_counts(spark, data_dir))


def data_tests(spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Not-null data tests on the change model."""
    return quality.data_tests(Models(spark, data_dir).flow_change(as_of_year))


def staging_smoke_sample(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """A small arbitrary sample of strategic staging for development builds."""
    return staging.sample_rows(Models(spark, data_dir).stage_strategic, n)


# --- discovery, repair and loading -----------------------------------------------------

def discover_cycleway_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published cycleway count files with their lake object names; fails when none."""
    return discover(read_table(spark, data_dir, "listing"), "cycleway")


def discover_strategic_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strategic spring files to load with their lake object names; fails when none."""
    return discover(read_table(spark, data_dir, "listing"), "strategic")


def repair_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole 11-field records rebuilt from the raw lines of every count file."""
    records, _ = repair.repair_lines(read_table(spark, data_dir, "count_lines"))
    return records.select(*repair.RECORD_COLUMNS)


def quarantine_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line, buffer or record that loading refuses, with the reason."""
    records, rejects = repair.repair_lines(read_table(spark, data_dir, "count_lines"))
    data, bad_header = repair.split_header(records)
    bad_count = (repair.parse_records(data).filter(F.col("status") == "bad_count")
                 .select("source_file", "line_no", F.col("record").alias("text"), F.lit("bad_count").alias("reason")))
    return rejects.unionByName(bad_header).unionByName(bad_count).select(*repair.REJECT_COLUMNS)


def validate_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each count file's first line checked against the expected header."""
    return repair.file_headers(read_table(spark, data_dir, "count_lines"))


def _load(spark: SparkSession, data_dir: str, programme: str) -> ingest.LoadResult:
    return ingest.load_counts(spark, read_table(spark, data_dir, "count_lines"),
                              read_table(spark, data_dir, "listing"), programme, dataset_root(spark, data_dir))


def ingest_cycleway_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cycleway count files from raw lines into the typed lake; returns the landed rows."""
    return _load(spark, data_dir, "cycleway").rows


def ingest_strategic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load strategic spring count files from raw lines into the typed lake; returns the landed rows."""
    return _load(spark, data_dir, "strategic").rows


def count_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded count file: kept, empty, duplicate rows, invalid dates, missing path and count."""
    lines = read_table(spark, data_dir, "count_lines")
    listing = read_table(spark, data_dir, "listing")
    parts = []
    for programme in ("cycleway", "strategic"):
        files = discover(listing, programme)
        staged = ingest.stage_count_lines(lines, files)
        present = lines.select("source_file").distinct().join(
            files.select(F.col("key").alias("source_file")), "source_file", "left_semi")
        parts.append(repair.quality_profile(staged, present))
    return parts[0].unionByName(parts[1])


def ingest_site_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the site register (first row per site), store it as Parquet and register it."""
    return ingest.load_register(spark, read_table(spark, data_dir, "sites"), dataset_root(spark, data_dir))


def store_current_lake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current lake written partitioned by source file, read back from storage."""
    return ingest.store_lake(spark, Models(spark, data_dir).lake, dataset_root(spark, data_dir))


def merge_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly published files of both programmes into the count lake."""
    root = dataset_root(spark, data_dir)
    incoming = None
    for programme in ("cycleway", "strategic"):
        rows = ingest.loaded_as_lake_rows(_load(spark, data_dir, programme), programme)
        incoming = rows if incoming is None else incoming.unionByName(rows)
    return ingest.merge_into_lake(spark, Models(spark, data_dir).lake, incoming, root)


def network_length_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road network length per monitoring zone and road class from segment geometry."""
    from pedalflow.operators.geometry import network_length_by_zone as measure
    return measure(read_table(spark, data_dir, "road_segments"), read_table(spark, data_dir, "zones"))


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows of lines that loading refuses only for a quoted comma or surplus commas at their end."""
    return recovery.recovered_rows(read_table(spark, data_dir, "count_lines"))


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed and arriving files whole or not at all; one row per file with its status."""
    lines = read_table(spark, data_dir, "count_lines").unionByName(read_table(spark, data_dir, "arriving_lines"))
    return strict.load_whole_files(lines, read_table(spark, data_dir, "file_receipts"), dataset_root(spark, data_dir))


def load_changed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complete files with renamed or reordered columns; returns their typed rows."""
    lines = read_table(spark, data_dir, "count_lines").unionByName(read_table(spark, data_dir, "arriving_lines"))
    return layouts.load_changed_layouts(lines, read_table(spark, data_dir, "file_receipts"), dataset_root(spark, data_dir))


def publish_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merged lake's two programmes and the site register as named tables; one row per table, read by name."""
    merged = merge_new_files(spark, data_dir)
    tables = {publish.STRATEGIC: merged.where("programme = 'strategic'"), publish.CYCLEWAYS: merged.where("programme = 'cycleway'"),
              publish.LOCATIONS: ingest_site_register(spark, data_dir)}
    return reduce(DataFrame.unionByName, [publish.table_summary(publish.publish_table(rows, name), name) for name, rows in tables.items()])


def site_network_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered road type and area of each site beside the nearest road segment and the zone around it."""
    return matching.site_network_match(Models(spark, data_dir).dim_locations, read_table(spark, data_dir, "road_segments"),
                                       read_table(spark, data_dir, "zones"))


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every model: stored tables, the CSV seed and views; rows per model."""
    from pedalflow.plans.build import build_models as build
    return build(spark, data_dir)


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily refresh: discover, load, merge, rebuild models and run data tests."""
    from pedalflow.plans.build import refresh_all as refresh
    return refresh(spark, data_dir)


# --- continuous jobs -------------------------------------------------------------------

def _stream_source(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table's Parquet files read as a stream (new files are new input), be the table a file or a folder."""
    from pedalflow.sources.tables import TABLE_SCHEMAS
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(f"{data_dir.rstrip('/')}/{name}*.parquet")


def _receive_lines(spark: SparkSession, data_dir: str, table: str, root: str) -> None:
    """Load all lines and receipts that have not been read yet."""
    received = received_lines.feed(_stream_source(spark, data_dir, table), _stream_source(spark, data_dir, "file_receipts"))
    received_lines.start_line_stream(received, root, f"{root}/_checkpoint", {"availableNow": True}).awaitTermination()


def stream_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous load of count lines into typed rows; runs until the input is drained
    (resuming from its checkpoint) and returns the typed rows of all listed files."""
    root = dataset_root(spark, data_dir) + "/stream_count_lines"
    _receive_lines(spark, data_dir, "count_lines", root)
    return received_lines.typed_rows(spark, root, read_table(spark, data_dir, "listing"))


def stream_quarantine_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused lines of files in delivery. A record cut off at the end of a file waits until the file is finished."""
    root = dataset_root(spark, data_dir) + "/stream_arriving_lines"
    _receive_lines(spark, data_dir, "arriving_lines", root)
    return received_lines.refused_lines(spark, root)


def stream_weekday_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously maintained weekday flows of both programmes; runs until the input is
    drained (resuming from its checkpoint) and returns the current flows."""
    from pedalflow.streaming.weekday_flow import current_flows, start_weekday_flow_stream
    root = dataset_root(spark, data_dir) + "/stream_weekday_flow"
    streams = [_stream_source(spark, data_dir, f"{p}_counts").withColumn("programme", F.lit(p))
               for p in ("strategic", "cycleway")]
    q = start_weekday_flow_stream(streams[0].unionByName(streams[1]), root, f"{root}/_checkpoint",
                                  trigger={"availableNow": True})
    q.awaitTermination()
    return current_flows(spark, root, Models(spark, data_dir).dim_locations)


# --- learned views ---------------------------------------------------------------------

def site_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites grouped into daily-profile types by clustering their weekday hourly shares."""
    from pedalflow.operators.profiles import site_profile_clusters as cluster
    m = Models(spark, data_dir)
    return cluster(insights.programme_facts(m.fact_strategic, m.fact_cycleway))


def flow_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site weekday flow learned from area, road type, season and year; estimates for
    held-out sites next to the observed flows."""
    from pedalflow.operators.profiles import flow_forecast
    return flow_forecast(Models(spark, data_dir).tagged_flows)


def unsurveyed_flow_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated weekday flow of every site in each period in which it was not counted.

    The error on withheld surveys, beside that of the plain mean, is logged and kept as the model `unsurveyed_flow_errors`.
    """
    m = Models(spark, data_dir)
    observed = stored(estimates.observed_flows(m.tagged_flows))
    errors = ingest.store_model(spark, estimates.estimate_errors(observed, m.dim_locations), dataset_root(spark, data_dir), "unsurveyed_flow_errors")
    log.info("errors of the flow estimates: %s", errors.first())
    return estimates.unsurveyed_flows(observed, m.dim_locations)
