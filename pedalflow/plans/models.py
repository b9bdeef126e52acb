"""The model graph over one input folder: lake, staging, star schema and metric models.

`Models` builds each model once per instance as a lazy DataFrame from the
tables in a folder; the query functions in `pedalflow.plans.jobs` pick the model
they answer with. Nothing here runs a Spark job until a result is used.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators import flows, lake, network, staging
from pedalflow.sources.tables import read_counts, read_table

AS_OF_YEAR = 2025


class Models:
    """Lazy model graph of the survey tables in `data_dir`."""

    def __init__(self, spark: SparkSession, data_dir: str, lake_rows: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._lake_rows = lake_rows

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # lake and staging -------------------------------------------------------------
    @cached_property
    def lake(self) -> DataFrame:
        """Current count rows of both programmes (latest version of every file)."""
        if self._lake_rows is not None:
            return self._lake_rows
        return lake.current_versions(read_counts(self.spark, self.data_dir))

    def programme_rows(self, programme: str) -> DataFrame:
        return self.lake.filter(F.col("programme") == programme)

    @cached_property
    def stage_strategic(self) -> DataFrame:
        return staging.stage_strategic(self.programme_rows("strategic"))

    @cached_property
    def stage_cycleway(self) -> DataFrame:
        return staging.stage_cycleway(self.programme_rows("cycleway"))

    @cached_property
    def fact_strategic(self) -> DataFrame:
        return staging.to_fact(self.stage_strategic)

    @cached_property
    def fact_cycleway(self) -> DataFrame:
        return staging.to_fact(self.stage_cycleway)

    # register and dimensions ------------------------------------------------------
    @cached_property
    def register(self) -> DataFrame:
        return staging.ingest_site_register(self.table("sites"))

    @cached_property
    def stage_locations(self) -> DataFrame:
        return staging.stage_locations(self.register)

    @cached_property
    def dim_functional_areas(self) -> DataFrame:
        return staging.dim_functional_areas(self.stage_locations)

    @cached_property
    def dim_road_types(self) -> DataFrame:
        return staging.dim_road_types(self.stage_locations)

    @cached_property
    def dim_locations(self) -> DataFrame:
        return staging.dim_locations(self.stage_locations)

    @cached_property
    def enriched_strategic(self) -> DataFrame:
        return staging.enrich(self.fact_strategic, self.dim_locations)

    @cached_property
    def enriched_cycleway(self) -> DataFrame:
        return staging.enrich(self.fact_cycleway, self.dim_locations)

    # flows -------------------------------------------------------------------------
    @cached_property
    def weekday_flow_strategic(self) -> DataFrame:
        return flows.weekday_flow(self.fact_strategic, self.dim_locations)

    @cached_property
    def weekday_flow_cycleway(self) -> DataFrame:
        return flows.weekday_flow(self.fact_cycleway, self.dim_locations)

    @cached_property
    def all_flows(self) -> DataFrame:
        """Both programmes' flows, duplicates kept, no programme column."""
        return self.weekday_flow_cycleway.unionByName(self.weekday_flow_strategic)

    @cached_property
    def tagged_flows(self) -> DataFrame:
        """Both programmes' flows with a programme column."""
        return (self.weekday_flow_strategic.withColumn("programme", F.lit("strategic"))
                .unionByName(self.weekday_flow_cycleway.withColumn("programme", F.lit("cycleway"))))

    @cached_property
    def dominant_season_flows(self) -> DataFrame:
        return flows.dominant_season_flows(self.all_flows)

    def flow_change(self, as_of_year: int = AS_OF_YEAR) -> DataFrame:
        return flows.flow_change(self.dominant_season_flows, as_of_year)

    def flow_change_most_recent(self, as_of_year: int = AS_OF_YEAR) -> DataFrame:
        return flows.flow_change_most_recent(self.dominant_season_flows, as_of_year)

    # network -----------------------------------------------------------------------
    @cached_property
    def clean_group_lengths(self) -> DataFrame:
        return network.clean_group_lengths(self.table("network_lengths"))

    @cached_property
    def cycle_km_volume(self) -> DataFrame:
        return network.cycle_km_volume(self.fact_strategic, self.dim_locations, self.clean_group_lengths)

    @cached_property
    def cycle_km_volume_daily(self) -> DataFrame:
        return network.cycle_km_volume_daily(self.weekday_flow_strategic, self.clean_group_lengths)

    @cached_property
    def cycle_km_intensity(self) -> DataFrame:
        return network.cycle_km_intensity(self.cycle_km_volume)

    @cached_property
    def volume_rollup(self) -> DataFrame:
        return network.volume_rollup(self.cycle_km_volume)
