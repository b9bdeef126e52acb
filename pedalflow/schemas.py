"""Column lists, value lists and fixed parameters of the count-survey data model.

Every table is a flat, nullable schema. Count rows carry the interval start as
``time_s`` (integer seconds since midnight) so that time filters stay plain
integer predicates that Parquet can push down.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven data columns of a count row, in the order of the published CSV files.
COUNT_COLUMNS = [
    "wave", "site_id", "date", "weather", "time_s", "day",
    "round", "direction", "path", "mode", "count",
]

# Fact column order: the interval time sits before the weather.
FACT_COLUMNS = [
    "wave", "site_id", "date", "time_s", "weather", "day",
    "round", "direction", "path", "mode", "count",
]

COUNT_SCHEMA = T.StructType([
    T.StructField("wave", T.StringType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("weather", T.StringType()),
    T.StructField("time_s", T.IntegerType()),
    T.StructField("day", T.StringType()),
    T.StructField("round", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("count", T.LongType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# The eleven data columns of the site register, as landed.
SITE_COLUMNS = [
    "site_id", "location_description", "borough", "functional_area", "road_type",
    "strategic_panel", "legacy_site_id", "easting", "northing", "latitude", "longitude",
]

# Site attributes that the wide facts carry, in order.
LOCATION_COLUMNS = [
    "site_id", "location_description", "borough", "functional_area", "road_type",
    "easting_uk_grid", "northing_uk_grid", "latitude", "longitude",
]

# Header line of a published count file.
CSV_HEADER = "Wave,SiteID,Date,Weather,Time,Day,Round,Direction,Path,Mode,Count"
CSV_FIELDS = 11

# Field texts that mean "no value" (the pandas defaults for missing values).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Mode excluded from strategic staging.
PEDESTRIANS = "Pedestrians"

# Motor-vehicle modes excluded from cycleway staging.
MOTOR_MODES = [
    "All motor vehicles", "Buses", "Cars", "Coaches",
    "Heavy goods vehicles (HGVs)", "Light goods vehicles (LGVs)",
    "Medium goods vehicles (MGVs)", "Motorcycles", "Taxis",
]

# Functional-area code prefixes and their labels; anything else is Unknown.
FUNCTIONAL_AREA_LABELS = {"01": "Central", "02": "Inner", "03": "Outer"}

# Road-type code prefixes and their labels; anything else is Unknown.
ROAD_TYPE_LABELS = {
    "01": "A Road",
    "02": "B Road",
    "03": "Minor Road",
    "04": "Local Street",
    "05": "Motor vehicle-free",
    "0": "Unclassified",
}

UNKNOWN = "Unknown"

# Raw network road classes recoded to survey road types; other classes pass through.
ROAD_CLASS_RECODE = {
    "Local Road": "Local Street",
    "Local Access Road": "Local Street",
    "Restricted Local Access Road": "Motor vehicle-free",
}
UNCLASSIFIED = "Unclassified"

# Weekday flow window, [06:00, 22:00) in seconds, and its quarter-hour slot count.
DAY_START_S = 6 * 3600
DAY_END_S = 22 * 3600
SLOT_S = 900
DAY_SLOTS = (DAY_END_S - DAY_START_S) // SLOT_S

SEASONS = ("spring", "summer", "autumn", "winter")

# Baseline years of the change model.
BASELINE_YEARS = (2019, 2015)

PROGRAMMES = ("strategic", "cycleway")
COUNT_TABLES = {"strategic": "strategic_counts", "cycleway": "cycleway_counts"}
