"""Survey sites matched to the road network and to each other: nearest road segment, zone and nearest other sites.

The nearest segment is found by descending a grid. Every segment belongs to the finest cell that holds its
midpoint, and each cell of each level knows the box around its segments. No segment of a cell is nearer to a site
than its box, and one at least is as near as the box's farthest corner. So each level keeps only the cells whose box
is nearer than the farthest corner of the best one, and a site ends up with a few of the finest cells, wherever it
lies. Only their segments are measured, and the result is exact. Nearest sites are found likewise, with the farthest
corner of as many boxes as hold enough sites.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.operators.geometry import containing_zone
from pedalflow.operators.network import recode_road_class
from pedalflow.sources.storage import stored

# Segments that a finest cell holds on average.
CELL_SEGMENTS = 8
# Metres by which computed distances may be off.
ROUNDING = 1e-3
BOX = ["left", "low", "right", "high"]


def _cells(segments: DataFrame, levels: int) -> list[DataFrame]:
    """For each level, finest first, the cells that hold segments: (cx, cy), the box around their segments and their number n."""
    smallest = [F.min("left").alias("left"), F.min("low").alias("low"), F.max("right").alias("right"), F.max("high").alias("high")]
    found = [stored(segments.groupBy("cx", "cy").agg(*smallest, F.count("*").alias("n")))]
    for _ in range(levels):
        up = found[-1].groupBy(F.shiftright("cx", 1).alias("cx"), F.shiftright("cy", 1).alias("cy"))
        found.append(stored(up.agg(*smallest, F.sum("n").alias("n"))))
    return found


def _grid(rows: DataFrame, x: Column, y: Column) -> tuple[int, Column, Column]:
    """Levels of a square grid with a cell for every few rows, and the finest cell (cx, cy) of a row at (x, y)."""
    n, left, low, right, high = rows.agg(F.count("*"), F.min(x), F.min(y), F.max(x), F.max(y)).first()
    levels = max(0, math.ceil(math.log2(n / CELL_SEGMENTS + 1) / 2)) if n else 0
    side = max(right - left, high - low, 1.0) if n else 1.0
    step, last = side / 2 ** levels, 2 ** levels - 1

    def cell(at: Column, first: float | None) -> Column:
        return F.least(F.floor((at - (first or 0.0)) / step), F.lit(last)).cast("long")

    return levels, cell(x, left).alias("cx"), cell(y, low).alias("cy")


def _to_box() -> tuple[Column, Column]:
    """Distances from (x, y) to a box and to its farthest corner."""
    x, y, left, low, right, high = (F.col(c) for c in ("x", "y", *BOX))
    near = F.hypot(F.greatest(left - x, x - right, F.lit(0.0)), F.greatest(low - y, y - high, F.lit(0.0)))
    return near, F.hypot(F.greatest(x - left, right - x), F.greatest(y - low, high - y))


def segment_distance(x: Column, y: Column) -> Column:
    """Distance from a point to the segment x1, y1, x2, y2, ends included."""
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    length = dx * dx + dy * dy
    along = F.when(length > 0, ((x - F.col("x1")) * dx + (y - F.col("y1")) * dy) / length).otherwise(0.0)
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))

    def at(start: str, end: str, step: Column) -> Column:
        # Exactly the end point behind the end, so that segments that meet there are equally near.
        return F.when(along == 1, F.col(end)).otherwise(F.col(start) + along * step)

    return F.hypot(x - at("x1", "x2", dx), y - at("y1", "y2", dy))


def nearest_segments(points: DataFrame, segments: DataFrame) -> DataFrame:
    """Points (id, x, y) with the nearest segment's id, road_class and distance_m; the smallest segment_id on a tie.

    Without segments there are no rows.
    """
    x, y = (F.col("x1") + F.col("x2")) / 2, (F.col("y1") + F.col("y2")) / 2
    levels, cx, cy = _grid(segments, x, y)
    filed = segments.select("segment_id", "road_class", "x1", "y1", "x2", "y2", cx, cy,
                            F.least("x1", "x2").alias("left"), F.least("y1", "y2").alias("low"),
                            F.greatest("x1", "x2").alias("right"), F.greatest("y1", "y2").alias("high"))
    near, far = _to_box()
    found = points.select("id", "x", "y", F.lit(0).cast("long").alias("cx"), F.lit(0).cast("long").alias("cy"))
    best = F.min("far").over(Window.partitionBy("id", "x", "y"))
    for cells in reversed(_cells(filed, levels)[:-1]):
        cells = cells.select("cx", "cy", *BOX, F.shiftright("cx", 1).alias("ux"), F.shiftright("cy", 1).alias("uy"))
        found = (found.withColumnsRenamed({"cx": "ux", "cy": "uy"}).join(cells, ["ux", "uy"])
                 .select("id", "x", "y", "cx", "cy", near.alias("near"), far.alias("far"))
                 .withColumn("best", best).where(F.col("near") <= F.col("best") + ROUNDING).select("id", "x", "y", "cx", "cy"))
    measured = found.join(filed.drop(*BOX), ["cx", "cy"]).withColumn("distance_m", segment_distance(F.col("x"), F.col("y")))
    first = F.min(F.struct("distance_m", "segment_id", "road_class")).alias("first")
    return measured.groupBy("id", "x", "y").agg(first).select("id", "x", "y", "first.*")


def nearest_points(points: DataFrame, k: int) -> DataFrame:
    """For each point (id, x, y) the ids (`other`) of the k other points nearest to it, smaller ids first on a tie.

    Ids must be unique and coordinates finite. With too few points, all others are there.
    """
    # Of the points in one place, no others than the first k + 1 can be among the nearest of any point.
    in_place = F.row_number().over(Window.partitionBy("x", "y").orderBy("id"))
    useful = points.select("id", "x", "y").withColumn("nth", in_place).where(F.col("nth") <= k + 1)
    levels, cx, cy = _grid(useful, F.col("x"), F.col("y"))
    filed = useful.select(F.col("id").alias("other"), F.col("x").alias("ox"), F.col("y").alias("oy"), cx, cy)
    boxes = filed.select("cx", "cy", F.col("ox").alias("left"), F.col("oy").alias("low"), F.col("ox").alias("right"), F.col("oy").alias("high"))

    near, far = _to_box()
    found = points.select("id", "x", "y", F.lit(0).cast("long").alias("cx"), F.lit(0).cast("long").alias("cy"))
    held = F.sum("n").over(Window.partitionBy("id").orderBy("far"))
    reach = F.min(F.when(F.col("held") > k, F.col("far"))).over(Window.partitionBy("id"))
    for cells in reversed(_cells(boxes, levels)[:-1]):
        cells = cells.select("cx", "cy", *BOX, "n", F.shiftright("cx", 1).alias("ux"), F.shiftright("cy", 1).alias("uy"))
        found = (found.withColumnsRenamed({"cx": "ux", "cy": "uy"}).join(cells, ["ux", "uy"])
                 .select("id", "x", "y", "cx", "cy", "n", near.alias("near"), far.alias("far"))
                 .withColumn("held", held).withColumn("reach", reach)
                 .where(F.col("reach").isNull() | (F.col("near") <= F.col("reach") + ROUNDING)).select("id", "x", "y", "cx", "cy"))
    dx, dy = F.col("x") - F.col("ox"), F.col("y") - F.col("oy")
    place = F.row_number().over(Window.partitionBy("id").orderBy("apart", "other"))
    return (found.join(filed, ["cx", "cy"]).where("id <> other").select("id", "other", (dx * dx + dy * dy).alias("apart"))
            .withColumn("place", place).where(F.col("place") <= k).select("id", "other"))


def site_network_match(locations: DataFrame, segments: DataFrame, zones: DataFrame) -> DataFrame:
    """Each located site's registered road type and area beside those of the nearest segment and the zone around it."""
    sites = (locations.where("easting_uk_grid is not null and northing_uk_grid is not null")
             .withColumnsRenamed({"site_id": "id", "easting_uk_grid": "x", "northing_uk_grid": "y"}).select("id", "x", "y", "road_type", "functional_area"))
    nearest = nearest_segments(sites, segments).select("id", "segment_id", "distance_m", recode_road_class().alias("network_road_type"))
    zone = containing_zone(sites, zones).select("id", "zone")
    return sites.join(nearest, "id", "left").join(zone, "id", "left").select(
        F.col("id").alias("site_id"), "segment_id", "distance_m", "network_road_type",
        (F.col("network_road_type") == F.col("road_type")).alias("road_type_agrees"), "zone",
        (F.col("zone") == F.col("functional_area")).alias("area_agrees"))
