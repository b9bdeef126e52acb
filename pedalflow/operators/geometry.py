"""Road network length per monitoring zone, measured from segment geometry.

Coordinates are planar grid metres. A segment counts with its straight-line
length, in the zone whose boundary ring contains its midpoint (even-odd rule);
when nested zones all contain it, the alphabetically least zone name wins.
Segments are not clipped, and segments in no zone are dropped.

Plan: zone boundaries are few and fixed, while segments grow with the network.
A square grid covers the zones. Each ring edge is listed under the horizontal
grid bands it spans, so a point only meets the few edges of its own band. Every
grid cell of a zone's box is classed once: inside, outside, or on the boundary
(an edge passes near it). Segment midpoints are equi-joined to the cells of
their grid square (a small table that Spark broadcasts); midpoints in inside
cells need no test, and those in boundary cells run the even-odd count over
their band's edges as a JVM higher-order function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of grid cells along the longest side of all zone boxes.
GRID_CELLS = 64

def _odd_crossings(px: str, py: str) -> str:
    """SQL: true when a ray from (px, py) to +x crosses the band's edges an odd number of times."""
    return (f"size(filter(edges, e -> ((e.y0 > {py}) <> (e.y1 > {py})) AND "
            f"({px} < e.x0 + (e.x1 - e.x0) * try_divide({py} - e.y0, e.y1 - e.y0)))) % 2 = 1")


def ring_edges(zones: DataFrame) -> DataFrame:
    """(zone, x0, y0, x1, y1) for every edge of every closed ring."""
    edge = ("transform(sequence(1, size(ring) - 1), i -> named_struct("
            "'x0', ring[i - 1].x, 'y0', ring[i - 1].y, 'x1', ring[i].x, 'y1', ring[i].y))")
    return zones.select("zone", F.explode(F.expr(edge)).alias("e")).select("zone", "e.*")


def zone_cells(zones: DataFrame, cell_m: float) -> DataFrame:
    """(zone, cx, cy, state, edges): the grid cells of each zone's box that are not outside
    the zone, with state 'inside' or 'boundary' and the edges of the cell's band."""
    edges = ring_edges(zones)
    lo = F.floor(F.least("y0", "y1") / cell_m)
    hi = F.floor(F.greatest("y0", "y1") / cell_m)
    bands = (edges.withColumn("cy", F.explode(F.sequence(lo, hi)))
             .groupBy("zone", "cy").agg(F.collect_list(F.struct("x0", "y0", "x1", "y1")).alias("edges")))
    xs = F.transform("ring", lambda p: p["x"])
    ys = F.transform("ring", lambda p: p["y"])
    boxes = zones.select(
        "zone",
        F.explode(F.sequence(F.floor(F.array_min(xs) / cell_m), F.floor(F.array_max(xs) / cell_m))).alias("cx"),
        F.floor(F.array_min(ys) / cell_m).alias("y0"), F.floor(F.array_max(ys) / cell_m).alias("y1"))
    cells = (boxes.withColumn("cy", F.explode(F.sequence("y0", "y1"))).select("zone", "cx", "cy")
             .join(bands, ["zone", "cy"], "left")
             .withColumn("edges", F.coalesce("edges", F.array().cast(
                 "array<struct<x0: double, y0: double, x1: double, y1: double>>"))))
    left = F.col("cx") * cell_m
    near = F.exists("edges", lambda e: (F.greatest(e["x0"], e["x1"]) >= left)
                    & (F.least(e["x0"], e["x1"]) <= left + cell_m))
    centre = cells.withColumn("px", (F.col("cx") + 0.5) * cell_m).withColumn("py", (F.col("cy") + 0.5) * cell_m)
    state = (F.when(near, F.lit("boundary"))
             .when(F.expr(_odd_crossings("px", "py")), F.lit("inside"))
             .otherwise(F.lit("outside")))
    return (centre.withColumn("state", state).filter(F.col("state") != "outside")
            .select("zone", "cx", "cy", "state", "edges"))


def grid_size(zones: DataFrame, cells: int = GRID_CELLS) -> float:
    """Cell size in metres: the longest zone-box side over `cells` (one small aggregate)."""
    xs = F.transform("ring", lambda p: p["x"])
    ys = F.transform("ring", lambda p: p["y"])
    ext = zones.agg(
        F.max(F.array_max(xs)).alias("xmax"), F.min(F.array_min(xs)).alias("xmin"),
        F.max(F.array_max(ys)).alias("ymax"), F.min(F.array_min(ys)).alias("ymin")).first()
    if ext is None or ext["xmax"] is None:
        return 1.0
    side = max(ext["xmax"] - ext["xmin"], ext["ymax"] - ext["ymin"])
    return max(side / cells, 1.0)


def containing_zone(points: DataFrame, zones: DataFrame, cell_m: float | None = None) -> DataFrame:
    """The columns of points (id, x, y, ...) and the alphabetically least zone around each; points in no zone are dropped."""
    cell = grid_size(zones) if cell_m is None else cell_m
    located = points.withColumn("cx", F.floor(F.col("x") / cell)).withColumn("cy", F.floor(F.col("y") / cell))
    candidates = located.join(zone_cells(zones, cell), ["cx", "cy"])
    inside = candidates.filter((F.col("state") == "inside") | F.expr(_odd_crossings("x", "y")))
    return inside.groupBy(*points.columns).agg(F.min("zone").alias("zone"))


def network_length_by_zone(segments: DataFrame, zones: DataFrame, cell_m: float | None = None) -> DataFrame:
    """Total segment length in metres per zone and road class (NULL class is a group)."""
    mids = segments.select(
        "segment_id", "road_class",
        F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")).alias("length"),
        ((F.col("x1") + F.col("x2")) / 2.0).alias("x"),
        ((F.col("y1") + F.col("y2")) / 2.0).alias("y"))
    per_segment = containing_zone(mids, zones, cell_m).withColumnRenamed("zone", "zone_min")
    return per_segment.groupBy("zone_min", "road_class").agg(F.sum("length").alias("length"))
