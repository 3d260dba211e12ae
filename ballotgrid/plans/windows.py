"""What a map window shows: features of all layers that meet a rectangle of longitude and latitude.

The stored layers of ``layers.write_bbox_index`` lie along a space-filling curve
and have a box for each feature, so a small window reads few of their row groups.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import lcc_forward_sql, to_lonlat
from ..sources.tables import GEOMETRY, POLYGON_LAYERS
from .layers import METRE_LAYERS, layer_bbox_index

#: West, south, east and north in degrees.
Window = tuple[float, float, float, float]

#: Columns of a stored layer.
STORED = f"fid long, vintage int, xmin double, ymin double, xmax double, ymax double, geometry {GEOMETRY.simpleString()}"

#: Metres that an edge straight in degrees may lie outside the box of its ends in metres; enough for edges of 500 km.
BULGE = 5_000


def window_in_metres(spark: SparkSession, window: Window) -> Window:
    """The box of a window in EPSG:3081, from points along its sides."""
    west, south, east, north = window
    t = "id % 501 / 500D"
    side = spark.range(4 * 501).select(
        F.expr(f"CASE id div 501 WHEN 0 THEN {west}D WHEN 1 THEN {east}D ELSE {west}D + ({t}) * ({east}D - {west}D) END").alias("lon"),
        F.expr(f"CASE id div 501 WHEN 2 THEN {south}D WHEN 3 THEN {north}D ELSE {south}D + ({t}) * ({north}D - {south}D) END").alias("lat"))
    x, y = map(F.expr, lcc_forward_sql("lon", "lat"))
    return tuple(side.select(x.alias("x"), y.alias("y")).agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first())


def _meets(geometry: str, window: Window) -> str:
    """SQL: a geometry in degrees shares a point with the window, borders included.

    A vertex lies in it; or an edge passes through it and so meets one of its
    diagonals; or no edge meets it and a corner lies inside the polygon.
    """
    west, south, east, north = (f"{v!r}D" for v in window)

    def edges(r: str, test: str) -> str:
        return f"exists(sequence(1, size({r}) - 1), i -> size({r}) > 1 AND {test})".replace("@a", f"{r}[i - 1]").replace("@b", f"{r}[i]")

    def turn(a: tuple[str, str], b: tuple[str, str], c: tuple[str, str]) -> str:
        return f"sign(({b[0]} - {a[0]}) * ({c[1]} - {a[1]}) - ({b[1]} - {a[1]}) * ({c[0]} - {a[0]}))"

    a, b = ("@a.x", "@a.y"), ("@b.x", "@b.y")
    near = (f"least(@a.x, @b.x) <= {east} AND greatest(@a.x, @b.x) >= {west} AND "
            f"least(@a.y, @b.y) <= {north} AND greatest(@a.y, @b.y) >= {south}")
    diagonals = " OR ".join(f"({turn(p, q, a)} * {turn(p, q, b)} <= 0 AND {turn(a, b, p)} * {turn(a, b, q)} <= 0)"
                            for p, q in (((west, south), (east, north)), ((west, north), (east, south))))
    through = edges("r", f"({near}) AND ({diagonals})")
    # Edges to the right of the corner: an odd number around a point inside, holes counted.
    crossed = (f"aggregate(flatten({geometry}), 0, (n, r) -> n + size(filter(sequence(1, greatest(size(r) - 1, 1)), i -> size(r) > 1 AND "
               f"(r[i - 1].y > {south}) != (r[i].y > {south}) AND {west} < r[i - 1].x + ({south} - r[i - 1].y) * (r[i].x - r[i - 1].x) / "
               f"nullif(r[i].y - r[i - 1].y, 0D))))")
    return (f"(exists(flatten(flatten({geometry})), v -> v.x BETWEEN {west} AND {east} AND v.y BETWEEN {south} AND {north}) "
            f"OR exists(flatten({geometry}), r -> {through}) OR {crossed} % 2 = 1)")


def seen_in(features: DataFrame, window: Window) -> DataFrame:
    """(layer, fid, vintage, inside, geometry) of the features that share a point with the window.

    ``features`` are rows of ``layer_bbox_index`` or of its stored layers.  Their
    boxes are compared first, in each layer's own units, so that few geometries
    are converted.  ``inside`` tells whether the whole feature lies in the window.
    """
    west, south, east, north = window
    x1, y1, x2, y2 = window_in_metres(features.sparkSession, window)
    metres = F.col("layer").isin(METRE_LAYERS)

    def overlap(low_x: float, low_y: float, high_x: float, high_y: float):
        return (F.col("xmin") <= high_x) & (F.col("xmax") >= low_x) & (F.col("ymin") <= high_y) & (F.col("ymax") >= low_y)

    near = features.where((metres & overlap(x1 - BULGE, y1 - BULGE, x2 + BULGE, y2 + BULGE)) | (~metres & overlap(*window)))
    within = (f"forall(flatten(flatten(g)), v -> v.x BETWEEN {west!r}D AND {east!r}D AND v.y BETWEEN {south!r}D AND {north!r}D)")
    # A generator works the converted geometry out once.
    degrees = near.select("layer", "fid", "vintage", "geometry", F.explode(F.array(
        F.when(metres, to_lonlat()).otherwise(F.col("geometry")))).alias("g"))
    return degrees.where(F.expr(_meets("g", window))).select("layer", "fid", "vintage", F.expr(within).alias("inside"), "geometry")


def map_window(spark: SparkSession, root: str, west: float = -97.942146, south: float = 27.558358, east: float = -95.49565,
               north: float = 30.21193) -> DataFrame:
    """Precincts, tracts, districts and counties that share a point with a window given in degrees."""
    return seen_in(layer_bbox_index(spark, root), (west, south, east, north))


def stored_window(spark: SparkSession, index: str, window: Window) -> DataFrame:
    """The same from layers stored by ``layers.write_bbox_index``; row groups beside the window are not read."""
    found = []
    for name in POLYGON_LAYERS:
        layer = spark.read.schema(STORED).parquet(os.path.join(index, name))
        found.append(seen_in(layer.withColumn("layer", F.lit(name)), window))
    return reduce(DataFrame.unionByName, found)
