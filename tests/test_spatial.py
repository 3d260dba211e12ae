"""Spatial operators against closed-form answers and brute force on small hand-built shapes."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotgrid.functions.geometry import feature_measures, lcc_forward_sql, lcc_inverse_sql
from ballotgrid.operators.overlay import overlap_areas
from ballotgrid.operators.spatial import Grid, box_candidates, box_grid, box_pairs, containing_polygons, intersecting_pairs
from ballotgrid.sources.tables import GEOMETRY


def ring(x0, y0, x1, y1, clockwise=True):
    pts = [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]
    if not clockwise:
        pts = pts[::-1]
    return [{"x": float(a), "y": float(b)} for a, b in pts]


SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("geometry", GEOMETRY)])

# Shells clockwise, holes counter-clockwise, as in the layers.
A_SHAPES = [
    (1, [[ring(0, 0, 10, 10)]]),
    (2, [[ring(10, 0, 20, 10)]]),
    (3, [[ring(0, 0, 10, 10), ring(2, 2, 8, 8, clockwise=False)]]),
    (4, [[ring(20, 20, 30, 30)], [ring(40, 40, 50, 50)]]),
    (5, None),
]
B_SHAPES = [
    (10, [[ring(5, 5, 15, 15)]]),
    (11, [[ring(3, 3, 7, 7)]]),
    (12, [[ring(10, 10, 20, 20)]]),
    (13, [[ring(0, 0, 10, 10)]]),
    (14, [[ring(25, 25, 45, 45)]]),
    (15, None),
]


@pytest.fixture(scope="module")
def shapes(spark):
    a = spark.createDataFrame(A_SHAPES, SCHEMA).withColumnRenamed("id", "a")
    b = spark.createDataFrame(B_SHAPES, SCHEMA).withColumnRenamed("id", "b")
    return a, b


def test_overlap_areas_closed_form(shapes):
    a, b = shapes
    got = {(r.a, r.b): r.overlap for r in overlap_areas(a, b, ["a"], ["b"]).collect()}
    expected = {(1, 10): 25, (1, 11): 16, (1, 12): 0, (1, 13): 100, (2, 10): 25, (2, 12): 0, (2, 13): 0,
                (3, 10): 16, (3, 11): 0, (3, 12): 0, (3, 13): 64, (4, 12): 0, (4, 14): 50}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-9), k


def test_intersects_counts_touching_and_skips_island_in_hole(shapes):
    a, b = shapes
    got = sorted((r.a, r.b) for r in intersecting_pairs(a, b, ["a"], ["b"]).collect())
    assert got == [(1, 10), (1, 11), (1, 12), (1, 13), (2, 10), (2, 12), (2, 13), (3, 10), (3, 12), (3, 13),
                   (4, 12), (4, 14)]


def _brute_inside(px, py, geometry):
    """Even-odd rule with the boundary counted as inside, one point at a time."""
    crossings, on_edge = 0, False
    for part in geometry:
        for r in part:
            for p, q in zip(r[:-1], r[1:]):
                x1, y1, x2, y2 = p["x"], p["y"], q["x"], q["y"]
                if (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0 and min(x1, x2) <= px <= max(x1, x2) \
                        and min(y1, y2) <= py <= max(y1, y2):
                    on_edge = True
                if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                    crossings += 1
    return on_edge or crossings % 2 == 1


def test_point_in_polygon_matches_brute_force(spark, shapes):
    a, _ = shapes
    rng = np.random.default_rng(7)
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.integers(-2, 52, size=(300, 2)))]
    pts += [(1000, 5.0, 5.0), (1001, 2.0, 5.0), (1002, 10.0, 5.0), (1003, 0.0, 0.0), (1004, 45.0, 45.0)]
    pdf = spark.createDataFrame(pts, "pid long, px double, py double")
    got = {(r.pid, r.a) for r in containing_polygons(pdf, a.withColumnRenamed("a", "a"), ["pid"], ["a"]).collect()}
    want = {(pid, fid) for pid, x, y in pts for fid, g in A_SHAPES if g is not None and _brute_inside(x, y, g)}
    assert got == want
    assert (1000, 3) not in got and (1001, 3) in got and (1002, 1) in got and (1002, 2) in got


def test_projection_control_points(spark):
    df = spark.createDataFrame([(1000000.0, 1000000.0), (1256083.088, 630413.665)], "x double, y double")
    lon, lat = lcc_inverse_sql("x", "y")
    rows = df.select(F.expr(lon).alias("lon"), F.expr(lat).alias("lat")).collect()
    assert rows[0].lon == pytest.approx(-100.0, abs=1e-9) and rows[0].lat == pytest.approx(31 + 10 / 60, abs=1e-9)
    assert rows[1].lon == pytest.approx(-97.4, abs=1e-7) and rows[1].lat == pytest.approx(27.8, abs=1e-7)
    back = spark.createDataFrame([(r.lon, r.lat) for r in rows], "lon double, lat double")
    fx, fy = lcc_forward_sql("lon", "lat")
    xy = back.select(F.expr(fx).alias("x"), F.expr(fy).alias("y")).collect()
    assert xy[1].x == pytest.approx(1256083.088, abs=1e-3) and xy[1].y == pytest.approx(630413.665, abs=1e-3)


def test_area_centroid_perimeter_closed_form(spark, shapes):
    a, _ = shapes
    m = {r.a: r.m for r in a.select("a", feature_measures().alias("m")).collect()}
    assert m[1].area == pytest.approx(100) and m[1].perimeter == pytest.approx(40)
    assert (m[1].cx, m[1].cy) == (pytest.approx(5), pytest.approx(5))
    assert m[3].area == pytest.approx(64) and m[3].perimeter == pytest.approx(64)
    assert m[4].area == pytest.approx(200) and (m[4].cx, m[4].cy) == (pytest.approx(35), pytest.approx(35))
    assert m[5].area is None and m[5].cx is None


def test_area_of_real_layer_matches_numpy(spark, sf001):
    from ballotgrid.plans.layers import feature_area

    rows = spark.read.parquet(f"{sf001}/county_shapes.parquet").select("fid", "geometry").collect()
    got = {r.fid: r.area_m2 for r in feature_area(spark, sf001).where("layer = 'county_shapes'").collect()}
    for r in rows[:40]:
        total = 0.0
        for part in r.geometry:
            for j, rg in enumerate(part):
                xy = np.array([(p.x, p.y) for p in rg])
                a = abs(np.sum(xy[:-1, 0] * xy[1:, 1] - xy[1:, 0] * xy[:-1, 1]) / 2)
                total += a if j == 0 else -a
        assert got[r.fid] == pytest.approx(total, rel=1e-9)


def test_polsby_popper_of_square():
    assert 4 * math.pi * 100 / 40 ** 2 == pytest.approx(0.785398, rel=1e-5)


def test_intersecting_overlaps_match_pairs_and_areas(shapes, spark):
    from ballotgrid.operators.overlay import intersecting_overlaps

    a, b = shapes
    # A zero-area part inside b=13 with no edge contact: it still shares points with it.
    sliver = spark.createDataFrame([(6, [[[{"x": 4.0, "y": 4.0}, {"x": 5.0, "y": 5.0}, {"x": 4.0, "y": 4.0}]]])],
                                   SCHEMA).withColumnRenamed("id", "a")
    a = a.unionByName(sliver)
    got = {(r.a, r.b): r.overlap for r in intersecting_overlaps(a, b, ["a"], ["b"]).collect()}
    want = {(r.a, r.b) for r in intersecting_pairs(a, b, ["a"], ["b"]).collect()}
    assert set(got) == want
    assert (6, 13) in want and got[(6, 13)] == 0
    areas = {(r.a, r.b): r.overlap for r in overlap_areas(a, b, ["a"], ["b"]).collect()}
    for k, v in got.items():
        assert v == pytest.approx(areas[k], abs=1e-9), k


def test_box_pairs_equal_comparing_all_whatever_the_sizes(spark):
    # A dense town of small boxes, ordinary ones, and a few that cross the whole map.
    rng = np.random.default_rng(4)
    rows = []
    for n, width, spread in ((300, 0.5, 20), (200, 8, 1000), (12, 900, 1000), (5, 0, 20)):
        for x, y, w, h in zip(*rng.uniform(0, spread, (2, n)), *rng.uniform(0, width, (2, n))):
            rows.append((len(rows), float(x), float(y), float(x + w), float(y + h)))
    boxes = spark.createDataFrame(rows, "a int, xmin double, ymin double, xmax double, ymax double")
    others = boxes.withColumnRenamed("a", "b")
    want = {(p[0], q[0]) for p in rows for q in rows if p[1] <= q[3] and q[1] <= p[3] and p[2] <= q[4] and q[2] <= p[4]}
    grid = box_grid(boxes)
    assert len(grid.cells) > 2
    for g in (grid, Grid((50.0,)), Grid((1.0, 64.0))):
        got = [(r.a, r.b) for r in box_pairs(boxes, others, g).collect()]
        assert len(got) == len(want) and set(got) == want


def test_small_boxes_are_not_compared_in_the_cells_of_large_ones(spark):
    small = [(n, n % 50 * 2.0, n // 50 * 2.0, n % 50 * 2.0 + 0.9, n // 50 * 2.0 + 0.9) for n in range(2500)]
    boxes = spark.createDataFrame([*small, (2500, 0.0, 0.0, 100.0, 100.0)],
                                  "a int, xmin double, ymin double, xmax double, ymax double")
    # Each small box meets itself and the large one, which meets all.
    assert box_candidates(boxes, boxes.withColumnRenamed("a", "b"), Grid((1.0, 128.0))).count() == 3 * 2500 + 1


def test_grid_follows_the_sizes():
    assert Grid.of({0: (100, 80.0), 1: (50, 75.0)}).cells == (pytest.approx(155 / 150),)
    assert Grid.of({}).cells == (1.0,)
    # Few boxes a thousand times as wide as the others: small cells stay small, and the wide boxes have their own.
    assert Grid.of({0: (1000, 800.0), 10: (20, 20000.0)}).cells == (1.0, 1024.0)
