"""Topology, simplification and TopoJSON output on a small hand-built layer."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotgrid.operators import topology
from ballotgrid.operators.topology import (
    _importance,
    assemble_polygons,
    build_topology,
    decode_arc,
    quantize_arcs,
    retain_threshold,
    simplify_arcs,
    vertex_importance,
)
from ballotgrid.sources.tables import GEOMETRY
from ballotgrid.sources.topojson import topojson_lines


def pts(coords):
    return [{"x": float(x), "y": float(y)} for x, y in coords]


def square(x0, y0, x1, y1, cw=True):
    c = [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]
    return pts(c if cw else c[::-1])


# Two squares sharing a jagged border (midpoint offsets), and a square with a hole filled by an island.
LEFT = pts([(0, 0), (0, 10), (10, 10), (10.5, 5), (10, 0), (0, 0)])
RIGHT = pts([(10, 0), (10.5, 5), (10, 10), (20, 10), (20, 0), (10, 0)])
LAYER = [
    (1, [[LEFT]]),
    (2, [[RIGHT]]),
    (3, [[square(30, 0, 40, 10), square(33, 3, 36, 6, cw=False)]]),
    (4, [[square(33, 3, 36, 6)]]),
    (5, None),
]
SCHEMA = T.StructType([T.StructField("fid", T.LongType()), T.StructField("geometry", GEOMETRY)])


@pytest.fixture(scope="module")
def layer(spark):
    return spark.createDataFrame(LAYER, SCHEMA).withColumn("shard", F.lit("s"))


def test_shared_borders_are_stored_once(layer):
    arcs, ring_arcs = build_topology(layer)
    uses = {r.arc_id: r["count"] for r in ring_arcs.groupBy("arc_id").count().collect()}
    assert max(uses.values()) == 2
    shared = [a for a, n in uses.items() if n == 2]
    # The jagged border of 1 and 2, and the hole ring shared with its island.
    assert len(shared) == 2
    directions = {(r.fid, r.reversed) for r in ring_arcs.where(F.col("arc_id").isin(shared)).collect()}
    assert len({fid for fid, _ in directions}) == 4
    assert arcs.count() == len(uses)


def test_full_retention_round_trips(layer):
    arcs, ring_arcs = build_topology(layer)
    rebuilt = {r.fid: r.geometry for r in assemble_polygons(arcs, ring_arcs, layer).collect()}
    for fid, g in LAYER:
        if g is None:
            assert rebuilt[fid] is None
            continue
        for part, part2 in zip(g, rebuilt[fid]):
            for r1, r2 in zip(part, part2):
                a = [(p["x"], p["y"]) for p in r1[:-1]]
                b = [(p.x, p.y) for p in r2[:-1]]
                assert len(a) == len(b) and set(a) == set(b)


def test_douglas_peucker_importance_is_capped_by_parent():
    xy = np.array([(0, 0), (1, 0.1), (2, -3), (3, 0.2), (4, 0)], dtype=float)
    imp = _importance(xy)
    assert np.isinf(imp[0]) and np.isinf(imp[-1])
    assert imp[2] == pytest.approx(3.0)
    assert imp[1] <= imp[2] and imp[3] <= imp[2]


def test_simplification_keeps_neighbours_identical(layer):
    arcs, ring_arcs = build_topology(layer)
    ranked = vertex_importance(arcs)
    thr = retain_threshold(ranked, 0.0, ["shard"])
    simple = simplify_arcs(ranked, thr, ["shard"])
    # With nothing retained only arc end points stay, and the shared border is still one arc.
    kept = {r.arc_id: len(r.points) for r in simple.collect()}
    assert all(n >= 2 for n in kept.values())
    rebuilt = {r.fid: r.geometry for r in assemble_polygons(simple, ring_arcs, layer).collect()}
    assert rebuilt[5] is None


def test_topojson_document_parses_and_decodes(layer):
    arcs, ring_arcs = build_topology(layer)
    props = layer.select("shard", "fid", F.struct(F.col("fid").alias("id")).alias("properties"))
    lines = topojson_lines(arcs, ring_arcs, props, "shapes").orderBy("section", "idx").collect()
    doc = json.loads("\n".join(r.line for r in lines))
    assert doc["type"] == "Topology"
    geoms = doc["objects"]["shapes"]["geometries"]
    assert len(geoms) == 5 and geoms[-1]["type"] is None
    sx, sy = doc["transform"]["scale"]
    tx, ty = doc["transform"]["translate"]
    decoded = [decode_arc(a, sx, sy, tx, ty) for a in doc["arcs"]]
    assert all(len(a) >= 2 for a in decoded)
    delta, tr = quantize_arcs(arcs)
    assert delta.count() == len(doc["arcs"])


@pytest.mark.parametrize("retain", [0.0, 0.02, 0.05, 0.5, 1.0])
def test_threshold_equals_a_full_sort(spark, monkeypatch, retain):
    # Few ranges and few sorted values, so that several rounds are needed; "b" is mostly one value, "c" has a long tail.
    monkeypatch.setattr(topology, "RANGES", 7)
    monkeypatch.setattr(topology, "SORTED", 5)
    rng = np.random.default_rng(1)
    groups = {"a": rng.random(1000), "b": np.array([2.5] * 900 + [1.0] * 50 + [7.0] * 10), "c": rng.pareto(0.5, 1500), "d": np.array([3.0])}
    rows = [(g, [float("inf"), *map(float, part)]) for g, v in groups.items() for part in np.array_split(v, min(len(v), 9))]
    got = {r.shard: r.threshold for r in retain_threshold(
        spark.createDataFrame(rows, "shard string, importance array<double>"), retain).collect()}
    for g, v in groups.items():
        wanted = int(np.ceil(retain * len(v) - 1e-9))
        assert got[g] == (np.sort(v)[-wanted] if wanted else float("inf")), g


@pytest.mark.parametrize("retain", [0.02, 0.05])
def test_kept_share_of_a_layer(spark, retain):
    rng = np.random.default_rng(6)
    line = np.cumsum(rng.normal(size=(5000, 2)), axis=0)
    arcs = spark.createDataFrame([("s", str(i), pts(part)) for i, part in enumerate(np.array_split(line, 10))],
                                 f"shard string, arc_id string, points {GEOMETRY.elementType.elementType.simpleString()}")
    ranked = vertex_importance(arcs)
    kept = simplify_arcs(ranked, retain_threshold(ranked, retain)).select(F.sum(F.size("points") - 2)).first()[0]
    assert kept == np.ceil(retain * (5000 - 20))


def test_distance_on_the_sphere():
    quarter = np.pi / 2 * topology.EARTH_RADIUS
    way = topology.on_sphere(np.array([[0.0, 0.0], [90.0, 0.0]]))
    # The pole, a point one degree north of the way, one on it, one beyond its end, and the start itself.
    points = topology.on_sphere(np.array([[10.0, 90.0], [45.0, 1.0], [30.0, 0.0], [91.0, 0.0], [0.0, 0.0]]))
    assert topology.distance_to_way(points, *way) == pytest.approx([quarter, quarter / 90, 0, quarter / 90, 0], abs=1e-6)
    # At 60 degrees north the great circle bulges towards the pole: its middle lies where tan(lat) = tan(60) / cos(10).
    way = topology.on_sphere(np.array([[0.0, 60.0], [20.0, 60.0]]))
    middle = np.degrees(np.arctan(np.tan(np.radians(60)) / np.cos(np.radians(10))))
    off, = topology.distance_to_way(topology.on_sphere(np.array([[10.0, 60.0]])), *way)
    assert off == pytest.approx((middle - 60) * quarter / 90, rel=1e-9)
    # Ten metres are measured as well as a thousand kilometres.
    near = topology.on_sphere(np.array([[-97.0, 30.0], [-97.0, 30.0002]]))
    off, = topology.distance_to_way(topology.on_sphere(np.array([[-97.0 + 1e-4 / np.cos(np.radians(30.0001)), 30.0001]])), *near)
    assert off == pytest.approx(1e-4 * quarter / 90, rel=1e-6)
