"""Crossing repair on hand-built arcs, checked against a brute-force crossing count."""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import types as T

from ballotgrid.operators.repair import repair_crossings, segment_units
from ballotgrid.operators.topology import simplify_arcs
from ballotgrid.sources.tables import POINT

INF = math.inf
RANKED = T.StructType([
    T.StructField("shard", T.StringType()), T.StructField("arc_id", T.StringType()),
    T.StructField("points", T.ArrayType(POINT)), T.StructField("importance", T.ArrayType(T.DoubleType())),
])


def pts(coords):
    return [{"x": float(x), "y": float(y)} for x, y in coords]


ROWS = [
    # Dropping (5, 1) turns "a" into the line y = 0, which "b" crosses; the original "a" does not.
    ("s", "a", pts([(0, 0), (5, 1), (10, 0)]), [INF, 1.0, INF]),
    ("s", "b", pts([(3, 0.3), (5, -0.5)]), [INF, INF]),
    # Two straight arcs that already cross in the input: nothing can be restored, the loop must stop.
    ("s", "c", pts([(20, 0), (30, 10)]), [INF, INF]),
    ("s", "d", pts([(20, 10), (30, 0)]), [INF, INF]),
    # An arc that passes over the top of a post: restoring (4, 2) still leaves a crossing, so the
    # second pass restores (6, 2) as well.
    ("t", "e", pts([(0, 0), (4, 2), (6, 2), (10, 0)]), [INF, 1.0, 0.5, INF]),
    ("t", "f", pts([(5, -5), (5, 1.8)]), [INF, INF]),
    # A shard without a threshold row keeps every vertex.
    ("u", "g", pts([(0, 0), (1, 1), (2, 0)]), [INF, 0.1, INF]),
]


def strict_crossings(arcs):
    """All pairs of kept segments of one shard whose interiors cross, by brute force."""
    segs = []
    for shard, _, points in arcs:
        segs += [(shard, (p["x"], p["y"]), (q["x"], q["y"])) for p, q in zip(points, points[1:])]

    def o(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    n = 0
    for (s1, a, b), (s2, c, d) in itertools.combinations(segs, 2):
        if s1 == s2 and o(a, b, c) * o(a, b, d) < 0 and o(c, d, a) * o(c, d, b) < 0:
            n += 1
    return n


def test_repair_removes_new_crossings_only(spark):
    ranked = spark.createDataFrame(ROWS, RANKED)
    thr = spark.createDataFrame([("s", 2.0), ("t", 3.0)], "shard string, threshold double")
    plain = [(r["shard"], r["arc_id"], r["points"]) for r in simplify_arcs(ranked, thr, ["shard"]).collect()]
    fixed, passes = repair_crossings(ranked, thr, ["shard"], max_passes=10)
    rows = {r["arc_id"]: r for r in fixed.collect()}
    repaired = [(r["shard"], r["arc_id"], r["points"]) for r in rows.values()]

    # The input's own crossing (c, d) is the only one left; the simplification made more.
    assert strict_crossings(plain) > 1
    assert strict_crossings(repaired) == 1
    assert [(p["x"], p["y"]) for p in rows["a"]["points"]] == [(0, 0), (5, 1), (10, 0)]
    assert rows["a"]["restored"] == 1 and rows["b"]["restored"] == 0
    assert rows["g"]["restored"] == 0 and len(rows["g"]["points"]) == 3

    # Every repaired arc is its simplified arc plus original vertices, in order.
    original = {arc: [(p["x"], p["y"]) for p in points] for _, arc, points, _ in ROWS}
    for arc, r in rows.items():
        got = [(p["x"], p["y"]) for p in r["points"]]
        it = iter(original[arc])
        assert all(p in it for p in got)

    assert rows["e"]["restored"] == 2 and len(rows["e"]["points"]) == 4
    log = [tuple(r) for r in passes.orderBy("pass").collect()]
    assert log == [(1, 3, 2, 2), (2, 2, 1, 1), (3, 1, 0, 1)]


def test_pass_limit_is_kept(spark):
    ranked = spark.createDataFrame(ROWS, RANKED)
    thr = spark.createDataFrame([("s", 2.0), ("t", 3.0)], "shard string, threshold double")
    _, passes = repair_crossings(ranked, thr, ["shard"], max_passes=1)
    assert [tuple(r) for r in passes.collect()] == [(1, 3, 2, 2)]


def test_later_passes_find_what_comparing_all_segments_finds(spark):
    # Banks of channels that never cross, simplified so far that they do.
    rng = np.random.default_rng(8)
    rows = []
    for n in range(4):
        bank = rng.normal(size=40)
        for side, off in (("l", 0.0), ("r", 0.2)):
            points = pts([(x, 10 * n + y + off) for x, y in enumerate(bank)])
            rows.append(("s", f"{n}{side}", points, [INF, *rng.random(38).tolist(), INF]))
    ranked = spark.createDataFrame(rows, RANKED)
    thr = spark.createDataFrame([("s", 0.8)], "shard string, threshold double")
    fixed, passes = repair_crossings(ranked, thr, max_passes=12)
    arcs = [(r["shard"], r["arc_id"], r["points"]) for r in fixed.collect()]
    log = passes.orderBy("pass").collect()
    assert len(log) > 2 and log[0]["crossings"] == strict_crossings(
        [(r["shard"], r["arc_id"], r["points"]) for r in simplify_arcs(ranked, thr).collect()])
    assert log[-1]["left"] == strict_crossings(arcs) == 0


def test_shards_in_degrees_and_metres_get_segments_of_like_size(spark):
    segs = spark.createDataFrame([("degrees", 0.0, 0.0, 0.01, 0.003), ("degrees", 0.0, 0.0, 0.0, 0.02), ("metres", 5.0, 0.0, 905.0, 7.0),
                                  ("points", 1.0, 1.0, 1.0, 1.0)], "shard string, x1 double, y1 double, x2 double, y2 double")
    assert {r.shard: r.unit for r in segment_units(segs).collect()} == {"degrees": 64.0, "metres": 1 / 1024, "points": 1.0}
