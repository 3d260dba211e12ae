"""Shared area and shared borders where one side has vertices that the other lacks."""

from __future__ import annotations

import math

import pytest

from ballotgrid.operators.overlay import overlap_areas
from ballotgrid.plans.borders import geometry_problems, shared_borders
from ballotgrid.sources.tables import GEOMETRY


def turned(points, angle=0.3, scale=1000.0, shift=(1_000_000.0, 7_000_000.0)):
    """A ring turned and moved, so that no edge is parallel to an axis and coordinates are rounded."""
    c, s = math.cos(angle), math.sin(angle)
    ring = [{"x": shift[0] + scale * (c * x - s * y), "y": shift[1] + scale * (s * x + c * y)} for x, y in points]
    return [[[*ring, ring[0]]]]


SQUARE = [(0, 0), (0, 1), (1, 1), (1, 0)]
SQUARE_WITH_MORE = [(0, 0), (0, 0.37), (0, 1), (0.21, 1), (1, 1), (1, 0.9), (1, 0.31), (1, 0), (0.5, 0)]
NEIGHBOUR = [(1, 0), (1, 0.17), (1, 0.66), (1, 1), (2, 1), (2, 0)]
HALF_OVER = [(0.5, 0), (0.5, 1), (1.5, 1), (1.5, 0)]


@pytest.fixture(scope="module")
def layer(spark):
    def make(shapes, name="fid"):
        return spark.createDataFrame([{name: i, "geometry": turned(s)} for i, s in shapes.items()],
                                     f"{name} long, geometry {GEOMETRY.simpleString()}")
    return make


def test_extra_border_vertices_do_not_change_the_shared_area(layer):
    a = layer({1: SQUARE}, "a")
    b = layer({1: SQUARE_WITH_MORE, 2: NEIGHBOUR, 3: HALF_OVER}, "b")
    got = {r.b: r.overlap for r in overlap_areas(a, b, ["a"], ["b"]).collect()}
    assert got[1] == pytest.approx(1e6, rel=1e-8)
    assert got[2] == 0
    assert got[3] == pytest.approx(5e5, rel=1e-8)


def test_border_with_a_vertex_on_one_side_has_its_full_length(layer):
    far = [(3, 3), (3, 4), (4, 4), (4, 3)]
    corner = [(2, 1), (2, 2), (3, 2), (3, 1)]
    got = {(r.fid_a, r.fid_b): r.shared_length
           for r in shared_borders(layer({1: SQUARE, 2: NEIGHBOUR, 3: far, 4: corner})).collect()}
    assert set(got) == {(1, 2)}
    assert got[1, 2] == pytest.approx(1000, rel=1e-6)


def test_crossing_of_the_first_and_last_edge_of_an_open_ring(spark):
    open_ring = [{"x": float(x), "y": float(y)} for x, y in [(0, 0), (0, 10), (10, 10), (10, 5), (-5, 5)]]
    closed = [{"x": float(x), "y": float(y)} for x, y in [(0, 0), (0, 10), (10, 10), (10, 0), (0, 0)]]
    rows = [("l", 1, [[open_ring]]), ("l", 2, [[closed]])]
    got = geometry_problems(spark.createDataFrame(rows, f"layer string, fid long, geometry {GEOMETRY.simpleString()}")).collect()
    assert {(r.fid, r.problem) for r in got} == {(1, "unclosed_ring"), (1, "self_crossing")}
