"""Map windows against a check of every vertex and edge, and what a small window reads of the stored layers."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ballotgrid.functions.geometry import to_lonlat
from ballotgrid.plans import layers, windows
from ballotgrid.sources.tables import GEOMETRY, SCHEMAS, table_path

from .conftest import data_dir

WINDOW = (-98.0, 28.0, -97.0, 29.0)


def clipped(a, b, window) -> bool:
    """Whether a piece of the edge is left after cutting it at the four sides of the window."""
    west, south, east, north = window
    dx, dy, low, high = b[0] - a[0], b[1] - a[1], 0.0, 1.0
    for p, q in ((-dx, a[0] - west), (dx, east - a[0]), (-dy, a[1] - south), (dy, north - a[1])):
        if p == 0:
            if q < 0:
                return False
        elif p < 0:
            low = max(low, q / p)
        else:
            high = min(high, q / p)
    return low <= high


def expected(geometry, window):
    """None if the feature and the window share no point, else whether it lies in the window."""
    rings = [[(v.x, v.y) for v in ring] for part in geometry for ring in part]
    west, south, east, north = window
    if any(clipped(a, b, window) for r in rings for a, b in zip(r, r[1:])):
        return all(west <= x <= east and south <= y <= north for r in rings for x, y in r)
    odd = sum((a[1] > south) != (b[1] > south) and west < a[0] + (south - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
              for r in rings for a, b in zip(r, r[1:])) % 2
    return False if odd else None


@pytest.mark.parametrize("window", [WINDOW, (-97.942146, 27.558358, -95.49565, 30.21193), (-99.01, 31.01, -99.0, 31.02)])
def test_window_equals_checking_every_feature(spark, window):
    root = data_dir("sf0.001")
    rows = layers.layer_bbox_index(spark, root).where("geometry is not null").select("layer", "fid", F.when(
        F.col("layer") == "tract_shapes", F.col("geometry")).otherwise(to_lonlat()).alias("g")).collect()
    want = {(r.layer, r.fid, inside) for r in rows if (inside := expected(r.g, window)) is not None}
    got = [(r.layer, r.fid, r.inside) for r in windows.map_window(spark, root, *window).collect()]
    assert want and len(got) == len(want) and set(got) == want


def square(x, y, size, clockwise=True):
    points = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    return [{"x": float(a), "y": float(b)} for a, b in (points if clockwise else points[::-1])]


def test_holes_corners_and_empty_shapes(spark):
    shapes = {1: [[square(-110, 20, 30)]], 2: [[square(-110, 20, 30), square(-99, 27, 3, False)]], 3: [[square(-97, 29, 1)]],
              4: [[square(-96.9, 29, 1)]], 5: [], 6: [[]], 7: [[[{"x": -99.0, "y": 28.5}, {"x": -97.5, "y": 30.0}]]]}
    layer = spark.createDataFrame([("tract_shapes", i, 2010, g) for i, g in shapes.items()],
                                  f"layer string, fid long, vintage int, geometry {GEOMETRY.simpleString()}")
    boxed = layer.select("*", *(F.lit(v).alias(c) for c, v in zip(("xmin", "ymin", "xmax", "ymax"), (-180.0, -90.0, 180.0, 90.0))))
    # The window lies inside 1 and in the hole of 2; 3 touches its corner; 7 is an edge past another corner.
    assert {r.fid for r in windows.seen_in(boxed, WINDOW).collect()} == {1, 3}


def test_small_window_reads_few_row_groups(spark, tmp_path, capsys):
    root, out = str(tmp_path / "tables"), str(tmp_path / "index")
    tracts = [(i, 2010, [[square(-105 + i % 120 * 0.1, 25 + i // 120 * 0.1, 0.1)]]) for i in range(12_000)]
    for name in ("vtd_shapes", "district_plans", "county_shapes"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(table_path(root, name))
    made = spark.createDataFrame(tracts, f"fid long, vintage int, geometry {GEOMETRY.simpleString()}")
    missing = [f for f in SCHEMAS["tract_shapes"].fields if f.name not in made.columns]
    made.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in missing)).write.parquet(table_path(root, "tract_shapes"))
    layers.write_bbox_index(spark, root, out, row_group_bytes=64 << 10)
    window = (-98.55, 28.05, -98.35, 28.15)
    found = windows.stored_window(spark, out, window)
    found.explain("formatted")
    assert "LessThanOrEqual(xmin" in next(x for x in capsys.readouterr().out.splitlines() if x.startswith("PushedFilters"))
    assert {r.fid for r in found.collect()} == {r.fid for r in windows.map_window(spark, root, *window).collect()} != set()
    groups = read = 0
    for path in glob.glob(f"{out}/tract_shapes/**/*.parquet", recursive=True):
        meta = pq.ParquetFile(path).metadata
        at = {meta.schema.column(i).path: i for i in range(meta.num_columns)}
        for g in range(meta.num_row_groups):
            low = [meta.row_group(g).column(at[c]).statistics.min for c in ("xmin", "ymin")]
            high = [meta.row_group(g).column(at[c]).statistics.max for c in ("xmax", "ymax")]
            groups += 1
            read += low[0] <= window[2] and high[0] >= window[0] and low[1] <= window[3] and high[1] >= window[1]
    assert groups >= 20 and read <= groups / 5, (read, groups)
