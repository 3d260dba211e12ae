"""Shapefile export and read-back on a small hand-built layer with odd rows."""

from __future__ import annotations

import os
import struct
import tempfile

import pytest
from pyspark.sql import types as T

from ballotgrid.sources.shapefile import export_shapefiles, read_layers, read_sets, shapefile_ingest, short_names
from ballotgrid.sources.tables import GEOMETRY, SCHEMAS, read_table


def pts(coords):
    return [{"x": float(x), "y": float(y)} for x, y in coords]


def ring(x0, y0, x1, y1, cw=True):
    c = [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]
    return pts(c if cw else c[::-1])


# A square, a square with a hole given in the wrong orientation, a two-part feature, a null shape,
# a feature with null attributes and one with non-ASCII text.
ROWS = [
    ("a", 1, "Anderson", 1.5, [[ring(0, 0, 10, 10)]]),
    ("a", 2, "Bexar", 2.25, [[ring(20, 0, 30, 10, cw=False), ring(22, 2, 25, 5, cw=True)]]),
    ("a", 3, "Cameron", None, [[ring(40, 0, 41, 1)], [ring(50, 0, 51, 1)]]),
    ("a", 4, None, 4.0, None),
    ("b", 1, "Doña Ana", 0.0, [[ring(0, 0, 1, 1)]]),
]
SCHEMA = T.StructType([
    T.StructField("shard", T.StringType()), T.StructField("fid", T.LongType()),
    T.StructField("county_name_long", T.StringType()), T.StructField("county_name_longer", T.DoubleType()),
    T.StructField("geometry", GEOMETRY),
])


def canon(geometry):
    """Parts as sets of rings with direction ignored."""
    if geometry is None:
        return None
    out = []
    for part in geometry:
        rings = []
        for r in part:
            t = tuple((p["x"], p["y"]) for p in r)
            rings.append(min(t, t[::-1]))
        out.append(tuple(rings))
    return tuple(out)


def test_short_names_are_unique_and_ten_characters():
    names = short_names(["county_name_long", "county_name_longer", "fid"])
    assert names == ["county_nam", "county_na1", "fid"]


def test_round_trip_keeps_geometry_and_attributes(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="shp-test-"), "layers")
    layer = spark.createDataFrame(ROWS, SCHEMA)
    manifest = {r["shard"]: r for r in export_shapefiles(layer, out, crs="EPSG:4326").collect()}
    assert {k: v["features"] for k, v in manifest.items()} == {"a": 4, "b": 1}

    with open(os.path.join(out, "a", "a.shp"), "rb") as f:
        head = f.read(100)
    code, length = struct.unpack(">i20xi", head[:28])
    assert code == 9994 and length * 2 == os.path.getsize(os.path.join(out, "a", "a.shp"))
    assert struct.unpack("<4d", head[36:68]) == (0.0, 0.0, 51.0, 10.0)

    back = read_layers(spark, out, records_per_split=2).collect()
    assert len(back) == 5
    got = {(r["source"], r["fid"]): r for r in back}
    for shard, fid, name, value, geometry in ROWS:
        r = got[(shard, fid)]
        assert r["crs"] == "EPSG:4326"
        assert r["county_nam"] == name
        assert r["county_na1"] == value
        assert canon(r["geometry"]) == canon(geometry)


def test_a_second_export_needs_a_new_folder_and_a_retry_does_not(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="shp-test-"), "layers")
    export = export_shapefiles(spark.createDataFrame(ROWS, SCHEMA), out)
    export.collect()
    first = os.path.getmtime(os.path.join(out, "a", "a.shp"))
    export.collect()  # the same tasks again
    assert os.path.getmtime(os.path.join(out, "a", "a.shp")) == first
    assert sorted(os.listdir(out)) == ["a", "b"]
    with pytest.raises(FileExistsError):
        export_shapefiles(spark.createDataFrame(ROWS, SCHEMA), out)
    with pytest.raises(ValueError):
        export_shapefiles(spark.createDataFrame(ROWS, SCHEMA), "hdfs://somewhere/layers")


def shape_set(shapes, dbf=None, prj=None, cpg=None):
    """Bytes of a set built by hand; each shape is a list of rings, or None for a null shape."""
    shp, shx = bytearray(100), bytearray(100)
    for number, rings in enumerate(shapes, 1):
        body = struct.pack("<i", 0)
        if rings:
            points = [p for r in rings for p in r]
            starts = [sum(len(r) for r in rings[:k]) for k in range(len(rings))]
            body = struct.pack("<i4dii", 5, 0, 0, 0, 0, len(rings), len(points))
            body += struct.pack(f"<{len(starts)}i", *starts) + b"".join(struct.pack("<2d", p["x"], p["y"]) for p in points)
        shx += struct.pack(">ii", len(shp) // 2, len(body) // 2)
        shp += struct.pack(">ii", number, len(body) // 2) + body
    return bytes(shp), bytes(shx), dbf, prj, cpg


def test_sets_in_a_table(spark):
    big, small, island = ring(0, 0, 10, 10), ring(20, 0, 30, 10), ring(3, 3, 6, 6)
    lake, pond, well = ring(2, 2, 7, 7, cw=False), ring(22, 2, 25, 5, cw=False), ring(4, 4, 5, 5, cw=False)
    dbf = struct.pack("<BBBBIHH20x", 3, 126, 1, 1, 3, 65, 7) + struct.pack("<11sc4xBB14x", b"NAME", b"C", 6, 0) + b"\r"
    dbf += b" Do\xf1a  " + b"*gone  " + b"       "
    rows = [(1, "holes", *shape_set([[pond, well, lake, island, big, small], [big], None], dbf, b'PROJCS["Lambert"]')),
            (2, "bare", *shape_set([[big]])), (3, "none", *shape_set([])), (4, "null", None, None, None, None, None)]
    got = read_sets(spark.createDataFrame(rows, SCHEMAS["shapefile_sets"]), shapes_per_batch=1).orderBy("set_id", "record").collect()
    assert [(r["set_id"], r["record"], r["crs"], r["attributes"]) for r in got] == [
        (1, 0, "EPSG:3081", {"NAME": "Do\u00f1a"}), (1, 2, "EPSG:3081", {"NAME": None}), (2, 0, None, None)]
    # Each hole belongs to the smallest part around it, although all holes come first.
    assert canon(got[0]["geometry"]) == canon([[island, well], [big, lake], [small, pond]])
    assert got[1]["geometry"] is None and canon(got[2]["geometry"]) == canon([[big]])


def test_files_without_attributes_can_be_read(spark, tmp_path):
    shp, shx, *_ = shape_set([[ring(0, 0, 1, 1)], None])
    (tmp_path / "bare.shp").write_bytes(shp)
    (tmp_path / "bare.shx").write_bytes(shx)
    got = read_layers(spark, str(tmp_path)).orderBy("record").collect()
    assert [(r["source"], r["crs"], r["geometry"] is None) for r in got] == [("bare", None, False), ("bare", None, True)]


def test_all_given_sets_are_read(spark, odd):
    shapes = 0
    for r in read_table(spark, odd, "shapefile_sets").collect():
        shapes += (len(r["shx"]) - 100) // 8
        if r["dbf"]:
            n, head, length = struct.unpack("<IHH", r["dbf"][4:12])
            shapes -= r["dbf"][head:head + n * length:length].count(b"*")  # deleted records
    assert shapefile_ingest(spark, odd).count() == shapes > 0
