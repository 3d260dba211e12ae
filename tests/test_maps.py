"""Published boundary maps, read back as documents."""

from __future__ import annotations

import glob
import json
from collections import Counter

import pytest

from ballotgrid.operators.topology import decode_arc
from ballotgrid.plans import maps
from ballotgrid.plans.overlays import precinct_result_features_all_years, tract_share_features
from ballotgrid.session import cut_lineage
from ballotgrid.sources.tables import read_table
from ballotgrid.sources.topojson import write_topojson

from .conftest import data_dir


def documents(lines):
    """The parsed document of every shard."""
    text = {}
    for r in sorted(lines.collect(), key=lambda r: (r.shard, r.section, r.idx)):
        text[r.shard] = text.get(r.shard, "") + r.line
    return {shard: json.loads(t) for shard, t in text.items()}


def arc_uses(document):
    """How many rings use each arc."""
    uses = Counter()

    def walk(x):
        if isinstance(x, int):
            uses[x if x >= 0 else -x - 1] += 1
        else:
            for y in x:
                walk(y)

    for shapes in document["objects"].values():
        for g in shapes["geometries"]:
            walk(g.get("arcs", []))
    return uses


def points(document):
    (sx, sy), (tx, ty) = document["transform"]["scale"], document["transform"]["translate"]
    return [decode_arc(arc, sx, sy, tx, ty) for arc in document["arcs"]]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("maps") / "boundaries")


@pytest.fixture(scope="module")
def boundaries(spark, folder):
    return documents(maps.publish_boundary_maps(spark, data_dir("sf0.001"), folder))


def test_boundary_maps_hold_every_feature_in_degrees(spark, boundaries):
    root = data_dir("sf0.001")
    wanted = {r["plan"]: r["count"] for r in read_table(spark, root, "district_plans").groupBy("plan").count().collect()}
    wanted["counties"] = read_table(spark, root, "county_shapes").count()
    assert {s: sum(len(o["geometries"]) for o in d["objects"].values()) for s, d in boundaries.items()} == wanted
    for document in boundaries.values():
        assert all(-180 <= x <= 180 and -90 <= y <= 90 for arc in points(document) for x, y in arc)


def test_boundaries_are_stored_in_both_formats(spark, folder, boundaries):
    stored = {r.shard: r.features for r in spark.read.parquet(f"{folder}/manifest").collect()}
    assert stored == {s: sum(len(o["geometries"]) for o in d["objects"].values()) for s, d in boundaries.items()}
    for shard, document in boundaries.items():
        (path,) = glob.glob(f"{folder}/topojson/shard={shard}/*.txt")
        with open(path) as f:
            assert json.load(f) == document
        assert glob.glob(f"{folder}/shapefiles/{shard}/*.shp")


def test_borders_between_counties_are_stored_once(boundaries):
    uses = arc_uses(boundaries["counties"])
    assert set(uses.values()) <= {1, 2} and 2 in uses.values()


def test_county_outline_has_its_own_corner_and_the_cells_of_the_whole_layer(spark, boundaries):
    root = data_dir("sf0.001")
    name = read_table(spark, root, "county_shapes").selectExpr("max(fename)").first()[0]
    (outline,) = documents(maps.county_outline(spark, root, name)).values()
    corners = [p for arc in points(outline) for p in arc]
    assert outline["transform"]["translate"] == pytest.approx([min(x for x, _ in corners), min(y for _, y in corners)])
    assert outline["transform"]["scale"] == pytest.approx(boundaries["counties"]["transform"]["scale"])


def stored(folder):
    """The documents in a folder of maps; the files of one shard make up its document in the order of their names."""
    found = {}
    for path in sorted(glob.glob(f"{folder}/shard=*/*.txt")):
        shard = path.split("shard=")[1].split("/")[0]
        with open(path) as f:
            found[shard] = found.get(shard, "") + f.read()
    return {shard: json.loads(text) for shard, text in found.items()}


def features(document):
    (shapes,) = document["objects"].values()
    return shapes["geometries"]


def test_election_maps_hold_the_results_of_every_year(spark, tmp_path):
    root = data_dir("sf0.001")
    documents(maps.publish_election_maps(spark, root, str(tmp_path / "maps"), "President"))
    results = precinct_result_features_all_years(spark, root, "President").drop("geometry").collect()
    want = Counter((f"results_{r.election_year}", r.cntyvtd, r.all_votes, r.rep_votes, r.dem_votes, r.rep_perc, r.dem_perc)
                   for r in results)
    found = stored(tmp_path / "maps")
    assert want and want == Counter((shard, *f["properties"].values()) for shard, d in found.items() for f in features(d))
    for document in found.values():
        assert all(-180 <= x <= 180 and -90 <= y <= 90 for arc in points(document) for x, y in arc)
        assert max(arc_uses(document)) == len(document["arcs"]) - 1


def test_tract_maps_hold_the_tracts_of_the_district(spark, tmp_path):
    root = data_dir("sf0.001")
    maps.publish_tract_maps(spark, root, str(tmp_path / "maps"))
    found = stored(tmp_path / "maps")
    for vintage in (2010, 2020):
        want = tract_share_features(spark, root, vintage=vintage).select("geo_label", "hisp_perc").collect()
        assert Counter(map(tuple, want)) == Counter(
            tuple(f["properties"].values()) for f in features(found.get(f"tracts_{vintage}", {"objects": {"": {"geometries": []}}})))


def test_a_large_document_is_several_files_in_order(spark, tmp_path, boundaries):
    lines = cut_lineage(maps.boundary_maps(spark, data_dir("sf0.001")))
    # Parts this small would be written by one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_topojson(lines, str(tmp_path / "maps"), lines_per_file=40)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(glob.glob(f"{tmp_path}/maps/shard=counties/*.txt")) > 3
    assert stored(tmp_path / "maps") == boundaries
