"""Map jobs: topology, simplification, quantization and TopoJSON publishing for every layer.

Each layer is split into *shards* (one output map each: a plan, the county
layer, an election year, a tract vintage).  Borders become shared arcs
(``operators.topology``), arcs are simplified layer-wide, converted to
degrees where asked, quantized per shard and streamed into one TopoJSON
document per shard.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import lcc_inverse_points
from ..operators.topology import (
    assemble_polygons,
    build_topology,
    quantize_arcs,
    retain_threshold,
    simplify_arcs,
    vertex_importance,
)
from ..operators.repair import repair_crossings
from ..session import cut_lineage
from ..sources.tables import read_table
from ..sources.topojson import properties_text, topojson_lines, write_topojson
from .layers import county_name_match
from .overlays import precinct_results, tract_share_features

# Share of removable vertices kept: 5% for plans and counties, 2% for tracts and precincts.
RETAIN = {"district_plans": 0.05, "county_shapes": 0.05, "tract_shapes": 0.02, "vtd_shapes": 0.02}

# Narrow channels, whose banks lie so close that simplification makes them cross, need the repair most.
REPAIRED = RETAIN | {"channel_shapes": 0.05}


def layer_shards(spark: SparkSession, root: str, names: Iterable[str] = tuple(RETAIN)) -> DataFrame:
    """(layer, shard, fid, geometry) of the named layers: plans by plan, tracts by vintage, others whole."""
    parts = []
    for name in names:
        df = read_table(spark, root, name)
        shard = {"district_plans": F.col("plan"), "tract_shapes": F.concat(F.lit("tracts_"), F.col("vintage"))}.get(
            name, F.lit(name))
        parts.append(df.select(F.lit(name).alias("layer"), shard.alias("shard"), "fid", "geometry"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_name() -> Column:
    """The table that a shard of ``layer_shards`` comes from."""
    whole = [name for name in REPAIRED if name not in ("district_plans", "tract_shapes")]
    return F.when(F.col("shard").isin(whole), F.col("shard")).when(
        F.startswith("shard", F.lit("tracts_")), "tract_shapes").otherwise("district_plans")


def in_degrees() -> Column:
    """Whether a shard of ``layer_shards`` has longitudes and latitudes."""
    return layer_name() == "tract_shapes"


def share_kept(shares: dict[str, float]) -> Column:
    """The share of removable vertices that a shard's layer keeps."""
    return F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[layer_name()]


def topology_build(spark: SparkSession, root: str) -> DataFrame:
    """Shared arcs of every layer shard, with how many ring references use each arc."""
    arcs, ring_arcs = build_topology(cut_lineage(layer_shards(spark, root)))
    uses = ring_arcs.groupBy("shard", "arc_id").agg(F.count("*").alias("uses"))
    return arcs.join(uses, ["shard", "arc_id"]).select("shard", "arc_id", F.size("points").alias("n_points"),
                                                       "uses", "points")


def _ranked(layer: DataFrame, spherical: bool | Column = False):
    """Topology and vertex ranks of a layer.  Each stage is written to the checkpoint folder: the
    topology reads its input several times, and cutting lineage keeps every later plan small.  The
    rings' references are not written here, as not every caller reads them."""
    layer = cut_lineage(layer.select("shard", "fid", "geometry"))
    arcs, ring_arcs = build_topology(layer)
    return cut_lineage(vertex_importance(cut_lineage(arcs), spherical=spherical)), ring_arcs


def vertex_importance_table(spark: SparkSession, root: str) -> DataFrame:
    """Douglas-Peucker importance of every interior arc vertex of every layer shard."""
    ranked, _ = _ranked(layer_shards(spark, root), in_degrees())
    v = ranked.select("shard", "arc_id", F.posexplode(F.arrays_zip("points", "importance")).alias("seq", "z"))
    v = v.where(F.col("z.importance") < F.lit(float("inf")))
    return v.select("shard", "arc_id", "seq", F.col("z.points.x").alias("x"), F.col("z.points.y").alias("y"),
                    F.col("z.importance").alias("importance"))


def simplified_layer(layer: DataFrame, retain: float | Column, spherical: bool | Column = False, by: list[str] | None = None,
                     repair: bool = False):
    """(arcs, ring_arcs, ranked) after keeping ``retain`` of removable vertices per ``by`` group (default shard).

    Share and kind of coordinates may be columns over the shard, so layers that differ in them are one job.

    With ``repair``, removed vertices are restored where the simplified borders would cross.
    """
    by = by or ["shard"]
    ranked, ring_arcs = _ranked(layer, spherical)
    ring_arcs = cut_lineage(ring_arcs)
    thr = retain_threshold(ranked, retain, by)
    if repair:
        arcs, _ = repair_crossings(ranked, thr, by)
        return arcs.select("shard", "arc_id", "points"), ring_arcs, ranked
    return cut_lineage(simplify_arcs(ranked, thr, by)), ring_arcs, ranked


def crossing_repair(spark: SparkSession, root: str, max_passes: int = 10) -> DataFrame:
    """Simplified arcs of every layer shard with removed vertices restored where borders would cross.

    One row per arc: vertex counts of the plain simplification and after the
    repair, how many vertices were restored, the passes made, the crossings found
    at first and left at the end in all layers, and the repaired points.
    """
    ranked, _ = _ranked(layer_shards(spark, root, REPAIRED), in_degrees())
    thr = cut_lineage(retain_threshold(ranked, share_kept(REPAIRED)))
    plain = simplify_arcs(ranked, thr).select("shard", "arc_id", F.size("points").alias("points_simplified"))
    arcs, passes = repair_crossings(ranked, thr, max_passes=max_passes)
    log = passes.orderBy("pass").collect()
    return arcs.join(plain, ["shard", "arc_id"]).select(
        layer_name().alias("layer"), "shard", "arc_id", "points_simplified", F.size("points").alias("points_repaired"), "restored",
        F.lit(len(log)).alias("passes"), F.lit(log[0]["crossings"]).alias("crossings_found"),
        F.lit(log[-1]["left"]).alias("crossings_left"), "points")


def layer_simplify(spark: SparkSession, root: str) -> DataFrame:
    """Simplified arcs of every layer shard with the vertex counts before and after."""
    arcs, _, ranked = simplified_layer(layer_shards(spark, root), share_kept(RETAIN), in_degrees())
    before = ranked.select("shard", "arc_id", F.size("points").alias("points_before"))
    return arcs.join(before, ["shard", "arc_id"]).select(
        layer_name().alias("layer"), "shard", "arc_id", "points_before", F.size("points").alias("points_after"), "points")


def polygon_assemble(spark: SparkSession, root: str) -> DataFrame:
    """Every feature rebuilt from its layer's simplified shared arcs (null when it collapses)."""
    layer = layer_shards(spark, root)
    arcs, ring_arcs, _ = simplified_layer(layer, share_kept(RETAIN), in_degrees())
    return assemble_polygons(arcs, ring_arcs, layer).select(layer_name().alias("layer"), "shard", "fid", "geometry")


def arc_quantize(spark: SparkSession, root: str) -> DataFrame:
    """Quantized, delta-encoded arcs of every simplified layer shard, with the shard's transform."""
    arcs, _, _ = simplified_layer(layer_shards(spark, root), share_kept(RETAIN), in_degrees())
    delta, tr = quantize_arcs(arcs)
    return delta.join(tr, "shard").select(layer_name().alias("layer"), "shard", "arc_id", "delta", "sx", "sy", "tx", "ty")


def _to_degrees(arcs: DataFrame) -> DataFrame:
    return arcs.withColumn("points", F.expr(lcc_inverse_points("points")))


def _props(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select("shard", "fid", F.struct(*cols).alias("properties"))


def topojson_export(spark: SparkSession, root: str) -> DataFrame:
    """TopoJSON lines of every layer shard, simplified at the layer's share, in the layer's own units."""
    layer = layer_shards(spark, root)
    arcs, ring_arcs, _ = simplified_layer(layer, share_kept(RETAIN), in_degrees())
    props = []
    for name in RETAIN:
        attrs = read_table(spark, root, name).drop("geometry")
        rows = layer.where(F.col("layer") == name).select("shard", "fid").join(attrs, "fid")
        # Layers have different attributes, so each writes its own text.
        props.append(_props(rows, [c for c in attrs.columns if c != "crs"]).withColumn("properties", properties_text()))
    return topojson_lines(arcs, ring_arcs, reduce(DataFrame.unionByName, props), layer_name())


def _boundaries(spark: SparkSession, root: str) -> list[tuple[str, DataFrame, DataFrame, DataFrame]]:
    """Object name, features, and arcs simplified to 5% in degrees with their rings: of all plans, and of the counties."""
    out = []
    for table, shard, name in (("district_plans", F.col("plan"), "districts"), ("county_shapes", F.lit("counties"), "counties")):
        feats = read_table(spark, root, table).withColumn("shard", shard)
        arcs, ring_arcs, _ = simplified_layer(feats, 0.05)
        out.append((name, feats, _to_degrees(arcs), ring_arcs))
    return out


def _boundary_lines(boundaries: list[tuple[str, DataFrame, DataFrame, DataFrame]]) -> DataFrame:
    out = []
    for name, feats, arcs, ring_arcs in boundaries:
        cols = [c for c in feats.columns if c not in ("shard", "geometry", "crs")]
        out.append(topojson_lines(arcs, ring_arcs, _props(feats, cols), name))
    return out[0].unionByName(out[1])


def boundary_maps(spark: SparkSession, root: str) -> DataFrame:
    """Every plan and the county layer simplified to 5%, converted to WGS84, as one TopoJSON map each."""
    return _boundary_lines(_boundaries(spark, root))


def county_outline(spark: SparkSession, root: str, text: str = "BRAXMORE") -> DataFrame:
    """The counties named within ``text``, cut from the whole county layer simplified to 5% and in WGS84.

    The simplification threshold and the size of the quantization cells come from
    the whole layer; the map's corner is that of the counties it holds.
    """
    counties = read_table(spark, root, "county_shapes")
    feats = counties.select(F.lit("county").alias("shard"), "fid", "geometry")
    arcs, ring_arcs, _ = simplified_layer(feats, 0.05)
    arcs = _to_degrees(arcs)
    keep = county_name_match(spark, root, text).select("fid")
    ring_keep = ring_arcs.join(keep, "fid", "left_semi")
    arcs_keep = arcs.join(ring_keep.select("shard", "arc_id").distinct(), ["shard", "arc_id"], "left_semi")
    cols = [c for c in counties.columns if c not in ("geometry", "crs")]
    props = counties.join(keep, "fid", "left_semi").select(F.lit("county").alias("shard"), "fid",
                                                           F.struct(*cols).alias("properties"))
    return topojson_lines(arcs_keep, ring_keep, props, "county", quantize_by=arcs)


def election_maps(spark: SparkSession, root: str, office: str = "U.S. Rep 27") -> DataFrame:
    """Per election year: the contest's precinct results on their polygons, simplified to 2%, in WGS84."""
    r = precinct_results(spark, root, office)
    v = read_table(spark, root, "vtd_shapes").select("fid", "cntyvtd", "geometry")
    j = cut_lineage(v.join(r, "cntyvtd").withColumn("shard", F.concat(F.lit("results_"), F.col("election_year"))))
    arcs, ring_arcs, _ = simplified_layer(j.select("shard", "fid", "geometry"), 0.02)
    props = j.select("shard", "fid", F.struct("cntyvtd", F.col("total_votes").alias("all_votes"), "rep_votes",
                                              "dem_votes", "rep_perc", "dem_perc").alias("properties"))
    return topojson_lines(_to_degrees(arcs), ring_arcs, props, "precincts")


def tract_maps(spark: SparkSession, root: str, plan: str = "CP2006D", district: int = 27) -> DataFrame:
    """Per tract vintage: tracts meeting the district with Hispanic adult shares, simplified to 2%."""
    vintages = [r[0] for r in read_table(spark, root, "tract_shapes").select("vintage").distinct().collect()]
    found = [tract_share_features(spark, root, plan, district, vintage).withColumn("shard", F.lit(f"tracts_{vintage}"))
             for vintage in sorted(v for v in vintages if v is not None)]
    t = cut_lineage(reduce(DataFrame.unionByName, found))
    arcs, ring_arcs, _ = simplified_layer(t.select("shard", "fid", "geometry"), 0.02, spherical=True)
    props = t.select("shard", "fid", F.struct("geo_label", "hisp_perc").alias("properties"))
    return topojson_lines(arcs, ring_arcs, props, "tracts")


def publish_maps(lines: DataFrame, out: str | None = None) -> DataFrame:
    """Stores one document per shard in ``out``, or in a new folder under the session's checkpoint folder, and returns its lines."""
    lines = cut_lineage(lines)
    write_topojson(lines, out or _checkpoint_folder(lines.sparkSession, "maps"))
    return lines


def publish_layer_maps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stores the map of every layer shard."""
    return publish_maps(topojson_export(spark, root), out)


def publish_election_maps(spark: SparkSession, root: str, out: str | None = None, office: str = "U.S. Rep 27") -> DataFrame:
    """Stores the contest's map of every election year."""
    return publish_maps(election_maps(spark, root, office), out)


def publish_tract_maps(spark: SparkSession, root: str, out: str | None = None, plan: str = "CP2006D",
                       district: int = 27) -> DataFrame:
    """Stores the district's map of every tract vintage."""
    return publish_maps(tract_maps(spark, root, plan, district), out)


def _checkpoint_folder(spark: SparkSession, name: str) -> str:
    import os
    import uuid

    from ..session import ensure_checkpoint_dir

    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def shapefile_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One shapefile set per plan and one for the county layer, with ten-character column names.

    Returns the manifest (shard, path, features, bytes); files go to ``out``
    or to a new folder under the session's checkpoint folder.
    """
    from ..sources.shapefile import export_shapefiles

    out = out or _checkpoint_folder(spark, "shapefiles")
    plans = read_table(spark, root, "district_plans").withColumn("shard", F.col("plan")).drop("crs")
    counties = read_table(spark, root, "county_shapes").withColumn("shard", F.lit("counties")).drop("crs")
    return (export_shapefiles(plans, out, crs="EPSG:3081")
            .unionByName(export_shapefiles(counties, out, crs="EPSG:3081")))


def publish_boundary_maps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the boundary maps in both formats from one simplification and returns the TopoJSON lines.

    Documents go to ``out/topojson``, shapefile sets to ``out/shapefiles`` and their manifest to ``out/manifest``.
    ``out`` must be new; without it a new folder under the session's checkpoint folder is used.
    """
    import os

    from ..sources.shapefile import export_shapefiles

    out = out or _checkpoint_folder(spark, "boundaries")
    boundaries = _boundaries(spark, root)
    lines = cut_lineage(_boundary_lines(boundaries))
    write_topojson(lines, os.path.join(out, "topojson"))
    manifests = []
    for _, feats, arcs, ring_arcs in boundaries:
        shapes = feats.drop("geometry", "crs").join(assemble_polygons(arcs, ring_arcs, feats), ["shard", "fid"])
        manifests.append(export_shapefiles(shapes, os.path.join(out, "shapefiles"), crs="EPSG:4326"))
    manifests[0].unionByName(manifests[1]).write.parquet(os.path.join(out, "manifest"))
    return lines
