"""Per-feature jobs over the four polygon layers: measures, counts, boxes, reprojection and selections.

All of them work feature by feature with array expressions, so none shuffles
vertices; grouping happens only where a layer-wide summary is asked for.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geometry import bbox, feature_measures, lcc_inverse_sql, polsby_popper, to_lcc, vertex_counts
from ..functions.numeric import district_number
from ..operators.stacking import as_type
from ..sources.shapefile import read_attributes
from ..sources.tables import POLYGON_LAYERS, read_table

METRE_LAYERS = ["vtd_shapes", "district_plans", "county_shapes"]

#: Columns of the stacked attribute tables.
SET_ATTRIBUTES = T.StructType([
    T.StructField("district", T.IntegerType()), T.StructField("planmoddat", T.StringType()), T.StructField("shape_area", T.DoubleType()),
    T.StructField("color", T.IntegerType()), T.StructField("fename", T.StringType()), T.StructField("cntykey", T.LongType()),
    T.StructField("cntyvtd", T.StringType()), T.StructField("vap", T.LongType()), T.StructField("name", T.StringType())])


def layer_features(spark: SparkSession, root: str, names: list[str] | None = None, metres: bool = False) -> DataFrame:
    """(layer, fid, geometry) of several layers in one DataFrame; with ``metres`` tracts are projected to EPSG:3081."""
    parts = []
    for name in names or POLYGON_LAYERS:
        df = read_table(spark, root, name).select("fid", "geometry")
        if metres and name == "tract_shapes":
            df = df.select("fid", to_lcc("geometry").alias("geometry"))
        parts.append(df.select(F.lit(name).alias("layer"), "fid", "geometry"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_area(spark: SparkSession, root: str) -> DataFrame:
    """Planar area and perimeter in EPSG:3081 of every feature of every layer."""
    m = layer_features(spark, root, metres=True).select("layer", "fid", feature_measures().alias("m"))
    return m.select("layer", "fid", F.col("m.area").alias("area_m2"), F.col("m.perimeter").alias("perimeter_m"))


def area_check(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    """Stored against computed planar area, flagged when they differ by more than ``tolerance``."""
    parts = []
    for name in ["tract_shapes", "district_plans", "county_shapes"]:
        df = read_table(spark, root, name)
        stored = (F.col("aland") + F.col("awater")).cast("double") if name == "tract_shapes" else F.col("shape_area")
        geom = to_lcc("geometry") if name == "tract_shapes" else F.col("geometry")
        parts.append(df.select(F.lit(name).alias("layer"), "fid", stored.alias("stored_area"), geom.alias("geometry")))
    df = parts[0].unionByName(parts[1]).unionByName(parts[2])
    df = df.select("layer", "fid", "stored_area", feature_measures().area.alias("computed_area"))
    rel = F.when(F.col("stored_area") != 0, (F.col("computed_area") - F.col("stored_area")) / F.col("stored_area"))
    df = df.withColumn("rel_diff", rel)
    return df.withColumn("ok", F.when(F.col("rel_diff").isNotNull(), F.abs("rel_diff") <= tolerance))


def feature_centroid(spark: SparkSession, root: str) -> DataFrame:
    """Area-weighted centre of every feature in its layer's own units."""
    m = layer_features(spark, root).select("layer", "fid", feature_measures().alias("m"))
    return m.select("layer", "fid", F.col("m.cx").alias("cx"), F.col("m.cy").alias("cy"))


def feature_vertex_counts(spark: SparkSession, root: str) -> DataFrame:
    """Parts, rings, holes and vertices of every feature."""
    c = layer_features(spark, root).select("layer", "fid", vertex_counts().alias("c"))
    return c.select("layer", "fid", "c.parts", "c.rings", "c.holes", "c.vertices")


def district_compactness(spark: SparkSession, root: str) -> DataFrame:
    """Polsby-Popper compactness of every district of every plan."""
    d = read_table(spark, root, "district_plans").select("plan", "fid", district_number("district").alias("district"),
                                                         feature_measures().alias("m"))
    return d.select("plan", "fid", "district", F.col("m.area").alias("area_m2"),
                    F.col("m.perimeter").alias("perimeter_m"),
                    polsby_popper(F.col("m.area"), F.col("m.perimeter")).alias("polsby_popper"))


def _grouped_layers(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for name in POLYGON_LAYERS:
        df = read_table(spark, root, name)
        grp = {"tract_shapes": F.col("vintage").cast("string"), "district_plans": F.col("plan")}.get(name, F.lit(""))
        parts.append(df.select(F.lit(name).alias("layer"), grp.alias("grp"), "geometry"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_extent(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box, feature count and vertex count of each layer, per tract vintage and per plan."""
    df = _grouped_layers(spark, root).select("layer", "grp", bbox().alias("b"),
                                            F.coalesce(vertex_counts().vertices, F.lit(0)).alias("v"))
    return df.groupBy("layer", "grp").agg(
        F.min("b.xmin").alias("xmin"), F.min("b.ymin").alias("ymin"), F.max("b.xmax").alias("xmax"),
        F.max("b.ymax").alias("ymax"), F.count("*").alias("features"), F.sum("v").cast("long").alias("vertices"))


def layer_bbox_index(spark: SparkSession, root: str) -> DataFrame:
    """Every feature with its bounding box and vintage (tract vintage or plan year), geometry unchanged."""
    parts = []
    for name in POLYGON_LAYERS:
        df = read_table(spark, root, name)
        vintage = {"tract_shapes": F.col("vintage"), "district_plans": F.col("plan_year")}.get(
            name, F.lit(None).cast("int"))
        parts.append(df.select(F.lit(name).alias("layer"), "fid", vintage.alias("vintage"), bbox().alias("b"),
                               "geometry"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("layer", "fid", "vintage", "b.xmin", "b.ymin", "b.xmax", "b.ymax", "geometry")


def curve_place(x: Column, y: Column) -> Column:
    """Place on a Z-order curve of a point with coordinates from 0 to 1: near points are mostly near on the curve."""
    def spread(v: Column) -> Column:
        bits = F.least(F.greatest(F.coalesce(v, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)) * 65535
        bits = F.floor(bits).cast("long")
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask).cast("long"))
        return bits
    return spread(x).bitwiseOR(F.shiftleft(spread(y), 1))


def write_bbox_index(spark: SparkSession, root: str, out: str, row_group_bytes: int = 16 << 20) -> None:
    """Writes one table per layer, partitioned by vintage, with the box columns for later filtering.

    Features lie along a curve through the layer, so each row group covers a small area.
    """
    idx = layer_bbox_index(spark, root)
    for name in POLYGON_LAYERS:
        layer = idx.where(F.col("layer") == name).drop("layer")
        x1, y1, x2, y2 = layer.agg(F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax")).first()
        place = F.lit(0).cast("long") if x1 is None else curve_place(
            ((F.col("xmin") + F.col("xmax")) / 2 - x1) / ((x2 - x1) or 1.0), ((F.col("ymin") + F.col("ymax")) / 2 - y1) / ((y2 - y1) or 1.0))
        (layer.withColumn("place", place).repartitionByRange("vintage", "place").sortWithinPartitions("vintage", "place").drop("place")
         .write.mode("overwrite").option("parquet.block.size", row_group_bytes).partitionBy("vintage").parquet(os.path.join(out, name)))


def layer_reproject(spark: SparkSession, root: str) -> DataFrame:
    """One row per vertex of the metre layers, converted from EPSG:3081 to longitude and latitude."""
    df = layer_features(spark, root, METRE_LAYERS).where(F.col("geometry").isNotNull())
    df = df.select("layer", "fid", F.posexplode("geometry").alias("part", "p"))
    df = df.select("layer", "fid", "part", F.posexplode("p").alias("ring", "r"))
    df = df.select("layer", "fid", "part", "ring", F.posexplode("r").alias("seq", "v"))
    lon, lat = lcc_inverse_sql("v.x", "v.y")
    return df.select("layer", "fid", "part", "ring", "seq", F.expr(lon).alias("lon"), F.expr(lat).alias("lat"))


def district_select(spark: SparkSession, root: str, plan: str = "CP2006D", district: int = 27) -> DataFrame:
    """The features of one district of one plan, geometry unchanged."""
    d = read_table(spark, root, "district_plans").where(F.col("plan") == plan)
    d = d.select("plan", "fid", district_number("district").alias("district"), "geometry")
    return d.where(F.col("district") == district)


def plan_stack(spark: SparkSession, root: str) -> DataFrame:
    """All plans in one table with an integer district number."""
    d = read_table(spark, root, "district_plans")
    return d.select("plan", "plan_year", "fid", district_number("district").alias("district"), "plan_modified",
                    "shape_area", "shape_len", "color", "crs", "geometry")


def attribute_stack(spark: SparkSession, root: str) -> DataFrame:
    """Attribute rows of all shapefile sets, whose fields differ in name and type, as one typed table.

    ``record`` counts from 1 within a set, deleted rows included.  A field that a set lacks is null, and so is text that
    is no number in a column of numbers.
    """
    rows = read_attributes(read_table(spark, root, "shapefile_sets"))
    return rows.select("set_id", "record", *(
        as_type(F.col("attributes")[field.name], field.dataType).alias(field.name) for field in SET_ATTRIBUTES))


def write_plan_stack(df: DataFrame, out: str) -> None:
    """Stores plans partitioned by plan; only the plans present in ``df`` are replaced."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("plan").parquet(out))


def county_name_match(spark: SparkSession, root: str, text: str = "BRAXMORE") -> DataFrame:
    """Counties whose exact name occurs inside ``text`` (so 'BRAX' matches 'BRAXMORE'; an empty name always does)."""
    c = read_table(spark, root, "county_shapes").select("fid", "fips", "fename")
    return c.where(F.lit(text).contains(F.col("fename")))


DISTRICT_SELECT_SQL = """
SELECT plan, fid, CAST(trim(district) AS INTEGER) AS district, geometry FROM district_plans
WHERE plan = 'CP2006D' AND regexp_full_match(trim(district), '[0-9]+') AND CAST(trim(district) AS INTEGER) = 27
"""

COUNTY_NAME_MATCH_SQL = """
SELECT fid, fips, fename FROM county_shapes WHERE contains('BRAXMORE', fename)
"""

PLAN_STACK_SQL = """
SELECT plan, plan_year, fid,
       CASE WHEN regexp_full_match(trim(district), '[0-9]+') THEN CAST(trim(district) AS INTEGER) END AS district,
       plan_modified, shape_area, shape_len, color, crs, geometry FROM district_plans
"""

FEATURE_VERTEX_COUNTS_SQL = """
WITH l AS (SELECT 'vtd_shapes' AS layer, fid, geometry FROM vtd_shapes
           UNION ALL SELECT 'tract_shapes', fid, geometry FROM tract_shapes
           UNION ALL SELECT 'district_plans', fid, geometry FROM district_plans
           UNION ALL SELECT 'county_shapes', fid, geometry FROM county_shapes)
SELECT layer, fid, CAST(len(geometry) AS INTEGER) AS parts,
       CAST(list_sum(list_transform(geometry, lambda p: len(p))) AS INTEGER) AS rings,
       CAST(list_sum(list_transform(geometry, lambda p: greatest(len(p) - 1, 0))) AS INTEGER) AS holes,
       CAST(len(flatten(flatten(geometry))) AS BIGINT) AS vertices
FROM l
"""

LAYER_EXTENT_SQL = """
WITH l AS (SELECT 'vtd_shapes' AS layer, '' AS grp, geometry FROM vtd_shapes
           UNION ALL SELECT 'tract_shapes', CAST(vintage AS VARCHAR), geometry FROM tract_shapes
           UNION ALL SELECT 'district_plans', plan, geometry FROM district_plans
           UNION ALL SELECT 'county_shapes', '', geometry FROM county_shapes),
v AS (SELECT layer, grp, flatten(flatten(geometry)) AS pts FROM l)
SELECT layer, grp, min(list_min(list_transform(pts, lambda p: p.x))) AS xmin, min(list_min(list_transform(pts, lambda p: p.y))) AS ymin,
       max(list_max(list_transform(pts, lambda p: p.x))) AS xmax, max(list_max(list_transform(pts, lambda p: p.y))) AS ymax,
       count(*) AS features, CAST(coalesce(sum(len(pts)), 0) AS BIGINT) AS vertices
FROM v GROUP BY layer, grp
"""
