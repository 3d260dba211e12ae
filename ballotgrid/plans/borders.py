"""Shared borders within a layer: adjacency with border length, precinct contiguity, and ring validity.

Borders are found by a grid join of edges: two features are adjacent where
their edges run along one line over a positive length, which also covers an
island filling a hole and vertices that only one side has.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import district_number
from ..operators.components import connected_components
from ..operators.spatial import SEG_COLS, box_pairs, reused, segment_grid, segment_pairs, segments
from ..session import cut_lineage
from ..sources.tables import POLYGON_LAYERS, read_table


#: Distance within which two edges run along one line, as a share of the largest coordinate: its rounding.
ROUNDING = 1e-9


def _common_length(tolerance: float) -> F.Column:
    """Length over which two edges run along one line, 0 when they only touch or cross."""
    x1, y1, x2, y2 = (F.col(c) for c in SEG_COLS)
    u1, v1, u2, v2 = (F.col(f"b{c}") for c in SEG_COLS)
    length = F.hypot(x2 - x1, y2 - y1)
    ex, ey = (x2 - x1) / length, (y2 - y1) / length
    # Place along the first edge, and distance from its line, of the second edge's ends.
    along1, along2 = (u1 - x1) * ex + (v1 - y1) * ey, (u2 - x1) * ex + (v2 - y1) * ey
    off1, off2 = (v1 - y1) * ex - (u1 - x1) * ey, (v2 - y1) * ex - (u2 - x1) * ey
    start, end = F.greatest(F.least(along1, along2), F.lit(0.0)), F.least(F.greatest(along1, along2), length)

    def distance(at: F.Column) -> F.Column:
        return F.abs(off1 + (off2 - off1) * (at - along1) / (along2 - along1))

    shared = (end - start > 10 * tolerance) & (distance(start) <= tolerance) & (distance(end) <= tolerance)
    return F.when(shared, end - start).otherwise(0.0)


def shared_borders(features: DataFrame, on: list[str] | None = None) -> DataFrame:
    """(fid_a, fid_b, shared_length) for feature pairs, fid_a < fid_b, whose boundaries overlap along a length.

    Edges count as one line when they are as close as coordinates can be
    written, so a vertex that only one side has does not hide a border.
    """
    on = on or []
    segs = reused(segments(features.select(*on, "fid", "geometry"), [*on, "fid"]).select(*on, "fid", *SEG_COLS))
    grid = segment_grid(segs)
    largest = segs.agg(F.max(F.greatest(*(F.abs(c) for c in SEG_COLS)))).first()[0] or 0.0
    tolerance = largest * ROUNDING

    def boxed(side: str, prefix: str, margin: float) -> DataFrame:
        rows = segs.withColumnRenamed("fid", side).withColumns({
            "xmin": F.least("x1", "x2") - margin, "ymin": F.least("y1", "y2") - margin,
            "xmax": F.greatest("x1", "x2") + margin, "ymax": F.greatest("y1", "y2") + margin})
        return rows.withColumnsRenamed({c: f"{prefix}{c}" for c in SEG_COLS})

    near = box_pairs(boxed("fid_a", "", tolerance), boxed("fid_b", "b", 0.0), grid, on).where("fid_a < fid_b")
    hits = near.withColumn("_len", _common_length(tolerance)).where(F.col("_len") > 0)
    return hits.groupBy(*on, "fid_a", "fid_b").agg(F.sum("_len").alias("shared_length"))


def polygon_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Voting-district polygons that share a border, with its length in metres."""
    v = read_table(spark, root, "vtd_shapes")
    pairs = shared_borders(v)
    keys = v.select("fid", "cntyvtd")
    return pairs.join(keys.toDF("fid_a", "cntyvtd_a"), "fid_a").join(keys.toDF("fid_b", "cntyvtd_b"), "fid_b").select(
        "fid_a", "fid_b", "cntyvtd_a", "cntyvtd_b", "shared_length")


def county_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Counties that share a border, with its length in metres."""
    c = read_table(spark, root, "county_shapes")
    pairs = shared_borders(c)
    keys = c.select("fid", "fips")
    return pairs.join(keys.toDF("fid_a", "fips_a"), "fid_a").join(keys.toDF("fid_b", "fips_b"), "fid_b").select(
        "fid_a", "fid_b", "fips_a", "fips_b", "shared_length")


def district_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Within each plan, districts that share a border, with its length in metres."""
    d = read_table(spark, root, "district_plans")
    pairs = shared_borders(d, on=["plan"])
    keys = d.select("fid", district_number("district").alias("n"))
    return pairs.join(keys.toDF("fid_a", "district_a"), "fid_a").join(keys.toDF("fid_b", "district_b"), "fid_b").select(
        "plan", "fid_a", "fid_b", "district_a", "district_b", "shared_length")


def precinct_contiguity(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of voting districts within each county, linked through shared borders."""
    v = read_table(spark, root, "vtd_shapes").where(F.col("geometry").isNotNull())
    pairs = shared_borders(v, on=["cnty"])
    comp = connected_components(pairs.select(F.col("fid_a").alias("src"), F.col("fid_b").alias("dst")))
    out = v.select("fid", "cnty").join(comp.withColumnRenamed("id", "fid"), "fid", "left").withColumn(
        "component", F.coalesce("component", "fid"))
    counts = out.groupBy("cnty").agg(F.countDistinct("component").alias("components"))
    return out.join(counts, "cnty").select("fid", "cnty", F.col("component").cast("long"), "components")


# --------------------------------------------------------------------------- validity


def _ring_rows(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for name in POLYGON_LAYERS:
        df = read_table(spark, root, name).select(F.lit(name).alias("layer"), "fid", "geometry")
        parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def geometry_problems(features: DataFrame) -> DataFrame:
    """(layer, fid, problem) for every broken layer rule; ``features`` has layer, fid and geometry."""
    nulls = features.where(F.col("geometry").isNull()).select("layer", "fid", F.lit("null_geometry").alias("problem"))
    rings = features.where(F.col("geometry").isNotNull()).select(
        "layer", "fid", F.posexplode("geometry").alias("part", "_p"))
    rings = rings.select("layer", "fid", "part", F.posexplode("_p").alias("ring", "r"))
    n = F.size("r")
    signed = F.expr(
        "CASE WHEN size(r) < 3 THEN 0D ELSE aggregate(sequence(0, size(r) - 2), 0D, (acc, i) -> acc + "
        "((r[i].x - r[0].x) * (r[i + 1].y - r[0].y) - (r[i + 1].x - r[0].x) * (r[i].y - r[0].y))) END")
    checks = rings.select(
        "layer", "fid", "part", "ring",
        ((n > 0) & ((F.try_element_at("r", F.lit(1))["x"] != F.try_element_at("r", F.lit(-1))["x"])
                    | (F.try_element_at("r", F.lit(1))["y"] != F.try_element_at("r", F.lit(-1))["y"]))
         ).alias("unclosed_ring"),
        (n < 4).alias("short_ring"),
        ((F.col("ring") == 0) & (signed >= 0)).alias("shell_winding"),
        ((F.col("ring") > 0) & (signed <= 0)).alias("hole_winding"),
    )
    flags = checks.select("layer", "fid", F.explode(F.array(
        *[F.when(F.col(c), F.lit(c)) for c in ("unclosed_ring", "short_ring", "shell_winding", "hole_winding")]
    )).alias("problem")).where(F.col("problem").isNotNull())

    key = ["layer", "fid", "part", "ring"]
    segs = reused(segments(features.select("layer", "fid", "geometry"), ["layer", "fid"]))
    last = segs.groupBy(*key).agg(F.max("seq").alias("_last"))
    grid = segment_grid(segs)
    a = segs.select(*key, F.col("seq").alias("i"), *SEG_COLS)
    b = segs.select(*key, F.col("seq").alias("j"), *SEG_COLS)
    hits = segment_pairs(a, b, grid, key).where(F.col("i") < F.col("j")).join(last, key)
    # The last edge goes before the first only where the ring is closed.
    closing = (F.col("i") == 0) & (F.col("j") == F.col("_last")) & (F.col("bx2") == F.col("x1")) & (F.col("by2") == F.col("y1"))
    consecutive = (F.col("j") == F.col("i") + 1) | closing
    # Consecutive edges may only share their common vertex: a collinear fold-back is a crossing.
    x1, y1, x2, y2 = (F.col(c) for c in SEG_COLS)
    u1, v1, u2, v2 = (F.col(f"b{c}") for c in SEG_COLS)
    folds = (F.col("o1") == 0) & (F.col("o2") == 0) & (((x2 - x1) * (u2 - u1) + (y2 - y1) * (v2 - v1)) < 0)
    crossing = hits.where(~consecutive | folds).select("layer", "fid").distinct().withColumn(
        "problem", F.lit("self_crossing"))
    return nulls.unionByName(flags).unionByName(crossing).distinct()


def geometry_validate(spark: SparkSession, root: str) -> DataFrame:
    """Polygon features of the four layers that break the layer rules, one row per problem."""
    return geometry_problems(_ring_rows(spark, root))


def publish_validated_layers(spark: SparkSession, root: str, out: str) -> None:
    """Writes the quarantine of problem features and each layer without them."""
    problems = cut_lineage(geometry_validate(spark, root))
    problems.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    for name in POLYGON_LAYERS:
        bad = problems.where(F.col("layer") == name).select("fid").distinct()
        clean = read_table(spark, root, name).join(bad, "fid", "left_anti")
        clean.write.mode("overwrite").parquet(os.path.join(out, name))

