"""TopoJSON documents built as ordered text lines, one document per shard.

A document is written as a sequence of JSON fragments (header, arcs, geometry
collection, footer).  Arcs and features are numbered over all tasks, and Spark
sorts the fragments and streams them into files; a very large document is
written by several tasks, as files that make it up one after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.numbering import numbered
from ..operators.topology import quantize_arcs
from ..session import cut_lineage

#: Lines of a document up to which it is one file.
LINES_PER_FILE = 1_000_000


def properties_text() -> Column:
    """A feature's properties as JSON, nulls included."""
    return F.to_json("properties", {"ignoreNullFields": "false"})


def topojson_lines(arcs: DataFrame, ring_arcs: DataFrame, features: DataFrame, object_name: str | Column,
                   quantize_by: DataFrame | None = None) -> DataFrame:
    """(shard, section, idx, line) rows that concatenate, per shard, into one TopoJSON document.

    ``arcs`` (shard, arc_id, points) are the final arcs; ``ring_arcs`` the ring
    references; ``features`` (shard, fid, properties: a struct or JSON text);
    ``object_name`` may be a column over the shard.  Rings that have
    fewer than four points after simplification are left out, and so are parts
    whose shell is gone.  ``quantize_by`` may give the arcs whose cell size is
    used (for a map cut from a larger layer); the corner is always the map's own.
    """
    delta, tr = quantize_arcs(arcs)
    if quantize_by is not None:
        _, whole = quantize_arcs(quantize_by)
        tr = tr.drop("sx", "sy").join(whole.select("shard", "sx", "sy"), "shard")
        delta = _requantize(arcs, tr)
    ids = arcs.select("shard", F.lit(1).alias("section"), F.lit(None).cast("long").alias("fid"), "arc_id").unionByName(
        features.select("shard", F.lit(3).alias("section"), "fid", F.lit(None).cast("string").alias("arc_id")))
    numbers = cut_lineage(numbered(ids, ["shard", "section"], ["fid", "arc_id"], "_i").drop("total"))
    arc_numbers = numbers.where("section = 1").select("shard", "arc_id", "_i")
    idx = delta.join(arc_numbers, ["shard", "arc_id"])

    sizes = arcs.select("shard", "arc_id", F.size("points").alias("_n"))
    refs = ring_arcs.join(arc_numbers, ["shard", "arc_id"]).join(sizes, ["shard", "arc_id"])
    refs = refs.withColumn("_s", F.when(F.col("reversed"), -F.col("_i") - 1).otherwise(F.col("_i")))
    rings = refs.groupBy("shard", "fid", "part", "ring").agg(
        F.array_sort(F.collect_list(F.struct("seq", "_s"))).alias("_a"), (F.sum(F.col("_n") - 1) + 1).alias("_pts"))
    rings = rings.where(F.col("_pts") >= 4).select("shard", "fid", "part", "ring",
                                                   F.expr("transform(_a, a -> a._s)").alias("r"))
    parts = rings.groupBy("shard", "fid", "part").agg(F.array_sort(F.collect_list(F.struct("ring", "r"))).alias("_r"))
    parts = parts.where(F.col("_r")[0]["ring"] == 0).select("shard", "fid", "part",
                                                            F.expr("transform(_r, x -> x.r)").alias("p"))
    geoms = parts.groupBy("shard", "fid").agg(F.array_sort(F.collect_list(F.struct("part", "p"))).alias("_p"))
    geoms = geoms.select("shard", "fid", F.expr("transform(_p, x -> x.p)").alias("parts"))
    g = features.join(geoms, ["shard", "fid"], "left")
    props = F.col("properties") if features.schema["properties"].dataType.typeName() == "string" else properties_text()
    gtype = F.when(F.col("parts").isNull(), F.lit("null")).when(F.size("parts") == 1, F.lit('"Polygon"')).otherwise(
        F.lit('"MultiPolygon"'))
    garcs = F.when(F.size("parts") == 1, F.to_json(F.col("parts")[0])).otherwise(F.to_json("parts"))
    body = F.when(F.col("parts").isNull(), F.concat(F.lit('{"type":null,"properties":'), props, F.lit("}"))).otherwise(
        F.concat(F.lit('{"type":'), gtype, F.lit(',"arcs":'), garcs, F.lit(',"properties":'), props, F.lit("}")))
    feature_numbers = numbers.where("section = 3").select("shard", "fid", "_i")
    g = g.join(feature_numbers, ["shard", "fid"])
    geo_lines = g.select("shard", F.lit(3).alias("section"), F.col("_i").alias("idx"),
                         F.concat(F.when(F.col("_i") > 0, F.lit(",")).otherwise(F.lit("")), body).alias("line"))
    arc_lines = idx.select("shard", F.lit(1).alias("section"), F.col("_i").alias("idx"),
                           F.concat(F.when(F.col("_i") > 0, F.lit(",")).otherwise(F.lit("")),
                                    F.to_json("delta")).alias("line"))
    head = tr.select("shard", F.lit(0).alias("section"), F.lit(0).alias("idx"), F.concat(
        F.lit('{"type":"Topology","transform":{"scale":['), F.col("sx").cast("string"), F.lit(","),
        F.col("sy").cast("string"), F.lit('],"translate":['), F.col("tx").cast("string"), F.lit(","),
        F.col("ty").cast("string"), F.lit(']},"arcs":[')).alias("line"))
    mid = tr.select("shard", F.lit(2).alias("section"), F.lit(0).alias("idx"), F.concat(
        F.lit('],"objects":{"'), object_name if isinstance(object_name, Column) else F.lit(object_name),
        F.lit('":{"type":"GeometryCollection","geometries":[')).alias("line"))
    tail = tr.select("shard", F.lit(4).alias("section"), F.lit(0).alias("idx"), F.lit("]}}}").alias("line"))
    return head.unionByName(arc_lines).unionByName(mid).unionByName(geo_lines).unionByName(tail)


def _requantize(arcs: DataFrame, tr: DataFrame) -> DataFrame:
    """Delta-encodes ``arcs`` with a transform taken from elsewhere (same shard names)."""
    q = arcs.join(tr, "shard").select("shard", "arc_id", F.expr(
        "transform(points, p -> named_struct('x', CAST(round((p.x - tx) / sx) AS BIGINT), "
        "'y', CAST(round((p.y - ty) / sy) AS BIGINT)))").alias("_q"))
    q = q.select("shard", "arc_id", F.expr(
        "filter(_q, (p, i) -> i = 0 OR i = size(_q) - 1 OR p != _q[i - 1])").alias("_q"))
    delta = F.expr("transform(_q, (p, i) -> CASE WHEN i = 0 THEN array(p.x, p.y) "
                   "ELSE array(p.x - _q[i - 1].x, p.y - _q[i - 1].y) END)")
    return q.select("shard", "arc_id", delta.alias("delta"))


def write_topojson(lines: DataFrame, out: str, lines_per_file: int = LINES_PER_FILE) -> None:
    """Writes the documents under ``out/shard=<name>/``, one JSON fragment per line, in order.

    A document of more than ``lines_per_file`` lines becomes several files;
    one after another, by name, they are the document.  ``lines`` should be a
    stored table, as it is read more than once.
    """
    counts = lines.groupBy("shard").agg(*(F.count_if(F.col("section") == n).alias(f"_n{n}") for n in (1, 3)))
    before = F.when(F.col("section") < 2, 0).when(F.col("section") < 4, F.col("_n1")).otherwise(F.col("_n1") + F.col("_n3"))
    part = F.floor((F.col("idx") + before) / lines_per_file)
    # Ranges keep the order of a document's parts in the names of its files; a part is never divided.
    (lines.join(F.broadcast(counts), "shard").select("shard", part.alias("part"), "section", "idx", "line")
     .repartitionByRange("shard", "part").sortWithinPartitions("shard", "part", "section", "idx").select("shard", "line")
     .write.mode("overwrite").partitionBy("shard").text(out))
