"""Shared-border topology, layer-wide simplification and quantization.

A layer becomes two tables:

* ``arcs``: (shard, arc_id, points) — every border piece stored once;
* ``ring_arcs``: (shard, fid, part, ring, seq, arc_id, reversed) — each ring
  as an ordered list of signed arc references.

A vertex is a *junction* when the rings passing through it do not all have
the same pair of neighbours there; rings are cut at junctions, so a border
shared by two features becomes one arc used forward by one and backward by
the other.  A ring without junctions is rotated to start at its smallest
vertex, so a hole and the island filling it share one arc.  Simplifying arcs
(never single polygons) keeps neighbours' borders identical.

Grouping happens per coordinate (junctions), per ring and per arc: each group
is bounded by one input ring, never by a layer.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from ..sources.tables import POINT

RING_KEY = ["shard", "fid", "part", "ring"]

# The Douglas-Peucker helper runs in Python workers; shipping this module's functions by value
# means executors need only NumPy, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ring_vertices(layer: DataFrame) -> DataFrame:
    """(shard, fid, part, ring, v): each ring's distinct vertex cycle (closing vertex dropped)."""
    r = layer.where(F.col("geometry").isNotNull()).select("shard", "fid", F.posexplode("geometry").alias("part", "_p"))
    r = r.select("shard", "fid", "part", F.posexplode("_p").alias("ring", "_r"))
    closed = (F.size("_r") > 1) & (F.try_element_at("_r", F.lit(1)) == F.try_element_at("_r", F.lit(-1)))
    v = F.when(closed, F.slice("_r", 1, F.size("_r") - 1)).otherwise(F.col("_r"))
    return r.select(*RING_KEY, v.alias("v")).where(F.size("v") >= 3)


def build_topology(layer: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Arcs and ring-to-arc references of a layer with columns shard, fid, geometry."""
    rings = ring_vertices(layer)
    occ = rings.select(*RING_KEY, F.expr(
        "inline(transform(sequence(0, size(v) - 1), i -> named_struct('i', i, 'x', v[i].x, 'y', v[i].y, "
        "'lo', least(v[(i + size(v) - 1) % size(v)], v[(i + 1) % size(v)]), "
        "'hi', greatest(v[(i + size(v) - 1) % size(v)], v[(i + 1) % size(v)]))))"))
    junctions = occ.groupBy("shard", "x", "y").agg(F.countDistinct(F.struct("lo", "hi")).alias("_n")).where(
        F.col("_n") > 1).select("shard", "x", "y", F.lit(True).alias("_j"))
    flags = occ.join(junctions, ["shard", "x", "y"], "left").groupBy(*RING_KEY).agg(
        F.array_sort(F.collect_list(F.struct("i", F.coalesce("_j", F.lit(False)).alias("j")))).alias("_f"))
    rf = rings.join(flags, RING_KEY)
    # The one-element transform works out junctions, first vertex and doubled ring once; arcs are slices of it.
    cut = rf.select(*RING_KEY, F.expr("""
        flatten(transform(array(named_struct(
            'n', size(v), 'twice', concat(v, v), 'js', transform(filter(_f, f -> f.j), f -> f.i),
            'first', array_min(transform(v, (p, i) -> named_struct('x', p.x, 'y', p.y, 'i', i))).i)), b ->
          CASE WHEN size(b.js) = 0 THEN array(slice(b.twice, b.first + 1, b.n + 1))
          ELSE transform(b.js, (j, k) -> slice(b.twice, j + 1,
                 CASE WHEN k + 1 < size(b.js) THEN b.js[k + 1] ELSE b.js[0] + b.n END - j + 1))
          END))""").alias("_arcs"))
    pieces = cut.select(*RING_KEY, F.posexplode("_arcs").alias("seq", "pts"))
    canon = F.least(F.col("pts"), F.reverse("pts"))
    pieces = pieces.select(*RING_KEY, "seq", canon.alias("c"), (F.col("pts") != canon).alias("reversed"))
    pieces = pieces.withColumn("arc_id", F.concat(F.hex(F.xxhash64("c")), F.lit(":"), F.hex(F.hash("c"))))
    ring_arcs = pieces.select(*RING_KEY, "seq", "arc_id", "reversed")
    arcs = pieces.groupBy("shard", "arc_id").agg(F.first("c").alias("points"))
    return arcs, ring_arcs


# --------------------------------------------------------------------------- Douglas-Peucker importance

#: Mean radius of the earth in metres.
EARTH_RADIUS = 6_371_008.8


def on_sphere(degrees: np.ndarray) -> np.ndarray:
    """Longitudes and latitudes as points of the unit sphere."""
    lon, lat = np.radians(degrees).T
    return np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    ax, ay, az = a.tolist()
    bx, by, bz = b.tolist()
    return np.array([ay * bz - az * by, az * bx - ax * bz, ax * by - ay * bx])


def distance_to_way(points: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of points to the way from ``a`` to ``b``.

    Points in the plane are measured to the straight line between the two, points
    of the unit sphere to the great-circle arc, in metres on the earth.
    """
    way, off = b - a, points - a
    if points.shape[1] == 2:
        length = float(way @ way)
        t = np.clip(off @ way / length, 0.0, 1.0) if length else np.zeros(len(off))
        return np.hypot(off[:, 0] - t * way[0], off[:, 1] - t * way[1])
    to_end = 2 * np.arcsin(np.minimum(np.sqrt(np.minimum((off * off).sum(axis=1), ((points - b) ** 2).sum(axis=1))) / 2, 1.0))
    pole = _cross(a, way)
    size = float(np.sqrt(pole @ pole))
    if size == 0:
        return EARTH_RADIUS * to_end
    beside = (off @ _cross(pole, a) >= 0) & ((points - b) @ _cross(b, pole) >= 0)
    return EARTH_RADIUS * np.where(beside, np.arcsin(np.minimum(np.abs(off @ pole) / size, 1.0)), to_end)


def _importance(points: np.ndarray) -> np.ndarray:
    """Douglas-Peucker distance of each vertex, always under that of the vertex it hangs on; endpoints infinite."""
    imp = np.full(len(points), np.inf)
    stack = [(0, len(points) - 1, np.inf)]
    while stack:
        a, b, cap = stack.pop()
        if b - a < 2:
            continue
        dist = distance_to_way(points[a + 1:b], points[a], points[b])
        k = int(np.argmax(dist))
        m = a + 1 + k
        imp[m] = min(float(dist[k]), cap)
        # The next smaller number keeps the order of removal without a tie.
        below = max(float(np.nextafter(imp[m], 0.0)), 0.0)
        stack += [(a, m, below), (m, b, below)]
    return imp


def arc_importance(points: np.ndarray) -> np.ndarray:
    """Importance of an arc's vertices; a closed arc also keeps its farthest vertex from the start."""
    if len(points) > 3 and (points[0] == points[-1]).all():
        far = int(np.argmax(((points - points[0]) ** 2).sum(axis=1)))
        return np.concatenate([_importance(points[:far + 1]), _importance(points[far:])[1:]])
    return _importance(points)


def vertex_importance(arcs: DataFrame, spherical: bool | Column = False) -> DataFrame:
    """Adds each arc vertex's Douglas-Peucker importance (endpoints infinite).

    Where ``spherical`` holds, points are longitude and latitude in degrees and
    distances are metres along the earth's surface.  Arcs are independent, so
    this is a NumPy helper over Arrow batches.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("points")
            flat = points.flatten()
            xy = np.column_stack([flat.field(c).to_numpy(zero_copy_only=False) for c in ("x", "y")])
            ends = np.cumsum(points.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int32)
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int32) if len(ends) else ends
            found = [arc_importance(on_sphere(xy[a:b]) if sphere else xy[a:b])
                     for a, b, sphere in zip(starts.tolist(), ends.tolist(), batch.column("spherical").to_pylist())]
            ranks = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(
                np.concatenate(found) if found else [], pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("shard", "arc_id", "points")), ranks],
                                             names=["shard", "arc_id", "points", "importance"])

    sphere = spherical if isinstance(spherical, Column) else F.lit(spherical)
    return arcs.select("shard", "arc_id", "points", sphere.alias("spherical")).mapInArrow(run, T.StructType([
        T.StructField("shard", T.StringType()), T.StructField("arc_id", T.StringType()),
        T.StructField("points", T.ArrayType(POINT)), T.StructField("importance", T.ArrayType(T.DoubleType()))]))


#: Ranges that values are counted in at a time, and values of one group that are sorted in the end.
RANGES, SORTED = 10_000, 10_000


def retain_threshold(ranked: DataFrame, retain: float | Column, by: list[str] | None = None) -> DataFrame:
    """Least importance among the top ``retain`` share of removable vertices, per ``by`` group (default shard).

    It is the value that sorting all vertices would give, found by counting: the
    values of a group are counted in ranges, and only the range that holds the
    wanted one is looked at again, until few values are left.  No vertex is
    shuffled.  ``retain`` may be a column over ``by``; a share of 0 gives infinity.
    """
    by = by or ["shard"]
    v = ranked.select(*by, F.explode("importance").alias("imp")).where(F.col("imp") < F.lit(float("inf")))
    share = retain if isinstance(retain, Column) else F.lit(retain)
    # A hair less, so that a share times a count does not round up past a whole number.
    groups = cut_lineage(v.groupBy(*by).agg(F.count("*").alias("left"), F.min("imp").alias("low"), F.max("imp").alias(
        "high")).withColumn("wanted", F.ceil(share * F.col("left") - 1e-9)))
    state = groups.where("wanted > 0")

    def within() -> DataFrame:
        # One row for each group: a map or a layer.
        return v.join(F.broadcast(state), by).where("imp between low and high")

    while not state.where((F.col("left") > SORTED) & (F.col("low") < F.col("high"))).isEmpty():
        part = F.floor(F.try_divide(F.col("imp") - F.col("low"), F.col("high") - F.col("low")) * RANGES)
        counts = within().groupBy(*by, "wanted", F.coalesce(part, F.lit(0)).alias("part")).agg(
            F.count("*").alias("left"), F.min("imp").alias("low"), F.max("imp").alias("high"))
        upto = F.sum("left").over(Window.partitionBy(*by).orderBy(F.desc("part")))
        state = cut_lineage(counts.withColumn("upto", upto).where("upto >= wanted and upto - left < wanted").select(
            *by, "left", "low", "high", (F.col("wanted") - F.col("upto") + F.col("left")).alias("wanted")))
    few = within().where("low < high").groupBy(*by, "wanted").agg(F.sort_array(F.collect_list("imp"), asc=False).alias("values"))
    found = few.select(*by, F.get("values", F.col("wanted").cast("int") - 1).alias("threshold")).unionByName(
        state.where("low = high").select(*by, F.col("low").alias("threshold")))
    return groups.select(*by).join(found, by, "left").select(*by, F.coalesce("threshold", F.lit(float("inf"))).alias("threshold"))


def simplify_arcs(ranked: DataFrame, threshold: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Arcs keeping their endpoints and every vertex at or above the threshold (ties kept).

    ``threshold`` has one row per ``by`` group (default shard), so it is broadcast.
    """
    j = ranked.join(F.broadcast(threshold), by or ["shard"], "left")
    kept = F.expr("filter(points, (p, i) -> importance[i] >= coalesce(threshold, 0D))")
    return j.select("shard", "arc_id", kept.alias("points"))


def assemble_polygons(arcs: DataFrame, ring_arcs: DataFrame, features: DataFrame) -> DataFrame:
    """Rebuilds geometry from (possibly simplified) arcs; collapsed rings are dropped, an emptied feature
    keeps its row with null geometry.  ``features`` supplies shard and fid of every feature."""
    ra = ring_arcs.join(arcs, ["shard", "arc_id"])
    ra = ra.select(*RING_KEY, "seq", F.when(F.col("reversed"), F.reverse("points")).otherwise(F.col("points"))
                   .alias("pts"))
    rings = ra.groupBy(*RING_KEY).agg(F.array_sort(F.collect_list(F.struct("seq", "pts"))).alias("_a"))
    ring = F.expr("flatten(transform(_a, a -> slice(a.pts, 1, size(a.pts) - 1)))")
    rings = rings.select(*RING_KEY, ring.alias("_v"))
    rings = rings.select(*RING_KEY, F.concat("_v", F.slice("_v", 1, 1)).alias("r")).where(F.size("r") >= 4)
    parts = rings.groupBy("shard", "fid", "part").agg(F.array_sort(F.collect_list(F.struct("ring", "r"))).alias("_r"))
    parts = parts.where(F.col("_r")[0]["ring"] == 0).select(
        "shard", "fid", "part", F.expr("transform(_r, x -> x.r)").alias("p"))
    feats = parts.groupBy("shard", "fid").agg(F.array_sort(F.collect_list(F.struct("part", "p"))).alias("_p"))
    feats = feats.select("shard", "fid", F.expr("transform(_p, x -> x.p)").alias("geometry"))
    return features.select("shard", "fid").join(feats, ["shard", "fid"], "left")


def quantize_arcs(arcs: DataFrame, by: str = "shard", factor: float = 0.02) -> tuple[DataFrame, DataFrame]:
    """Integer, delta-encoded arcs and the per-shard transform.

    The cell on each axis is ``factor`` times the mean absolute step of the
    shard's arc segments on that axis; translate is the shard's lower-left corner.
    """
    steps = arcs.select(by, F.expr(
        "inline(transform(sequence(0, greatest(size(points) - 2, 0)), i -> named_struct("
        "'dx', abs(try_element_at(points, i + 2).x - points[i].x), "
        "'dy', abs(try_element_at(points, i + 2).y - points[i].y))))"))
    cells = steps.groupBy(by).agg(F.avg("dx").alias("_mx"), F.avg("dy").alias("_my"))
    ext = arcs.select(by, F.explode("points").alias("p")).groupBy(by).agg(
        F.min("p.x").alias("tx"), F.min("p.y").alias("ty"))
    tr = ext.join(cells, by, "left").select(
        by, "tx", "ty",
        F.when(F.col("_mx") > 0, F.col("_mx") * factor).otherwise(F.lit(1.0)).alias("sx"),
        F.when(F.col("_my") > 0, F.col("_my") * factor).otherwise(F.lit(1.0)).alias("sy"))
    q = arcs.join(tr, by).select(by, "arc_id", F.expr(
        "transform(points, p -> named_struct('x', CAST(round((p.x - tx) / sx) AS BIGINT), "
        "'y', CAST(round((p.y - ty) / sy) AS BIGINT)))").alias("_q"))
    # Consecutive points that fall on the same cell are dropped; the first and last always stay.
    q = q.select(by, "arc_id", F.expr(
        "filter(_q, (p, i) -> i = 0 OR i = size(_q) - 1 OR p != _q[i - 1])").alias("_q"))
    delta = F.expr("transform(_q, (p, i) -> CASE WHEN i = 0 THEN array(p.x, p.y) "
                   "ELSE array(p.x - _q[i - 1].x, p.y - _q[i - 1].y) END)")
    return q.select(by, "arc_id", delta.alias("delta")), tr


def decode_arc(delta: list[list[int]], sx: float, sy: float, tx: float, ty: float) -> list[tuple[float, float]]:
    """Inverse of the delta encoding (used to check round trips)."""
    out, x, y = [], 0, 0
    for dx, dy in delta:
        x += dx
        y += dy
        out.append((x * sx + tx, y * sy + ty))
    return out
