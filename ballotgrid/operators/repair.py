"""Crossing repair after simplification.

Dropping vertices can make two simplified borders cross where the original
borders did not.  Each pass lists the segments between kept vertices, finds
strictly crossing pairs with the grid segment join, and for every crossing
segment restores the most important removed vertex between its two ends.
Passes repeat until no crossing is left that a restored vertex could remove,
or until ``max_passes``.

Only the first pass compares all segments.  A restored vertex replaces one
segment by two, and later passes compare just these new segments with the
others: crossings of segments that stay are known already.  The layer itself is
written once; the restored vertices, replaced and new segments are small tables
beside it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .spatial import SEG_COLS, Grid, segment_grid, segment_pairs

KEY = ["shard", "arc_id"]
_PASS = pa.schema([("pass", pa.int32()), ("crossings", pa.int64()), ("repaired", pa.int64()), ("left", pa.int64())])

# Original vertex indices an arc keeps: both ends, every vertex at or above the threshold, every restored one.
KEPT = ("filter(sequence(0, size(points) - 1), i -> i = 0 OR i = size(points) - 1 "
        "OR importance[i] >= coalesce(threshold, 0D) OR array_contains(forced, i))")


# Segments between the consecutive kept vertices ``k`` of an arc.
SEGMENTS = ("transform(sequence(0, size(k) - 2), j -> named_struct('i0', k[j], 'i1', k[j + 1], "
            "'x1', unit * points[k[j]].x, 'y1', unit * points[k[j]].y, "
            "'x2', unit * points[k[j + 1]].x, 'y2', unit * points[k[j + 1]].y))")


def kept_segments(arcs: DataFrame) -> DataFrame:
    """(shard, arc_id, i0, i1, x1, y1, x2, y2): segments between consecutive kept vertices of each arc, times ``unit``."""
    k = arcs.select(*KEY, "points", "unit", F.expr(KEPT).alias("k")).where(F.size("k") >= 2)
    return k.select(*KEY, F.inline(F.expr(SEGMENTS)))


def segment_units(segs: DataFrame) -> DataFrame:
    """(shard, unit): what brings the mean segment of each shard to a size between a half and one.

    Shards may be in degrees or metres, and one grid fits all of them only if
    their segments are alike in size.  Units are powers of two, so that no
    coordinate is rounded and the same segments cross.
    """
    side = F.greatest(F.abs(F.col("x2") - F.col("x1")), F.abs(F.col("y2") - F.col("y1")))
    mean = F.avg(F.when(side > 0, side))
    return segs.groupBy("shard").agg(F.coalesce(F.pow(F.lit(2.0), -F.ceil(F.log2(mean))), F.lit(1.0)).alias("unit"))


#: Rows up to which a table of changes is sent to all tasks instead of being shuffled.
FEW = 100_000


def crossings(segs: DataFrame, others: DataFrame, grid: Grid) -> DataFrame:
    """Pairs of segments of one shard whose interiors cross at a single point, each pair once.

    ``others`` has a column ``fresh``: a segment that ``segs`` holds too.
    """
    b = others.select("shard", F.col("arc_id").alias("b_arc_id"), F.col("i0").alias("b_i0"),
                      F.col("i1").alias("b_i1"), "fresh", *SEG_COLS)
    hits = segment_pairs(segs.select(*KEY, "i0", "i1", *SEG_COLS), b, grid, ["shard"])
    strict = (F.signum("o1") * F.signum("o2") < 0) & (F.signum("o3") * F.signum("o4") < 0)
    first = (F.col("arc_id") < F.col("b_arc_id")) | ((F.col("arc_id") == F.col("b_arc_id"))
                                                      & (F.col("i0") < F.col("b_i0")))
    return hits.where(strict & (first | ~F.col("fresh"))).select("shard", "arc_id", "i0", "i1", "b_arc_id", "b_i0", "b_i1")


def _fixable(hits: DataFrame) -> DataFrame:
    """(shard, arc_id, fix): the crossing segments of each arc that skip at least one original vertex."""
    a = hits.select("shard", "arc_id", "i0", "i1")
    b = hits.select("shard", F.col("b_arc_id").alias("arc_id"), F.col("b_i0").alias("i0"), F.col("b_i1").alias("i1"))
    return a.unionByName(b).where(F.col("i1") > F.col("i0") + 1).groupBy(*KEY).agg(
        F.collect_set(F.struct("i0", "i1")).alias("fix"))


# The removed vertex of highest importance strictly between a segment's ends.
_BEST = ("aggregate(sequence(f.i0 + 1, f.i1 - 1), named_struct('i', -1, 'v', -1D), "
         "(acc, i) -> IF(importance[i] > acc.v, named_struct('i', i, 'v', importance[i]), acc)).i")


def _latest(restored: DataFrame) -> DataFrame:
    """(shard, arc_id, forced): all vertices restored in each arc up to its last change."""
    return restored.groupBy(*KEY).agg(F.max_by("forced", "pass").alias("forced"))


def repair_crossings(ranked: DataFrame, threshold: DataFrame, by: list[str] | None = None,
                     max_passes: int = 10) -> tuple[DataFrame, DataFrame]:
    """Simplified arcs with vertices restored where simplification made segments cross.

    ``ranked`` is (shard, arc_id, points, importance) and ``threshold`` one
    row per ``by`` group (default shard), as for ``simplify_arcs``.  Returns
    ``(arcs, passes)``: arcs as (shard, arc_id, points, restored) and one row
    per pass with the number of crossings found, of segments repaired and of
    crossings left after it.
    """
    by = by or ["shard"]
    spark = ranked.sparkSession
    arcs = cut_lineage(ranked.join(F.broadcast(threshold), by, "left").select(
        *KEY, "points", "importance", F.col("threshold").cast("double").alias("threshold")))
    none = F.array().cast("array<int>")
    units = cut_lineage(segment_units(kept_segments(arcs.withColumns({"forced": none, "unit": F.lit(1.0)}))))
    # A shard without segments has no unit and needs none.
    sized = arcs.join(F.broadcast(units), "shard")
    first = cut_lineage(kept_segments(sized.withColumn("forced", none)))
    grid = segment_grid(first)
    hits = cut_lineage(crossings(first, first.withColumn("fresh", F.lit(True)), grid))
    segment = [*KEY, "i0", "i1"]
    # What the passes changed, each a stored table: segments replaced, segments new, and the vertices restored per arc.
    gone, new = first.select(*segment).limit(0), first.limit(0)
    restored = arcs.select(*KEY, none.alias("forced"), F.lit(0).alias("pass")).limit(0)
    found, n_gone = hits.count(), 0
    log = []
    for n in range(1, max_passes + 1):
        if not found:
            log.append((n, 0, 0, 0))
            break
        # One stored table per pass: the arcs changed, each with its segments replaced and new and its vertices restored.
        per_arc = _fixable(hits)
        changed = sized.join(F.broadcast(per_arc) if 2 * found <= FEW else per_arc, KEY).join(
            _latest(restored), KEY, "left").select(
            *KEY, "points", "importance", "threshold", "unit", "fix", F.coalesce("forced", none).alias("before"),
            F.expr(f"array_distinct(transform(fix, f -> {_BEST}))").alias("added")).withColumn(
            "forced", F.array_union("before", "added")).withColumn("k", F.expr(KEPT))
        # A segment is new if a restored vertex is one of its ends.
        changed = cut_lineage(changed.select(*KEY, "fix", "forced", F.expr(
            f"filter({SEGMENTS}, s -> array_contains(added, s.i0) OR array_contains(added, s.i1))").alias("fresh")))
        fixable = changed.agg(F.sum(F.size("fix"))).first()[0] or 0
        if fixable == 0:
            log.append((n, found, 0, found))
            break
        n_gone += fixable

        def small(df: DataFrame, rows: int = fixable) -> DataFrame:
            return F.broadcast(df) if rows <= FEW else df

        fix, fresh = changed.select(*KEY, F.inline("fix")), changed.select(*KEY, F.inline("fresh"))
        restored = restored.unionByName(changed.select(*KEY, "forced", F.lit(n).alias("pass")))
        gone = gone.unionByName(fix)
        stay = first.unionByName(new).join(small(gone, n_gone), segment, "left_anti")
        new = new.unionByName(fresh)
        old_hits = hits.join(small(fix), segment, "left_anti").join(
            small(fix.toDF("shard", "b_arc_id", "b_i0", "b_i1")), ["shard", "b_arc_id", "b_i0", "b_i1"], "left_anti")
        others = stay.withColumn("fresh", F.lit(False)).unionByName(fresh.withColumn("fresh", F.lit(True)))
        hits = cut_lineage(old_hits.unionByName(crossings(small(fresh, 2 * fixable), others, grid)))
        left = hits.count()
        log.append((n, found, fixable, left))
        found = left
    out = arcs.join(_latest(restored), KEY, "left").withColumn("forced", F.coalesce("forced", none)).select(
        *KEY, F.expr(f"transform({KEPT}, i -> points[i])").alias("points"), F.size("forced").alias("restored"))
    passes = spark.createDataFrame(pa.table(list(zip(*log)), schema=_PASS))
    return out, passes
