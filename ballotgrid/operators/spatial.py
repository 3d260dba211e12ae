"""Spatial joins written as equi-joins, so Spark plans them as hash or sort-merge joins.

* Bounding boxes and segments are bucketed into a grid; a pair is reported only
  from the grid cell holding the lower-left corner of the two boxes' overlap,
  so no ``distinct`` on pairs is needed (duplicate avoidance in the manner of
  partition-based spatial merge joins).  Where sizes differ much, large boxes
  get coarser grids of their own, and smaller ones are looked up there too.
* Point-in-polygon uses a horizontal-band join: every polygon edge is listed
  under the bands its y-range covers, each point under its own band, and the
  even-odd rule counts edge crossings of a ray to +x.  Holes, islands and
  multipart features follow from the even-odd rule.
* Cell and band sizes are derived from the data's own box and edge sizes (one
  small aggregate), so hot areas are split into many join keys.

No step gathers a polygon, a layer or a group into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEG_COLS = ["x1", "y1", "x2", "y2"]


def segments(df: DataFrame, ids: Sequence[str], geom: str = "geometry") -> DataFrame:
    """One row per ring edge: ids, part, ring, seq and its end points (x1, y1) -> (x2, y2)."""
    e = df.where(F.col(geom).isNotNull()).select(*ids, F.posexplode(geom).alias("part", "_p"))
    e = e.select(*ids, "part", F.posexplode("_p").alias("ring", "_r"))
    e = e.select(*ids, "part", "ring", F.expr(
        "inline(transform(sequence(0, greatest(size(_r) - 2, 0)), i -> named_struct("
        "'seq', i, 'x1', _r[i].x, 'y1', _r[i].y, "
        "'x2', try_element_at(_r, i + 2).x, 'y2', try_element_at(_r, i + 2).y)))"))
    return e.where(F.col("x2").isNotNull())


def oriented_segments(df: DataFrame, ids: Sequence[str], geom: str = "geometry") -> DataFrame:
    """Edges with every shell turned counter-clockwise and every hole clockwise (interior on the left)."""
    area = ("aggregate(sequence(0, greatest(size(_r) - 2, 0)), 0D, (acc, i) -> acc + "
            "coalesce((_r[i].x - _r[0].x) * (try_element_at(_r, i + 2).y - _r[0].y) - "
            "(try_element_at(_r, i + 2).x - _r[0].x) * (_r[i].y - _r[0].y), 0D))")
    e = df.where(F.col(geom).isNotNull()).select(*ids, F.posexplode(geom).alias("part", "_p"))
    e = e.select(*ids, "part", F.posexplode("_p").alias("ring", "_r"))
    e = e.withColumn("_flip", F.when(F.col("ring") == 0, F.expr(area) < 0).otherwise(F.expr(area) > 0))
    e = e.select(*ids, "part", "ring", "_flip", F.expr(
        "inline(transform(sequence(0, greatest(size(_r) - 2, 0)), i -> named_struct("
        "'seq', i, 'ax', _r[i].x, 'ay', _r[i].y, "
        "'bx', try_element_at(_r, i + 2).x, 'by', try_element_at(_r, i + 2).y)))"))
    e = e.where(F.col("bx").isNotNull())
    flip = F.col("_flip")
    return e.select(*ids, "part", "ring", "seq",
                    F.when(flip, F.col("bx")).otherwise(F.col("ax")).alias("x1"),
                    F.when(flip, F.col("by")).otherwise(F.col("ay")).alias("y1"),
                    F.when(flip, F.col("ax")).otherwise(F.col("bx")).alias("x2"),
                    F.when(flip, F.col("ay")).otherwise(F.col("by")).alias("y2"))


def boxes(df: DataFrame, ids: Sequence[str], geom: str = "geometry") -> DataFrame:
    """Feature bounding boxes (features without vertices are dropped)."""
    pts = f"flatten(flatten({geom}))"
    b = df.where(F.col(geom).isNotNull()).select(
        *ids,
        F.expr(f"array_min(transform({pts}, v -> v.x))").alias("xmin"),
        F.expr(f"array_min(transform({pts}, v -> v.y))").alias("ymin"),
        F.expr(f"array_max(transform({pts}, v -> v.x))").alias("xmax"),
        F.expr(f"array_max(transform({pts}, v -> v.y))").alias("ymax"),
    )
    return b.where(F.col("xmin").isNotNull())


def part_points(df: DataFrame, ids: Sequence[str], geom: str = "geometry") -> DataFrame:
    """First vertex of every part: one representative point per connected piece."""
    e = df.where(F.col(geom).isNotNull()).select(*ids, F.posexplode(geom).alias("part", "_p"))
    first = F.try_element_at(F.try_element_at("_p", F.lit(1)), F.lit(1))
    e = e.select(*ids, "part", first["x"].alias("px"), first["y"].alias("py"))
    return e.where(F.col("px").isNotNull() & F.col("py").isNotNull())


# --------------------------------------------------------------------------- sizing


#: Cells of each coarser grid are so many times as wide.
COARSER = 4


@dataclass(frozen=True)
class Grid:
    """Cell widths of a grid join, finest first; a box is at home in the first grid whose cells are no narrower than it."""

    cells: tuple[float, ...]

    @classmethod
    def of(cls, sizes: dict[int, tuple[int, float]], factor: float = 1.0) -> Grid:
        """The grids for boxes counted by size: ``sizes`` has the number and summed width of those up to 2**key wide.

        Boxes of like size share one grid, with cells ``factor`` times their mean
        width.  Where writing the large boxes into its cells would take more rows
        than all boxes together, cells follow the median instead and large boxes
        get coarser ones.
        """
        n = sum(count for count, _ in sizes.values())
        mean = sum(width for _, width in sizes.values()) / n if n else 0.0
        if mean <= 0:
            return cls((1.0,))
        cell = factor * mean
        if sum(count * (2.0**key / cell) ** 2 for key, (count, _) in sizes.items() if 2.0**key > cell) <= 2 * n:
            return cls((cell,))
        seen, median = 0, min(sizes)
        for median in sorted(sizes):
            seen += sizes[median][0]
            if 2 * seen >= n:
                break
        cells, home = [2.0**median], {2.0**median}
        while cells[-1] < 2.0 ** max(sizes):
            cells.append(cells[-1] * COARSER)
        for key in sizes:
            home.add(next(c for c in cells if c >= 2.0**key))
        return cls(tuple(c for c in cells if c in home))


def _sizes(dfs: Sequence[DataFrame], side: Column) -> dict[int, tuple[int, float]]:
    """Number and sum of ``side`` over several tables by the next power of two; a row for each power reaches the driver."""
    parts = [d.select(side.alias("_s")) for d in dfs]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    power = F.when(F.col("_s") > 0, F.ceil(F.log2("_s"))).cast("int")
    rows = u.where(F.col("_s").isNotNull()).groupBy(power.alias("power")).agg(F.sum("_s").alias("s"), F.count("*").alias("n")).collect()
    least = min((r["power"] for r in rows if r["power"] is not None), default=0)
    found: dict[int, tuple[int, float]] = {}
    for r in rows:  # boxes without width go with the smallest
        key = least if r["power"] is None else r["power"]
        n, width = found.get(key, (0, 0.0))
        found[key] = n + r["n"], width + r["s"]
    return found


def _box_side() -> Column:
    return F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))


def _segment_side() -> Column:
    return F.greatest(F.abs(F.col("x2") - F.col("x1")), F.abs(F.col("y2") - F.col("y1")))


def box_grid(*box_dfs: DataFrame) -> Grid:
    """The grid for joining the boxes of the given tables."""
    return Grid.of(_sizes(box_dfs, _box_side()))


def segment_grid(*seg_dfs: DataFrame) -> Grid:
    """The grid for joining the edges of the given tables."""
    return Grid.of(_sizes(seg_dfs, _segment_side()), factor=2.0)


def mean_segment_size(*seg_dfs: DataFrame) -> float:
    """Mean of the larger side of edge boxes; sets the bands of point and area joins."""
    sizes = _sizes(seg_dfs, _segment_side())
    n = sum(count for count, _ in sizes.values())
    mean = sum(width for _, width in sizes.values()) / n if n else 1.0
    return mean if mean > 0 else 1.0


def reused(df: DataFrame) -> DataFrame:
    """Keeps a table that several branches of one job read, so it is computed once.

    Persisted blocks that are lost with an executor are rebuilt from lineage.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _cell(v: Column, size: float | Column) -> Column:
    return F.floor(v / (size if isinstance(size, Column) else F.lit(size))).cast("long")


def _cover(df: DataFrame, grid: Grid, home: str, xmin="xmin", ymin="ymin", xmax="xmax", ymax="ymax") -> DataFrame:
    """Lists each box under the cells it covers, in its own grid (``home``) and in all coarser ones."""
    side = F.greatest(F.col(xmax) - F.col(xmin), F.col(ymax) - F.col(ymin))
    if len(grid.cells) == 1:
        df = df.withColumns({"cell": F.lit(grid.cells[0]), home: F.lit(True)})
    else:
        widths = F.array(*map(F.lit, grid.cells))
        own = F.coalesce(*(F.when(side <= c, F.lit(c)) for c in grid.cells), F.lit(grid.cells[-1]))
        df = df.withColumn("_own", own).withColumn("cell", F.explode(F.filter(widths, lambda c: c >= own)))
        df = df.withColumn(home, F.col("cell") == F.col("_own")).drop("_own")
    for at, low, high in (("cx", xmin, xmax), ("cy", ymin, ymax)):
        df = df.withColumn(at, F.explode(F.sequence(_cell(F.col(low), F.col("cell")), _cell(F.col(high), F.col("cell")))))
    return df


# --------------------------------------------------------------------------- box join


def box_candidates(left: DataFrame, right: DataFrame, grid: Grid, on: Sequence[str] = ()) -> DataFrame:
    """Left and right boxes that share a cell of the larger one's grid, once for each such cell."""
    lc = _cover(left, grid, "_home")
    rr = right.withColumnsRenamed({c: f"r_{c}" for c in ("xmin", "ymin", "xmax", "ymax")})
    rc = _cover(rr, grid, "_r_home", "r_xmin", "r_ymin", "r_xmax", "r_ymax")
    at = ["cell", "cx", "cy"]
    if len(grid.cells) > 1:
        # A coarse cell may hold very many small boxes, which must not be compared with each other there: boxes at
        # home on the left meet all on the right, others only those at home on the right.
        at.append("_met")
        both = F.col("_r_home") & (F.col("cell") > grid.cells[0])
        lc = lc.withColumn("_met", F.when(F.col("_home"), 0).otherwise(1))
        rc = rc.withColumn("_met", F.explode(F.when(both, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    return lc.join(rc, [*on, *at]).drop("_met", "_home", "_r_home")


def box_pairs(left: DataFrame, right: DataFrame, grid: Grid, on: Sequence[str] = ()) -> DataFrame:
    """Pairs of left and right boxes that overlap or touch, each pair once.

    ``left`` and ``right`` carry their own id columns plus xmin, ymin, xmax,
    ymax; right's box columns come back prefixed ``r_``.  ``on`` lists extra
    equality keys present on both sides.  Any grid gives the same pairs.
    """
    j = box_candidates(left, right, grid, on)
    overlap = ((F.col("xmin") <= F.col("r_xmax")) & (F.col("r_xmin") <= F.col("xmax"))
               & (F.col("ymin") <= F.col("r_ymax")) & (F.col("r_ymin") <= F.col("ymax")))
    ref = ((_cell(F.greatest("xmin", "r_xmin"), F.col("cell")) == F.col("cx"))
           & (_cell(F.greatest("ymin", "r_ymin"), F.col("cell")) == F.col("cy")))
    return j.where(overlap & ref).drop("cell", "cx", "cy")


# --------------------------------------------------------------------------- point in polygon


def points_in_polygons(candidates: DataFrame, segs: DataFrame, pid: Sequence[str], fid: Sequence[str],
                       band: float) -> DataFrame:
    """For each candidate (point, polygon) pair: ``inside`` (boundary included) and ``on_boundary``.

    ``candidates`` has the point ids ``pid``, the polygon ids ``fid`` and the
    point's px, py; ``segs`` has ``fid`` and x1, y1, x2, y2.  A point strictly
    inside a hole is outside.
    """
    sb = segs.select(*fid, *SEG_COLS).withColumn(
        "band", F.explode(F.sequence(_cell(F.least("y1", "y2"), band), _cell(F.greatest("y1", "y2"), band))))
    c = candidates.select(*pid, *fid, "px", "py").withColumn("band", _cell(F.col("py"), band))
    j = c.join(sb, [*fid, "band"])
    x1, y1, x2, y2, px, py = (F.col(n) for n in ("x1", "y1", "x2", "y2", "px", "py"))
    straddles = (y1 > py) != (y2 > py)
    crosses = straddles & (px < x1 + (py - y1) * (x2 - x1) / (y2 - y1))
    on_edge = (((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)) == 0) & (px >= F.least(x1, x2)) & (
        px <= F.greatest(x1, x2)) & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
    g = j.groupBy(*pid, *fid).agg(
        (F.sum(F.when(crosses, 1).otherwise(0)) % 2 == 1).alias("_odd"), F.max(on_edge).alias("on_boundary"))
    out = c.drop("band").join(g, [*pid, *fid], "left")
    odd = F.coalesce(F.col("_odd"), F.lit(False))
    onb = F.coalesce(F.col("on_boundary"), F.lit(False))
    return out.select(*pid, *fid, "px", "py", (odd | onb).alias("inside"), onb.alias("on_boundary"),
                      (odd & ~onb).alias("strictly_inside"))


def point_candidates(points: DataFrame, polygon_boxes: DataFrame, grid: Grid, on: Sequence[str] = ()) -> DataFrame:
    """Points paired with the polygons whose box contains them, through a grid equi-join."""
    p = points.withColumn("xmin", F.col("px")).withColumn("ymin", F.col("py")).withColumn(
        "xmax", F.col("px")).withColumn("ymax", F.col("py"))
    pairs = box_pairs(p, polygon_boxes, grid, on)
    return pairs.drop("xmin", "ymin", "xmax", "ymax", "r_xmin", "r_ymin", "r_xmax", "r_ymax")


# --------------------------------------------------------------------------- segment join


def segment_pairs(a: DataFrame, b: DataFrame, grid: Grid, on: Sequence[str] = ()) -> DataFrame:
    """Pairs of edges from ``a`` and ``b`` that share at least one point, each pair once.

    Both inputs carry their own ids plus x1, y1, x2, y2; ``b``'s coordinates
    come back as bx1, by1, bx2, by2.  Adds the orientation values o1..o4 used
    by callers to tell crossings from touches and collinear overlaps.
    """
    def boxed(df: DataFrame, prefix: str = "") -> DataFrame:
        return df.withColumns({f"{axis}{side}": pick(f"{prefix}{axis}1", f"{prefix}{axis}2")
                               for axis in "xy" for side, pick in (("min", F.least), ("max", F.greatest))})

    j = box_pairs(boxed(a), boxed(b.withColumnsRenamed({c: f"b{c}" for c in SEG_COLS}), "b"), grid, on)
    x1, y1, x2, y2 = (F.col(n) for n in SEG_COLS)
    u1, v1, u2, v2 = (F.col(f"b{n}") for n in SEG_COLS)

    def orient(ax, ay, bx, by, cx, cy):
        return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)

    j = j.withColumns({"o1": orient(x1, y1, x2, y2, u1, v1), "o2": orient(x1, y1, x2, y2, u2, v2),
                       "o3": orient(u1, v1, u2, v2, x1, y1), "o4": orient(u1, v1, u2, v2, x2, y2)})
    meets = (F.signum("o1") * F.signum("o2") <= 0) & (F.signum("o3") * F.signum("o4") <= 0)
    return j.where(meets).drop("xmin", "ymin", "xmax", "ymax", "r_xmin", "r_ymin", "r_xmax", "r_ymax")


# --------------------------------------------------------------------------- polygon predicates


def rename_ids(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    for old, new in mapping.items():
        df = df.withColumnRenamed(old, new)
    return df


def intersecting_pairs(a: DataFrame, b: DataFrame, a_ids: Sequence[str], b_ids: Sequence[str],
                       on: Sequence[str] = ()) -> DataFrame:
    """Pairs of features of ``a`` and ``b`` whose polygons share at least one point, boundaries included.

    Either an edge of one meets an edge of the other, or, when no edges meet,
    one feature has a part lying inside the other; a feature lying in the
    other's hole shares no point and is not paired.  Id columns of the two
    sides must differ; ``on`` are extra keys both sides carry (pairs only form
    within equal keys).
    """
    ab = reused(boxes(a, [*on, *a_ids]))
    bb = reused(boxes(b, [*on, *b_ids]))
    pairs = box_pairs(ab, bb, box_grid(ab, bb), on).select(*on, *a_ids, *b_ids)

    sa = reused(rename_ids(segments(a, [*on, *a_ids]), {"part": "a_part", "ring": "a_ring", "seq": "a_seq"}))
    sb = reused(rename_ids(segments(b, [*on, *b_ids]), {"part": "b_part", "ring": "b_ring", "seq": "b_seq"}))
    hits = reused(segment_pairs(sa, sb, segment_grid(sa, sb), on).select(*on, *a_ids, *b_ids).distinct())
    rest = reused(pairs.join(hits, [*on, *a_ids, *b_ids], "left_anti"))

    band = 2 * mean_segment_size(sa, sb)
    pa = part_points(a, [*on, *a_ids]).join(rest, [*on, *a_ids])
    a_in_b = points_in_polygons(pa, sb.select(*on, *b_ids, *SEG_COLS), [*a_ids, "part"], [*on, *b_ids], band)
    pb = part_points(b, [*on, *b_ids]).join(rest, [*on, *b_ids])
    b_in_a = points_in_polygons(pb, sa.select(*on, *a_ids, *SEG_COLS), [*b_ids, "part"], [*on, *a_ids], band)
    contained = (a_in_b.where("inside").select(*on, *a_ids, *b_ids)
                 .unionByName(b_in_a.where("inside").select(*on, *a_ids, *b_ids)))
    return hits.unionByName(contained).distinct()


def containing_polygons(points: DataFrame, polygons: DataFrame, pid: Sequence[str], fid: Sequence[str],
                        on: Sequence[str] = ()) -> DataFrame:
    """(pid, fid) for every polygon containing a point, boundary included and holes excluded.

    ``points`` has ``pid`` (+ ``on``) and px, py; ``polygons`` has ``fid``
    (+ ``on``) and geometry.
    """
    pb = reused(boxes(polygons, [*on, *fid]))
    cands = point_candidates(points.select(*on, *pid, "px", "py"), pb, box_grid(pb), on)
    segs = reused(segments(polygons, [*on, *fid]).select(*on, *fid, *SEG_COLS))
    band = 2 * mean_segment_size(segs)
    tested = points_in_polygons(cands, segs, [*pid], [*on, *fid], band)
    return tested.where("inside").select(*on, *pid, *fid)
