"""Area of intersection of polygon pairs, as Spark joins over edges.

A polygon is the signed sum of the strips between its edges and a base line
below it: strips of edges with the interior beneath them count once, the others
are taken off.  The area two polygons share is therefore the signed sum, over
pairs of their edges, of the area below both edges, which has a closed form.
Nothing is classified as crossing, touching or collinear, so a border that both
polygons have, with whatever vertices on either side, adds up like any other.

Edges meet through an equi-join on the feature pair and a band of x, and each
pair of edges is measured within the band only.  The sums are aggregated before
they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spatial import (
    SEG_COLS,
    _cell,
    box_grid,
    box_pairs,
    boxes,
    intersecting_pairs,
    mean_segment_size,
    oriented_segments,
    reused,
)

#: Rounding of the sums as a share of the smaller polygon's box; less than this is no area.
ROUNDING = 1e-9


def _banded(edges: DataFrame, band: float, prefix: str) -> DataFrame:
    """Edges that are not vertical, once for each band of x they cross, as x range, line and sign."""
    x1, y1, x2, y2 = (F.col(c) for c in SEG_COLS)
    e = edges.where(x1 != x2).withColumns({
        f"{prefix}lo": F.least(x1, x2), f"{prefix}hi": F.greatest(x1, x2), f"{prefix}x": x1, f"{prefix}y": y1,
        f"{prefix}slope": (y2 - y1) / (x2 - x1), f"{prefix}sign": F.when(x2 < x1, 1).otherwise(-1)}).drop(*SEG_COLS)
    return e.withColumn("band", F.explode(F.sequence(_cell(F.col(f"{prefix}lo"), band), _cell(F.col(f"{prefix}hi"), band))))


def _area_below_both(width: Column, a_left: Column, a_right: Column, b_left: Column, b_right: Column) -> Column:
    """Area below two lines over a stretch of x, from their heights at its ends."""
    left, right = a_left - b_left, a_right - b_right
    # Where the first line is the lower one, the area between them is missing from that below the second.
    between = F.when((left <= 0) & (right <= 0), left + right).when((left >= 0) & (right >= 0), 0.0).otherwise(
        -F.pow(F.least(left, right), 2) / (F.abs(left) + F.abs(right)))
    return width * (b_left + b_right + between) / 2


def overlap_areas(a: DataFrame, b: DataFrame, a_ids: Sequence[str], b_ids: Sequence[str],
                  pairs: DataFrame | None = None) -> DataFrame:
    """Planar area of A ∩ B for each candidate pair, as column ``overlap`` (0 for boundary-only contact).

    ``a`` and ``b`` hold ids and geometry in the same planar units; ``pairs``
    (ids of both sides) limits the work, defaulting to all box-overlapping pairs.
    """
    ids = [*a_ids, *b_ids]
    ab, bb = reused(boxes(a, list(a_ids))), reused(boxes(b, list(b_ids)))
    if pairs is None:
        pairs = box_pairs(ab, bb, box_grid(ab, bb)).select(*ids)
    other = bb.select(*b_ids, *(F.col(c).alias(f"r_{c}") for c in ("xmin", "ymin", "xmax", "ymax")))
    size = F.least((F.col("xmax") - F.col("xmin")) * (F.col("ymax") - F.col("ymin")),
                   (F.col("r_xmax") - F.col("r_xmin")) * (F.col("r_ymax") - F.col("r_ymin")))
    pairs = reused(pairs.select(*ids).distinct().join(ab, list(a_ids)).join(other, list(b_ids)).select(
        *ids, F.greatest("xmin", "r_xmin").alias("from_x"), F.least("xmax", "r_xmax").alias("to_x"),
        F.least("ymin", "r_ymin").alias("base"), (size * ROUNDING).alias("rounding")))

    sa = reused(oriented_segments(a, list(a_ids)).select(*a_ids, *SEG_COLS))
    sb = reused(oriented_segments(b, list(b_ids)).select(*b_ids, *SEG_COLS))
    band = 2 * mean_segment_size(sa, sb)
    # Only the edges over the x range that both boxes have take part.
    near = _banded(sa, band, "a_").join(pairs.drop("rounding"), list(a_ids)).where("a_hi > from_x and a_lo < to_x")
    met = near.join(_banded(sb, band, "b_"), [*b_ids, "band"])
    met = met.withColumn("left", F.greatest("a_lo", "b_lo", F.col("band") * band)).withColumn(
        "right", F.least("a_hi", "b_hi", (F.col("band") + 1) * band)).where("left < right")

    def height(side: str, x: str) -> Column:
        return F.col(f"{side}y") - F.col("base") + (F.col(x) - F.col(f"{side}x")) * F.col(f"{side}slope")

    below = _area_below_both(F.col("right") - F.col("left"), height("a_", "left"), height("a_", "right"),
                             height("b_", "left"), height("b_", "right"))
    sums = met.groupBy(*ids).agg(F.sum(F.col("a_sign") * F.col("b_sign") * below).alias("_area"))
    return pairs.join(sums, ids, "left").select(
        *ids, F.when(F.col("_area") > F.col("rounding"), F.col("_area")).otherwise(0.0).alias("overlap"))


def intersecting_overlaps(a: DataFrame, b: DataFrame, a_ids: Sequence[str], b_ids: Sequence[str]) -> DataFrame:
    """Pairs whose polygons share at least one point, with the area they share as ``overlap``."""
    pairs = reused(intersecting_pairs(a, b, a_ids, b_ids))
    return overlap_areas(a, b, a_ids, b_ids, pairs)
