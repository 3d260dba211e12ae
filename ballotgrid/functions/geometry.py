"""Per-feature geometry as Spark SQL expressions over the nested vertex arrays.

A geometry is ``array<array<array<struct<x, y>>>>``: parts, rings (ring 0 is
the shell), closed vertex lists.  Everything here is a built-in higher-order
function (``aggregate``, ``transform``), so a feature is measured inside its
own row without exploding or shuffling vertices.  Sums use coordinates
relative to the feature's first vertex to keep full precision for large
metre values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# EPSG:3081 (Texas-centric Lambert conformal conic on GRS80): semi-major axis, inverse flattening,
# standard parallels 27°25' and 34°55' N, origin 31°10' N 100° W, false easting and northing.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
LCC_PARALLEL_1 = 27 + 25 / 60
LCC_PARALLEL_2 = 34 + 55 / 60
LCC_ORIGIN_LAT = 31 + 10 / 60
LCC_ORIGIN_LON = -100.0
LCC_FALSE_EASTING = 1_000_000.0
LCC_FALSE_NORTHING = 1_000_000.0


def _lcc_constants() -> dict[str, float]:
    """Cone constants of the two-parallel ellipsoidal Lambert projection (Snyder 1987, ch. 15)."""
    f = 1 / GRS80_INV_F
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2)

    def t(phi):
        s = math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)

    p1, p2, p0 = (math.radians(v) for v in (LCC_PARALLEL_1, LCC_PARALLEL_2, LCC_ORIGIN_LAT))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = GRS80_A * big_f * t(p0) ** n
    return {"e": e, "e2": e2, "n": n, "aF": GRS80_A * big_f, "rho0": rho0, "lon0": math.radians(LCC_ORIGIN_LON)}


LCC = _lcc_constants()


def lcc_forward_sql(lon: str, lat: str) -> tuple[str, str]:
    """SQL expressions for EPSG:3081 metres (x, y) from degrees."""
    c = LCC
    phi = f"radians({lat})"
    t = (f"(tan(pi() / 4 - {phi} / 2) / power((1 - {c['e']!r} * sin({phi})) / (1 + {c['e']!r} * sin({phi})), "
         f"{c['e'] / 2!r}))")
    rho = f"({c['aF']!r} * power({t}, {c['n']!r}))"
    theta = f"({c['n']!r} * (radians({lon}) - {c['lon0']!r}))"
    x = f"({LCC_FALSE_EASTING!r} + {rho} * sin({theta}))"
    y = f"({LCC_FALSE_NORTHING!r} + {c['rho0']!r} - {rho} * cos({theta}))"
    return x, y


def lcc_inverse_sql(x: str, y: str) -> tuple[str, str]:
    """SQL expressions for degrees (lon, lat) from EPSG:3081 metres.

    Latitude uses the closed-form conformal-latitude series (Snyder eq. 3-5),
    exact to well below a millimetre, so no iteration is needed.
    """
    c = LCC
    e2 = c["e2"]
    dx = f"({x} - {LCC_FALSE_EASTING!r})"
    dy = f"({c['rho0']!r} - ({y} - {LCC_FALSE_NORTHING!r}))"
    rho = f"sqrt({dx} * {dx} + {dy} * {dy})"
    t = f"power({rho} / {c['aF']!r}, {1 / c['n']!r})"
    theta = f"atan2({dx}, {dy})"
    chi = f"(pi() / 2 - 2 * atan({t}))"
    k2 = e2 / 2 + 5 * e2**2 / 24 + e2**3 / 12 + 13 * e2**4 / 360
    k4 = 7 * e2**2 / 48 + 29 * e2**3 / 240 + 811 * e2**4 / 11520
    k6 = 7 * e2**3 / 120 + 81 * e2**4 / 1120
    k8 = 4279 * e2**4 / 161280
    phi = f"({chi} + {k2!r} * sin(2 * {chi}) + {k4!r} * sin(4 * {chi}) + {k6!r} * sin(6 * {chi}) + {k8!r} * sin(8 * {chi}))"
    lon = f"degrees({theta} / {c['n']!r} + {c['lon0']!r})"
    lat = f"degrees({phi})"
    return lon, lat


def lcc_inverse_points(points: str) -> str:
    """SQL mapping an array of EPSG:3081 (x, y) structs to (x=lon, y=lat) degrees.

    The same formulas as ``lcc_inverse_sql``, staged as chained ``transform``
    calls so each intermediate term is computed once per vertex.
    """
    c = LCC
    e2 = c["e2"]
    k2 = e2 / 2 + 5 * e2**2 / 24 + e2**3 / 12 + 13 * e2**4 / 360
    k4 = 7 * e2**2 / 48 + 29 * e2**3 / 240 + 811 * e2**4 / 11520
    k6 = 7 * e2**3 / 120 + 81 * e2**4 / 1120
    k8 = 4279 * e2**4 / 161280
    d = (f"transform({points}, v -> named_struct('dx', (v.x - {LCC_FALSE_EASTING!r}), "
         f"'dy', ({c['rho0']!r} - (v.y - {LCC_FALSE_NORTHING!r}))))")
    tc = (f"transform({d}, w -> named_struct('theta', atan2(w.dx, w.dy), 'chi', (pi() / 2 - 2 * atan("
          f"power(sqrt(w.dx * w.dx + w.dy * w.dy) / {c['aF']!r}, {1 / c['n']!r})))))")
    return (f"transform({tc}, w -> named_struct('x', degrees(w.theta / {c['n']!r} + {c['lon0']!r}), "
            f"'y', degrees((w.chi + {k2!r} * sin(2 * w.chi) + {k4!r} * sin(4 * w.chi) + {k6!r} * sin(6 * w.chi) "
            f"+ {k8!r} * sin(8 * w.chi)))))")


def map_vertices(geom: str, fx, fy) -> Column:
    """Applies a vertex function to every vertex of a nested geometry column."""
    x, y = fx("v.x", "v.y"), fy("v.x", "v.y")
    return F.expr(f"transform({geom}, p -> transform(p, r -> transform(r, v -> named_struct('x', {x}, 'y', {y}))))")


def to_lonlat(geom: str = "geometry") -> Column:
    """EPSG:3081 geometry converted to longitude and latitude."""
    return F.expr(f"transform({geom}, p -> transform(p, r -> {lcc_inverse_points('r')}))")


def to_lcc(geom: str = "geometry") -> Column:
    """Degree geometry converted to EPSG:3081 metres."""
    return map_vertices(geom, lambda x, y: lcc_forward_sql(x, y)[0], lambda x, y: lcc_forward_sql(x, y)[1])


# --------------------------------------------------------------------------- measures


def feature_measures(geom: str = "geometry") -> Column:
    """Struct of planar area, perimeter and area-weighted centroid (cx, cy) of a geometry column.

    Sums run about the geometry's first vertex for precision.  That origin and
    the fold are each bound once through a one-element ``transform``, so the
    row's vertices are walked once whichever fields a query reads.
    """
    first = f"try_element_at(try_element_at(try_element_at({geom}, 1), 1), 1)"
    origin = f"named_struct('x0', coalesce({first}.x, 0D), 'y0', coalesce({first}.y, 0D))"
    zero = "named_struct('a', 0D, 'mx', 0D, 'my', 0D, 'len', 0D)"
    # Twice the signed area, six times the first moments and the length of one ring translated by o.
    edges = ("zip_with(slice(t, 1, size(t) - 1), slice(t, 2, size(t) - 1), (a, b) -> named_struct("
             "'c', a.x * b.y - b.x * a.y, 'sx', a.x + b.x, 'sy', a.y + b.y, "
             "'l', sqrt((b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y))))")
    ring_sum = (f"aggregate({edges}, {zero}, (acc, e) -> named_struct('a', acc.a + e.c, "
                "'mx', acc.mx + e.sx * e.c, 'my', acc.my + e.sy * e.c, 'len', acc.len + e.l))")
    ring = (f"CASE WHEN size(r) < 2 THEN {zero} ELSE element_at(transform(array(transform(r, "
            f"v -> named_struct('x', v.x - o.x0, 'y', v.y - o.y0))), t -> {ring_sum}), 1) END")
    per_ring = f"transform(p, (r, j) -> named_struct('s', CASE WHEN j = 0 THEN 1D ELSE -1D END, 'f', {ring}))"
    fold = (f"aggregate(flatten(transform({geom}, p -> {per_ring})), "
            f"named_struct('area', 0D, 'mx', 0D, 'my', 0D, 'len', 0D), "
            f"(acc, q) -> named_struct('area', acc.area + q.s * abs(q.f.a) / 2, "
            f"'mx', acc.mx + q.s * signum(q.f.a) * q.f.mx / 6, 'my', acc.my + q.s * signum(q.f.a) * q.f.my / 6, "
            f"'len', acc.len + q.f.len))")
    result = (f"element_at(transform(array({fold}), s -> named_struct('area', s.area, 'perimeter', s.len, "
              "'cx', CASE WHEN s.area != 0 THEN o.x0 + s.mx / s.area END, "
              "'cy', CASE WHEN s.area != 0 THEN o.y0 + s.my / s.area END)), 1)")
    measured = f"element_at(transform(array({origin}), o -> {result}), 1)"
    none = "CAST(NULL AS DOUBLE)"
    return F.expr(
        f"CASE WHEN {geom} IS NULL THEN named_struct('area', {none}, 'perimeter', {none}, 'cx', {none}, 'cy', {none}) "
        f"WHEN size(flatten(flatten({geom}))) = 0 THEN named_struct('area', 0D, 'perimeter', 0D, 'cx', {none}, "
        f"'cy', {none}) ELSE {measured} END")


def vertex_counts(geom: str = "geometry") -> Column:
    """Struct of parts, rings, holes and vertices (closing vertices included); null for null geometry."""
    g = F.col(geom)
    rings = F.expr(f"aggregate({geom}, 0, (acc, p) -> acc + size(p))")
    holes = F.expr(f"aggregate({geom}, 0, (acc, p) -> acc + greatest(size(p) - 1, 0))")
    verts = F.expr(f"CAST(size(flatten(flatten({geom}))) AS BIGINT)")
    return F.when(g.isNotNull(), F.struct(F.size(g).alias("parts"), rings.alias("rings"), holes.alias("holes"),
                                          verts.alias("vertices")))


def bbox(geom: str = "geometry") -> Column:
    """Struct of the geometry's extremes (xmin, ymin, xmax, ymax); null when there are no vertices."""
    pts = f"flatten(flatten({geom}))"
    return F.struct(
        F.expr(f"array_min(transform({pts}, v -> v.x))").alias("xmin"),
        F.expr(f"array_min(transform({pts}, v -> v.y))").alias("ymin"),
        F.expr(f"array_max(transform({pts}, v -> v.x))").alias("xmax"),
        F.expr(f"array_max(transform({pts}, v -> v.y))").alias("ymax"),
    )


def polsby_popper(area: Column, perimeter: Column) -> Column:
    """4π·area / perimeter²: 1 for a disc, near 0 for a long thin shape."""
    return F.when(perimeter > 0, F.lit(4 * math.pi) * area / (perimeter * perimeter))
