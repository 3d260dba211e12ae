"""Column expressions for shares, percents and numeric codes.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(n: Column, d: Column) -> Column:
    """Exact integer floor division of two long columns for a positive divisor."""
    exact = (n - F.pmod(n, d)).cast("decimal(38,0)") / d.cast("decimal(38,0)")
    return exact.cast("long")


def whole_percent(part, total) -> Column:
    """100 * part / total rounded half up to a whole number, in exact integer arithmetic; 0 when undefined.

    Rounding happens once, on the exact rational value, so 37.5 gives 38 and 29/200 gives 15.
    """
    p = _c(part).cast("long")
    t = _c(total).cast("long")
    value = floor_div(p * 200 + t, t * 2)
    return F.when(t.isNull() | p.isNull() | (t == 0), F.lit(0).cast("long")).otherwise(value)


def ratio(part, total) -> Column:
    """part / total as a double; null when either is null or the total is 0."""
    p = _c(part).cast("double")
    t = _c(total).cast("double")
    return F.when(t != 0, p / t)


def strip_zeros(col) -> Column:
    """Text without its leading zeros (``'023'`` gives ``'23'``)."""
    return F.regexp_replace(_c(col), r"^0+", "")


def district_number(col) -> Column:
    """A district text read as an integer, ignoring surrounding blanks and leading zeros; null when not digits."""
    t = F.trim(_c(col))
    return F.when(t.rlike(r"^[0-9]+$"), t.cast("int"))


def digits_or_null(col) -> Column:
    """A count cell: trimmed digits, or ``+/-`` then digits, as a long; anything else null."""
    t = F.trim(_c(col))
    digits = F.regexp_extract(t, r"^(?:\+/-)?([0-9]+)$", 1)
    return F.when(digits != "", digits.cast("decimal(38,0)").cast("long"))


def fitted_line(x: str, y: str, weight: str) -> Column:
    """Aggregate: the weighted least-squares line of ``y`` over ``x`` as a struct (intercept, slope, r2).

    All three are null with fewer than two different ``x``; ``r2`` also when all ``y`` are equal. Weights must be positive.
    """
    w = F.sum(weight).cast("double")

    def mean(value: Column) -> Column:
        return F.sum(F.col(weight) * value) / w

    mx, my = mean(F.col(x)), mean(F.col(y))
    xx = mean(F.col(x) * F.col(x)) - mx * mx
    xy = mean(F.col(x) * F.col(y)) - mx * my
    yy = mean(F.col(y) * F.col(y)) - my * my
    sloped = (F.min(x) < F.max(x)) & (xx > 0)
    slope = F.when(sloped, F.try_divide(xy, xx))
    return F.struct((my - slope * mx).alias("intercept"), slope.alias("slope"),
                    F.when(sloped & (F.min(y) < F.max(y)) & (yy > 0), F.try_divide(xy * xy, xx * yy)).alias("r2"))
