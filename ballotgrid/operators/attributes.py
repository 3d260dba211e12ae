"""Attach columns of a table to the features of a layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_attributes(layer: DataFrame, table: DataFrame, key: str, order_by: list[str], how: str = "left") -> DataFrame:
    """The layer with the other columns of ``table``, taken from the row whose ``key`` equals the feature's.

    Of several such rows the first by ``order_by`` counts, nulls first, and by
    the remaining columns where these tie, so a feature is never repeated.  The
    choice is a partial aggregate, so a frequent key is reduced before it moves.
    Features without a row get nulls, or are dropped with ``how="inner"``; a null
    key matches nothing.
    """
    columns = order_by + [c for c in table.columns if c not in (key, *order_by)]
    first = table.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*columns)).alias("first"))
    return layer.join(first.select(key, *[F.col("first")[c].alias(c) for c in columns]), key, how)
