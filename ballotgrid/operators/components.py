"""Connected components of an edge list by alternating star contractions.

Every round rewires each link to the smallest neighbour of its end, first for
larger neighbours and then for smaller ones, until the links form stars around
the smallest member.  Only minima per node are aggregated, so a node that holds
a large share of the links is combined before its shuffle, and the minima are
checkpointed before they are joined back, so a skewed join can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _with_smallest(links: DataFrame) -> DataFrame:
    """(src, dst, low): every link with the smallest node among src and its neighbours."""
    low = cut_lineage(links.groupBy("src").agg(F.min("dst").alias("_low")))
    return links.join(low, "src").select("src", "dst", F.least("src", "_low").alias("low"))


def _star_round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links whose src is larger than their dst."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    large = cut_lineage(_with_smallest(both).where(F.col("dst") > F.col("src"))
                        .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())
    small = _with_smallest(large)
    ends = small.select("src", F.col("low").alias("dst")).unionByName(
        small.select(F.col("dst").alias("src"), F.col("low").alias("dst")))
    return cut_lineage(ends.where(F.col("src") != F.col("dst")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (src, dst): the smallest node it can reach.

    Runs until a round changes nothing, however long the paths are.  Links with
    a null end are ignored; a link from a node to itself makes a component of
    one.  An empty edge list gives an empty result.
    """
    edges = cut_lineage(edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()))
    links = cut_lineage(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    state, before = _state(links), None
    while state != before:
        links, before = _star_round(links), state
        state = _state(links)
    own = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return own.join(links.toDF("id", "component"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))


def _state(links: DataFrame) -> tuple:
    """Two numbers that change when the set of links does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())
