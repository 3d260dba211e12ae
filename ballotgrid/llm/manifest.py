"""A manifest of hashes that proves which documents a dataset holds.

Every document is a leaf of a hash tree, one tree for each language, and the
trees' roots are the leaves of one more tree.  Trees are stored as blocks: a
block is an aligned subtree of a few levels, and its nodes lie in van Emde Boas
order, in which a subtree is split at half its height into a top and bottoms
that are laid out likewise.  The place of any node follows from its depth and
index, so building a block and finding the siblings of a node need no pointers.
The roots of blocks are the leaves of the next tier of blocks, up to the tree's
root.  No task sees more than one block.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.numbering import numbered
from ..session import cut_lineage
from ..sources.tables import table_path
from .line_dedup import ascii_lower

#: Nodes that are hashed together, and leaves of one block.
RUN, BLOCK = 8, 8**3

_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
_PATH = "path array<struct<before:string,after:string>>, roots array<string>"


def slots(levels: int) -> int:
    """Nodes of a full subtree with so many levels."""
    return (RUN**levels - 1) // (RUN - 1)


def layout(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places, in van Emde Boas order, of the nodes with these indexes at a depth of a subtree."""
    if levels == 1:
        return np.zeros_like(index)
    lower = levels // 2
    upper = levels - lower
    if depth < upper:
        return layout(upper, depth, index)
    width = RUN ** (depth - upper)
    return slots(upper) + index // width * slots(lower) + layout(lower, depth - upper, index % width)


def height_of(total: int) -> int:
    """Levels of runs in a block of a tier with ``total`` nodes in its tree."""
    height = 0
    while RUN**height < min(total, BLOCK):
        height += 1
    return height


def block_nodes(leaves: np.ndarray, height: int) -> np.ndarray:
    """All nodes over the leaves, as hexadecimal text in layout order; nodes that do not exist are empty."""
    nodes = np.zeros(slots(height + 1), "S64")
    count = len(leaves)
    nodes[layout(height + 1, height, np.arange(count))] = leaves
    for depth in range(height, 0, -1):
        count = -(-count // RUN)
        runs = nodes[layout(height + 1, depth, np.arange(count * RUN))].reshape(count, RUN)
        nodes[layout(height + 1, depth - 1, np.arange(count))] = [sha256(b"".join(run)).hexdigest() for run in runs.tolist()]
    return nodes


def steps_up(nodes: np.ndarray, height: int, places: np.ndarray) -> list[list[tuple[bytes, bytes]]]:
    """For every leaf, what stands before and after it, and after that each node above it, in its run."""
    steps = []
    for depth in range(height, 0, -1):
        at = places % RUN
        runs = nodes[layout(height + 1, depth, (places - at)[:, None] + np.arange(RUN))].tolist()
        steps.append([(b"".join(run[:i]), b"".join(run[i + 1:])) for run, i in zip(runs, at.tolist())])
        places = places // RUN
    return list(map(list, zip(*steps))) if steps else [[]]


def build_blocks(leaves: DataFrame) -> list[DataFrame]:
    """Tiers of blocks over ``leaves`` (tree, place, total, digest), lowest first.

    Each tier has tree, place, total (nodes below this tier in the tree), nodes
    and digest, the block's root.  Where the total fits one block, that is the
    root of the tree.
    """
    def pack(rows: pa.Table) -> pa.Table:
        place, total = rows["place"].to_numpy(), rows["total"][0].as_py()
        digests = np.empty(len(place), "S64")
        digests[place % BLOCK] = rows["digest"].to_pylist()
        nodes = block_nodes(digests, height_of(total))
        return pa.table({"tree": rows["tree"][:1], "place": [int(place[0]) // BLOCK], "total": [total],
                         "nodes": [nodes.tobytes()], "digest": [nodes[0].decode()]})

    tiers: list[DataFrame] = []
    while not leaves.isEmpty():
        tiers.append(cut_lineage(leaves.select("tree", "place", "total", "digest").groupBy(
            "tree", F.expr(f"place div {BLOCK}")).applyInArrow(
            pack, "tree string, place long, total long, nodes binary, digest string")))
        leaves = tiers[-1].where(F.col("total") > BLOCK).withColumn("total", F.ceil(F.col("total") / BLOCK))
    return tiers


def tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """(tree, digest): the root of every tree, from whichever tier holds its last block."""
    roots = [tier.where(F.col("total") <= BLOCK).select("tree", "digest") for tier in tiers]
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return found


def with_paths(leaves: DataFrame, tiers: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """``leaves`` (tree, place and others) with the siblings on their way up and the roots that they pass.

    ``above`` (tree, path, roots) carries the way on from the trees' own roots.
    """
    def climb(rows: pa.Table, block: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table([pa.array([], f.type) for f in rows.schema] + [pa.array([], pa.list_(_STEP)), pa.array(
                [], pa.list_(pa.string()))], names=[*rows.column_names, "path", "roots"])
        nodes = np.frombuffer(block["nodes"][0].as_py(), "S64")
        height = height_of(block["total"][0].as_py())
        rest = [(s["before"], s["after"]) for s in block["path"][0].as_py()]
        steps = [step for own in steps_up(nodes, height, rows["place"].to_numpy() % BLOCK) for step in own + rest]
        each = height + len(rest)
        flat = pa.StructArray.from_arrays([pa.array(side, pa.string()) for side in zip(*steps)] if steps else [
            pa.array([], pa.string())] * 2, fields=list(_STEP))
        path = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * each, pa.int32()), flat)
        roots = pa.array([block["roots"][0].as_py()] * len(rows), pa.list_(pa.string()))
        return rows.append_column("path", path).append_column("roots", roots)

    def last_blocks(tier: DataFrame) -> DataFrame:
        last = tier.where(F.col("total") <= BLOCK)
        if above is None:
            return last.withColumn("path", F.array().cast("array<struct<before:string,after:string>>")).withColumn(
                "roots", F.array("digest"))
        return last.join(above.select("tree", "path", F.col("roots").alias("more")), "tree").withColumn(
            "roots", F.concat(F.array("digest"), "more")).drop("more")

    blocks = last_blocks(tiers[-1])
    for lower in [*reversed(tiers[:-1]), None]:
        rows = leaves if lower is None else lower.where(F.col("total") > BLOCK)
        schema = T.StructType([*rows.schema.fields, *T.StructType.fromDDL(_PATH).fields])
        found = rows.groupBy("tree", F.expr(f"place div {BLOCK}")).cogroup(
            blocks.groupBy("tree", "place")).applyInArrow(climb, schema)
        blocks = found if lower is None else found.select(*lower.columns, "path", "roots").unionByName(last_blocks(lower))
    return blocks


def hashed(values: list[Column]) -> Column:
    """SHA-256 of the values: ``-`` for a null, else the length in bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def manifest_proofs(leaves: DataFrame) -> DataFrame:
    """``leaves`` (lang, doc_id, leaf and others) with subroot, root and path, the siblings on the way to the root.

    ``leaf`` is the document's hash as hexadecimal text.  Leaves of one language stand in the order of doc_id, a null id first; rows
    that repeat an id stand in the order of their hashes, so reruns agree.  A
    null language is one of its own and comes first.  A lone leaf is its tree's
    root.  No rows give no rows.
    """
    # A mark before the name keeps an empty name apart from none, and the order as it is.
    marked = leaves.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id",
                           F.col("leaf").alias("digest"), F.struct("*").alias("row"))
    placed = cut_lineage(numbered(marked, ["tree"], ["doc_id", "digest"]))
    tiers = build_blocks(placed)
    if not tiers:
        return leaves.select("*", F.lit("").alias("subroot"), F.lit("").alias("root"), F.array(F.struct(
            F.lit("").alias("before"), F.lit("").alias("after"))).alias("path"))
    tops = numbered(tree_roots(tiers).withColumn("name", F.col("tree")).withColumn("tree", F.lit("")), ["tree"], ["name"])
    tops = cut_lineage(tops)
    above = with_paths(tops, build_blocks(tops)).select(F.col("name").alias("tree"), "path", "roots")
    return with_paths(placed, tiers, cut_lineage(above)).select(
        "row.*", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "path")


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether a copy with lower-cased texts still agrees with the root.

    The copy changes the documents whose id has a checksum that 3 divides; the others are checked as they are.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", "lang", hashed([F.col(c) for c in [*fields, "text"]]).alias("leaf"), F.when(
        changed, hashed([*(F.col(c) for c in fields), ascii_lower(F.col("text"))])).alias("changed"))
    proofs = manifest_proofs(leaves)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return proofs.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("path"))).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
