"""Exact nearest vectors by inner product, with vectors stored dimension by dimension.

Queries and candidates are dealt into blocks, and every pair of blocks is one
small task.  A task adds up scores one group of dimensions at a time.  What the
dimensions to come can still add is bounded by the product of the remaining
lengths of both vectors (Cauchy-Schwarz); candidates that cannot reach the
k-th best lower bound any more are removed before the next group is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table_path

_RESULT = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids, and the components as one contiguous row for each dimension."""
    ids = rows["vec_id"].to_numpy()
    flat = rows["units"].combine_chunks().flatten().to_numpy()
    return ids, np.ascontiguousarray(flat.reshape(len(ids), -1).T)


def _remaining(vectors: np.ndarray, width: int) -> np.ndarray:
    """Length of each vector's part from every group of dimensions on; the last row is zero."""
    squares = np.add.reduceat(np.square(vectors, dtype=np.float64), range(0, len(vectors), width), axis=0)
    after = np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros(vectors.shape[1])])
    return np.sqrt(after) * (1 + 1e-9)


def best_in_block(queries: pa.Table, candidates: pa.Table, k: int, width: int = 16) -> Iterator[tuple]:
    """(query_id, vec_id, score) of the k best candidates of one block for every query of another."""
    query_ids, q = _columns(queries)
    ids, c = _columns(candidates)
    if not len(q):  # vectors without components: all scores are zero
        q, c = np.zeros((1, len(query_ids)), np.int64), np.zeros((1, len(ids)), np.int64)
    # Whole numbers are exact in doubles as long as no sum can pass 2**53; else they are added as integers.
    largest = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * len(q)
    kind = np.float64 if largest < 2**53 else np.int64
    q_rest, c_rest = _remaining(q, width), _remaining(c, width)
    q, c = q.astype(kind), c.astype(kind)
    first = q[:width].T @ c[:width]
    for row, query_id in enumerate(query_ids):
        alive = np.flatnonzero(ids != query_id)
        scores = first[row, alive]
        for group, start in enumerate(range(width, len(q) + width, width), 1):
            if len(alive) > k:
                slack = q_rest[group, row] * c_rest[group, alive]
                floor = np.partition(scores - slack, -k)[-k]
                keep = scores + slack >= floor - abs(floor) * 1e-9
                alive, scores = alive[keep], scores[keep]
            if start < len(q):
                scores = scores + q[start:start + width, row] @ c[start:start + width, alive]
        for i in np.lexsort((ids[alive], -scores))[:k]:
            yield int(query_id), int(ids[alive[i]]), int(scores[i])


def whole_units(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down, or null if any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 8192, query_block: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest integer inner products for every query.

    Both inputs have vec_id and units, an array of whole numbers.  A query never
    finds its own vec_id; ties go to the smaller vec_id; fewer candidates than k
    give fewer rows.  Rows with a null id or null units take no part, and
    vectors are compared only with vectors of the same length.  Rows that repeat
    a vec_id are candidates once each; equal queries are one, and different queries
    with one vec_id share its ranks.  Other columns are not read.
    """
    def dealt(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = rows.select(F.col("vec_id").cast("long"), "units", F.size("units").alias("length")).where(
            F.col("vec_id").isNotNull() & F.col("units").isNotNull())
        blocks = rows.count() // size + 1
        # The units take part in the hash so that rows with one id are not all in one block.
        return rows.withColumn("own", F.pmod(F.xxhash64("vec_id", "units"), F.lit(blocks))), blocks

    queries = queries.select("vec_id", "units").distinct()
    (c, c_blocks), (q, q_blocks) = dealt(vectors, block), dealt(queries, query_block)
    c = c.withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)))).withColumnRenamed("own", "c_block")
    q = q.withColumn("c_block", F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1)))).withColumnRenamed("own", "q_block")
    keys = [F.col("length"), F.col("c_block").cast("long"), F.col("q_block").cast("long")]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = list(best_in_block(left, right, k)) if len(left) and len(right) else []
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else ([], [], []))], schema=_RESULT)

    found = q.groupBy(*keys).cogroup(c.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest of all other vectors for every fiftieth vector."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select(
        "vec_id", whole_units(F.col("embedding"), 256).alias("units"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


#: The same by comparing every pair.
NEAREST_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS u FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
p AS (
  SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.u, c.u) AS BIGINT) AS score
  FROM v q JOIN v c ON q.vec_id <> c.vec_id AND len(q.u) = len(c.u) WHERE q.vec_id % 50 = 0)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM p) WHERE rank <= 5
"""
