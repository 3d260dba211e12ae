"""Rank documents for long queries by the words that they share.

Documents are indexed in segments: a segment holds the posting lists of a few
thousand documents as arrays, so the texts are read once for any number of
queries.  A query is answered segment by segment.  The scores of its short lists
are first summed per document; the sums are then treated as one more list with a
known largest value, beside the long lists.  Lists that together cannot lift a
document into the best k found so far bring in no candidates: they are only
looked up for the documents that the other lists name, and a document is left as
soon as the lists to come cannot save it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import table_path
from .batches import collected

#: Documents and terms, with repeats, after which a segment is closed.
SEGMENT_DOCUMENTS, SEGMENT_TERMS = 4096, 4_000_000
#: Terms of the queries that are searched for together; more queries take more turns over the index.
BLOCK_TERMS = 200_000
#: Lists of at most this share of a segment's documents are summed before the long lists are read.
SHORT_SHARE = 1 / 16

#: A-Z in lower case, letters and digits as they are, all other ASCII as blanks; other characters are part of terms.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_SEGMENT = pa.schema([
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("terms", pa.list_(pa.string())),
    ("ends", pa.list_(pa.int32())), ("docs", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
_SEGMENT_COLUMNS = ("doc_ids array<long>, lengths array<long>, terms array<string>, ends array<int>, docs array<int>, "
                    "counts array<int>")
_HIT = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and all characters beyond ASCII."""
    return text.encode().translate(_TERM_BYTES).split()


def segment(doc_ids: list[int], found: list[list[bytes]]) -> tuple:
    """The posting lists of some documents, one after another: each term's documents in order, with its count in them."""
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    number: dict[bytes, int] = {}
    terms = np.fromiter((number.setdefault(t, len(number)) for one in found for t in one), np.int64, int(lengths.sum()))
    places, counts = np.unique(terms * len(found) + np.repeat(np.arange(len(found)), lengths), return_counts=True)
    ends = np.cumsum(np.bincount(places // len(found), minlength=len(number)))
    return doc_ids, lengths, [t.decode() for t in number], ends, places % len(found), counts


def index_segments(documents: DataFrame) -> DataFrame:
    """Segments of all documents that have an id and at least one term."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        ids, found, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if terms := terms_of(text):
                    ids.append(doc_id)
                    found.append(terms)
                    size += len(terms)
                if len(ids) == SEGMENT_DOCUMENTS or size >= SEGMENT_TERMS:
                    yield segment(ids, found)
                    ids, found, size = [], [], 0
        if ids:
            yield segment(ids, found)

    texts = documents.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    return texts.mapInArrow(lambda batches: collected(run(batches), _SEGMENT, 1), _SEGMENT_COLUMNS)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the best ``k``, in order, and their scores.

    ``lists`` has each term's documents and what it adds to their scores;
    documents under ``least`` are of no use.
    """
    short = [x for x in lists if len(x[0]) <= size * SHORT_SHARE]
    iterators = [x for x in lists if len(x[0]) > size * SHORT_SHARE]
    if short:
        docs = np.concatenate([d for d, _ in short])
        sums = np.zeros(size, np.int64)
        np.add.at(sums, docs, np.concatenate([s for _, s in short]))
        docs = np.unique(docs)
        iterators.append((docs, sums[docs]))
    # The lists with the largest values name the candidates; the rest, taken together, stay under the least score.
    iterators.sort(key=lambda x: int(x[1].max()), reverse=True)
    most = np.array([int(x[1].max()) for x in iterators])
    to_come = np.append(np.cumsum(most[::-1])[::-1], 0)
    naming = int(np.count_nonzero(to_come[:-1] >= least))
    scores = np.zeros(size, np.int64)
    named = np.zeros(size, bool)
    for docs, values in iterators[:naming]:
        scores[docs] += values
        named[docs] = True
    docs = np.flatnonzero(named)
    scores = scores[docs]
    for at in range(naming, len(iterators)):
        if len(docs) > k:
            least = max(least, int(np.partition(scores, -k)[-k]))
        keep = scores + to_come[at] >= least
        docs, scores = docs[keep], scores[keep]
        others, values = iterators[at]
        place = np.minimum(np.searchsorted(others, docs), len(others) - 1)
        scores = scores + np.where(others[place] == docs, values[place], 0)
    keep = scores >= least
    return docs[keep], scores[keep]


def search_segments(batches: Iterable[pa.RecordBatch], queries: dict[int, list[tuple[str, int]]], n_documents: int,
                    n_terms: int, k: int) -> Iterator[tuple[int, int, int]]:
    """(item, doc_id, score) of the best ``k`` documents in all the given segments for every query.

    Queries have their terms with weights.  The k-th best score so far is the
    least that a document of the next segment must reach.
    """
    weights = {term: weight for terms in queries.values() for term, weight in terms}
    best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for row in range(batch.num_rows):
            doc_ids, lengths, terms, ends, docs, counts = (c[row].values for c in batch.columns)
            doc_ids, lengths, ends, docs, counts = (x.to_numpy() for x in (doc_ids, lengths, ends, docs, counts))
            # Documents in the order of their ids' places would break ties wrongly, so ids decide at the end.
            norm = 20 * (50 + 50 * lengths * n_documents // n_terms)
            lists = {}
            for at, term in enumerate(terms.to_pylist()):
                if weight := weights.get(term):
                    span = slice(ends[at - 1] if at else 0, ends[at])
                    tf = counts[span].astype(np.int64)
                    lists[term] = docs[span], weight * (1_000_000_000 * tf // (1000 * tf + norm[docs[span]]))
            for item, wanted in queries.items():
                held = [lists[t] for t, _ in wanted if t in lists]
                if not held:
                    continue
                old_ids, old_scores = best.get(item, (np.array([], np.int64),) * 2)
                found, scores = best_documents(held, len(doc_ids), k, int(old_scores.min()) if len(old_scores) == k else 1)
                ids, scores = np.concatenate([old_ids, doc_ids[found]]), np.concatenate([old_scores, scores])
                order = np.lexsort((ids, -scores))[:k]
                best[item] = ids[order], scores[order]
    for item, (ids, scores) in best.items():
        yield from zip([item] * len(ids), ids.tolist(), scores.tolist())


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for every item, fewer if fewer share a term with it.

    A rare term weighs more than a frequent one, a repeated term adds less each
    time, and long documents need more repeats.  Equal scores rank by doc_id.

    Null and empty texts have no terms and neither count nor rank, nor do rows
    with a null id.  Rows that repeat a doc_id rank on their own; items that
    repeat an item_id are one item with the terms of all.  Other columns are not read.
    """
    spark = documents.sparkSession
    index = cut_lineage(index_segments(documents))
    totals = index.agg(F.sum(F.size("doc_ids")).alias("n"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias(
        "terms")).first()
    schema = "item_id long, doc_id long, score long"
    words = pa.schema([("item_id", pa.int64()), ("term", pa.string())])

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return collected(((item, t.decode()) for b in batches for item, text in zip(*(c.to_pylist() for c in b.columns))
                          for t in set(terms_of(text))), words)

    asked = cut_lineage(items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").mapInArrow(
        split, "item_id long, term string").distinct())
    # How many documents hold each term that is asked for: the lengths of its lists.
    held = index.select(F.explode(F.arrays_zip("terms", F.transform("ends", lambda end, i: end - F.when(i > 0, F.get(
        "ends", i - 1)).otherwise(0)).alias("n"))).alias("t")).select(F.col("t.terms").alias("term"), F.col("t.n").alias("n"))
    df = held.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("df"))
    blocks = asked.count() // BLOCK_TERMS + 1
    asked = cut_lineage(asked.join(df, "term").withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks))))
    found = None
    for block in range(blocks):
        queries: dict[int, list[tuple[str, int]]] = {}
        for item, term, n in asked.where(F.col("block") == block).select("item_id", "term", "df").collect():
            weight = math.floor(1000 * math.log((2 * totals["n"] + 2) / (2 * n + 1)))
            queries.setdefault(item, []).append((term, weight))
        shared = spark.sparkContext.broadcast(queries)

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            return collected(search_segments(batches, shared.value, totals["n"], totals["terms"], k), _HIT)

        # Stored, so that the driver holds one block of queries at a time.
        hits = cut_lineage(index.mapInArrow(search, schema))
        shared.destroy()
        found = hits if found is None else found.unionByName(hits)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item."""
    return rank_documents(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))


#: The same by scoring every document for every item.
BENCHMARK_RANKING_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
docs AS (SELECT doc_id, count(*) AS n FROM words GROUP BY ALL),
total AS (SELECT CAST(count(*) AS BIGINT) AS all_docs, CAST(sum(n) AS BIGINT) AS all_terms FROM docs),
weight AS (
  SELECT term, CAST(floor(1000 * ln((2 * any_value(all_docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM tf, total GROUP BY term),
asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                     '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
scored AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * all_docs) // all_terms)))) AS BIGINT)
    AS score
  FROM asked JOIN weight USING (term) JOIN tf USING (term) JOIN docs USING (doc_id), total GROUP BY ALL)
SELECT item_id, CAST(rank AS INTEGER) AS rank, doc_id, score
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank FROM scored WHERE score > 0)
WHERE rank <= 50
"""
