"""Find benchmark items in documents.

Windows as long as each item slide over a document, and each window's SimHash
fingerprint is looked up among the items' fingerprints.  The lookup cuts
fingerprints into blocks: two fingerprints within the radius differ by at most
the radius divided by the number of blocks in one of them, so taking every item
that close in any block finds all within the radius.  Candidates are verified by
the exact weighted similarity of their shingles.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .batches import per_row

WORD = re.compile(r"\w+")
BLOCKS = 8
#: Items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 2000

_HIT = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
                  ("similarity", pa.float64())])


def lowered_words(text: str) -> list[str]:
    """The words of a text in lower case, without punctuation."""
    # One call lowers all words; a blank between them keeps each as it would be on its own.
    return " ".join(WORD.findall(text)).lower().split(" ")


def shingles(words: list[str], size: int) -> list[str]:
    """Runs of ``size`` words; fewer words are one run, and no words none."""
    return [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def weighted_similarity(a: Counter, b: Counter, weight: dict[str, float], default: float) -> float:
    """Weight of the shingles in common as a share of the weight of all, repeats included."""
    common = sum(n * weight.get(s, default) for s, n in (a & b).items())
    return common / sum(n * weight.get(s, default) for s, n in (a | b).items())


@dataclass
class ItemIndex:
    """Fingerprints of one pass's items by block, and what verification needs."""

    items: list[tuple[int, str]]
    #: Of the whole benchmark: how many items have each shingle that more than one has, and the number of items.
    holders: dict[str, int]
    total: int
    size: int = 5
    radius: int = 18
    threshold: float = 0.8
    weight: dict[str, float] = field(init=False)
    default: float = field(init=False)

    def __post_init__(self) -> None:
        words = [lowered_words(text) for _, text in self.items]
        self.bags = [Counter(shingles(w, self.size)) for w in words]
        self.lengths = np.array([len(w) for w in words])
        # A shingle of many items tells little; one that no item has weighs as much as one of a single item.
        self.weight = {s: float(np.log1p(self.total / n)) for s, n in self.holders.items()}
        self.default = float(np.log1p(self.total))
        lengths: dict[str, set[int]] = {}
        for bag, n in zip(self.bags, self.lengths):
            for s in bag:
                lengths.setdefault(s, set()).add(int(n))
        self.with_shingle = {s: sorted(x) for s, x in lengths.items()}
        self.short = {int(n) for n in self.lengths if n < self.size}
        self.runs = {n: {tuple(s.split(" ")) for s in self.with_shingle if s.count(" ") == n - 1} for n in {self.size, *self.short}}
        self.prints = np.array([self._prints(self._signs(list(bag.elements())), len(list(bag.elements())))[0]
                                for bag in self.bags], np.uint64)
        # near[block][value]: items whose block differs from the value in few enough bits.
        blocks = self.prints[:, None] >> np.arange(0, 64, 64 // BLOCKS, dtype=np.uint64) & np.uint64(255)
        values = np.arange(256, dtype=np.uint64)
        self.near = np.bitwise_count(values[None, :, None] ^ blocks.T[:, None, :]) <= self.radius // BLOCKS

    def _signs(self, run: list[str]) -> np.ndarray:
        """A row for each shingle: its weight where its hash has a one, minus its weight elsewhere."""
        hashes = np.fromiter((xxhash.xxh64_intdigest(s) for s in run), "<u8", len(run))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        return (bits * 2.0 - 1) * np.fromiter((self.weight.get(s, self.default) for s in run), float, len(run))[:, None]

    @staticmethod
    def _prints(signs: np.ndarray, width: int) -> np.ndarray:
        """SimHash of every run of ``width`` shingles, from running sums."""
        sums = np.vstack([np.zeros(64), np.cumsum(signs, axis=0)])
        ones = sums[width:] - sums[:-width] > 1e-9
        return np.packbits(ones, axis=1, bitorder="little").view("<u8").ravel()

    def _close(self, value: np.uint64) -> np.ndarray:
        """Which items have a fingerprint within the radius."""
        block_values = (int(value) >> 8 * b & 255 for b in range(BLOCKS))
        close = np.logical_or.reduce([self.near[b, v] for b, v in enumerate(block_values)])
        return close & (np.bitwise_count(self.prints ^ value) <= self.radius)

    def _starts(self, run: list[str], n_words: int) -> dict[int, np.ndarray]:
        """For each item length, where windows start that share a shingle with an item of that length.

        All other windows have similarity zero.
        """
        marks: dict[int, np.ndarray] = {}
        for at, shingle in enumerate(run):
            for length in self.with_shingle.get(shingle, ()):
                width = max(1, length - self.size + 1)
                if length <= n_words:
                    starts = marks.setdefault(length, np.zeros(n_words - length + 1, bool))
                    starts[max(0, at - width + 1):at + 1] = True
        return {n: np.flatnonzero(x) for n, x in marks.items()}

    def find(self, text: str) -> Iterator[tuple[int, int, int, float]]:
        """(item_id, start, end, similarity): the best place of every item that the text holds."""
        words = lowered_words(text)
        if all(known.isdisjoint(zip(*(words[i:] for i in range(n)))) for n, known in self.runs.items()):
            return
        places = [m.span() for m in WORD.finditer(text)]
        best: dict[int, tuple[float, int, int]] = {}
        for size in {self.size, *self.short}:
            # Items shorter than a shingle are one shingle of their own length.
            run = shingles(words, size)
            for length, starts in self._starts(run, len(words)).items():
                if (length in self.short) != (size != self.size) or not len(starts):
                    continue
                width = max(1, length - size + 1)
                for group in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                    first, end = int(group[0]), int(group[-1]) + width
                    prints = self._prints(self._signs(run[first:end]), width)
                    for offset, value in enumerate(prints):
                        for item in np.flatnonzero(self._close(value) & (self.lengths == length)):
                            start = first + offset
                            score = weighted_similarity(Counter(run[start:start + width]), self.bags[item],
                                                        self.weight, self.default)
                            if score >= self.threshold and score > best.get(item, (0.0,))[0]:
                                best[item] = score, places[start][0], places[start + length - 1][1]
        # A text shorter than an item may be most of it, and is one window.
        longer = self.lengths > len(words)
        if longer.any() and len(words) >= self.size:
            run = shingles(words, self.size)
            for item in np.flatnonzero(self._close(self._prints(self._signs(run), len(run))[0]) & longer):
                score = weighted_similarity(Counter(run), self.bags[item], self.weight, self.default)
                if score >= self.threshold:
                    best[item] = score, places[0][0], places[-1][1]
        for item, (score, a, b) in best.items():
            yield self.items[item][0], a, b, score


def find_items(documents: DataFrame, benchmark: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """(doc_id, item_id, start, end, similarity): one row for every benchmark item that a document holds.

    The place is the most similar window of the item's length, in code points, or
    the whole of a document shorter than the item.
    Texts are compared as words without case and punctuation.  Null texts and
    items without words hold and match nothing; items of fewer words than a
    shingle must match whole; documents with a repeated or null id are searched
    on their own, and repeated items are reported each.  Other columns are not read.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text").where(F.col("text").isNotNull())
    items = benchmark.select(F.col("item_id").cast("long"), "text").where(F.col("text").rlike(r"\w"))
    total = items.count()
    passes = total // ITEMS_PER_PASS + 1
    holders = shared_shingles(items, size)
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    found = documents.sparkSession.createDataFrame(
        [], "doc_id long, item_id long, start int, end int, similarity double")
    for part in range(passes):
        rows = [(r["item_id"], r["text"]) for r in items.where(F.col("part") == part).collect()]
        if rows:
            found = found.unionByName(_one_pass(documents, ItemIndex(rows, holders, total, size, threshold=threshold), found.schema))
    return found


def shared_shingles(items: DataFrame, size: int) -> dict[str, int]:
    """How many items have each shingle that more than one item has."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((s,) for (text,) in rows for s in set(shingles(lowered_words(text), size)))

    held = items.select("text").mapInArrow(per_row(run, pa.schema([("shingle", pa.string())])), "shingle string")
    return {r["shingle"]: r["n"] for r in held.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").collect()}


def _one_pass(documents: DataFrame, index: ItemIndex, schema) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, *hit) for doc_id, text in rows for hit in shared.value.find(text))

    return documents.mapInArrow(per_row(run, _HIT), schema)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its place."""
    return find_items(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "benchmark")))
