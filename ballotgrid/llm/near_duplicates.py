"""Group texts whose SimHash fingerprints differ in few bits.

A fingerprint is cut into segments, so two fingerprints within the distance are
within a smaller distance in one segment.  The words of a covering code are the
anchors of a segment: every value has an anchor within the code's radius.  A
fingerprint is sent to every anchor within that radius plus the segment's
distance, so it meets each neighbour at the neighbour's own nearest anchor.
Fingerprints are compared per anchor on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import cut_lineage
from ..sources.tables import table_path
from .batches import per_row, sorted_groups

_LINK = pa.schema([("src", pa.int64()), ("dst", pa.int64())])


def simhash(text: bytes, words: int = 4) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text, as a signed number.

    Words are split at ASCII blanks and A-Z is lower-cased.  A text of fewer
    words is one shingle; a text without words has fingerprint zero.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(tokens) - words + 1)
    slices = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in slices), "<u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 15):
        part = hashes[i:i + (1 << 15)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every whole text; a null text counts as an empty one."""
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, simhash(text, words)) for doc_id, text in rows)

    return texts.mapInArrow(per_row(run, schema), "doc_id long, fingerprint long")


def covering_masks(length: int, distance: int) -> tuple[list[int], list[list[int]]]:
    """Parity checks of a covering code for ``length`` bits, and the ways from a value to its anchors.

    The code is the longest Hamming code that fits, with the other bits free;
    its covering radius is 1.  A value with syndrome s reaches all anchors
    within 1 + ``distance`` bits by XOR with the masks in ``ways[s]``, the
    nearest anchor first.
    """
    checks = (length + 1).bit_length() - 1
    label = [i + 1 if i < 2**checks - 1 else 0 for i in range(length)]
    parity = [sum(1 << i for i, x in enumerate(label) if x >> k & 1) for k in range(checks)]
    ways: list[list[int]] = [[] for _ in range(2**checks)]
    for weight in range(distance + 2):
        for bits in combinations(range(length), weight):
            syndrome = 0
            for i in bits:
                syndrome ^= label[i]
            ways[syndrome].append(sum(1 << i for i in bits))
    return parity, ways


def at_anchors(prints: DataFrame, distance: int, segments: int) -> DataFrame:
    """Every row once for each of its anchors: (anchor, at_home, fingerprint, node)."""
    bounds = [64 * i // segments for i in range(segments + 1)]
    visits = []
    for number, (low, high) in enumerate(zip(bounds, bounds[1:])):
        parity, ways = covering_masks(high - low, distance // segments)
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << high - low) - 1))
        syndrome = sum((F.bit_count(value.bitwiseAND(F.lit(check))) % 2 * (1 << k) for k, check in enumerate(parity)),
                       F.lit(0))
        table = F.array(*(F.array(*(F.lit(m).cast("long") for m in way)) for way in ways))
        visits.append(F.transform(F.get(table, syndrome), lambda mask, i: F.struct(
            (value.bitwiseXOR(mask) * segments + number).alias("anchor"), (i == 0).cast("byte").alias("at_home"))))
    return prints.select("fingerprint", "node", F.inline(F.concat(*visits))).select(
        "anchor", "at_home", "fingerprint", "node")


def _group_links(prints: np.ndarray, nodes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, int]]:
    """The groups that short links form, each as its other members and its smallest node.

    Members are searched only among those not reached yet, so a dense group is
    used up after a few comparisons and never written as all its pairs.
    """
    order = np.argsort(nodes, kind="stable")
    prints, nodes = prints[order], nodes[order]
    left = np.arange(len(nodes))
    while len(left):
        root, left = left[0], left[1:]
        todo, members = [root], []
        while todo and len(left):
            near = np.bitwise_count(prints[left] ^ prints[todo.pop()]) <= distance
            if near.any():
                members.append(reached := left[near])
                todo += reached.tolist()
                left = left[~near]
        if members:
            yield nodes[np.concatenate(members)], nodes[root]


def near_links(prints: DataFrame, distance: int = 4, segments: int = 3) -> DataFrame:
    """(src, dst) links that join all rows of ``prints`` (fingerprint, node) within ``distance`` bits.

    Fingerprints should be distinct.  The links are enough to connect every
    group, not all pairs within it.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, at_home, fingerprint, node in sorted_groups(batches, 1):
            fingerprint = fingerprint.view(np.uint64)  # bits of signed numbers would be counted without their sign
            home = fingerprint[at_home == 1]
            if not len(home) or len(node) < 2:
                continue
            # Most anchors hold strangers only; then each value is near itself and nothing else.
            if len(home) * len(node) <= 1 << 20 and np.count_nonzero(
                    np.bitwise_count(home[:, None] ^ fingerprint) <= distance) == len(home):
                continue
            for members, root in _group_links(fingerprint, node, distance):
                yield pa.RecordBatch.from_arrays([pa.array(members), pa.array(np.full(len(members), root))], schema=_LINK)

    spread = at_anchors(prints, distance, segments).repartition("anchor").sortWithinPartitions("anchor")
    return spread.mapInArrow(compare, "src long, dst long")


def near_duplicate_groups(documents: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): each document's group of near-duplicates by its smallest doc_id.

    Texts without words have fingerprint zero and are grouped like others.  A
    repeated doc_id is one document with all its fingerprints; a row with a null
    id gets the group of the documents that have its fingerprint, or null.
    Equal fingerprints are compared once, whatever number of documents has them.
    """
    prints = cut_lineage(fingerprints(documents, words))
    distinct = cut_lineage(prints.where(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(
        F.min("doc_id").alias("node")))
    same_id = (prints.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
               .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low <> high")
               .select("doc_id"))
    repeated = prints.join(same_id, "doc_id").join(distinct, "fingerprint").select(
        F.col("doc_id").alias("src"), F.col("node").alias("dst"))
    groups = connected_components(near_links(distinct, distance).unionByName(repeated))
    component = cut_lineage(distinct.join(groups.withColumnRenamed("id", "node"), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(component, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def hex_digits(value: Column) -> Column:
    """A 64-bit number as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(root, "documents")))
    return groups.withColumn("fingerprint", hex_digits(F.col("fingerprint")))
