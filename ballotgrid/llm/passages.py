"""Find passages that repeat across documents, also where words were changed.

Documents share seeds: runs of five words, thinned to the least hash in every
stretch of words so that any long enough common run keeps some.  All holders of
a seed are joined to its first holder only, which connects them without writing
their pairs.  The seeds that two documents share are chained in order, with a
cost for gaps, through a Fenwick tree; the texts of each chain are then aligned
word by word.  A chain over too much different text is split at its widest gaps,
and a passage that reaches the end of the text it was given gets more of it.

Smaller documents may hold a passage in pieces only, each too short by itself.
Where chains lie side by side and no passage holds them together, the text is
searched once more for equal runs of a passage's whole length.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import table_path
from .batches import collected, per_row, row_slices, sorted_groups

#: Characters read at first on both sides of a chain, for what goes on alike beyond the outermost seeds.
MARGIN = 400
#: How many times more characters are read around passages that go on to the end of what was read before.
MORE_MARGIN = 8
#: Stretches of text, of under 100 bytes each, that are sent to all tasks instead of moving the documents.
SENT_STRETCHES = 100_000
#: Words between two equal runs that end a passage; similar text has equal runs much closer together.
MOST_GAP = 512
_SEED = pa.schema([("seed", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
_CHAIN = pa.schema([("doc_id", pa.int64()), ("other_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
                    ("other_start", pa.int32()), ("other_end", pa.int32())])


def word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of characters other than ASCII blanks, in code points."""
    code = np.frombuffer(text.encode(), np.uint8) if text.isascii() else np.frombuffer(text.encode("utf-32-le"), np.uint32)
    inside = np.zeros(len(code) + 2, bool)
    inside[1:-1] = (code != 32) & (code - code.dtype.type(9) > 4)  # below 9, unsigned numbers wrap around to large ones
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def least_places(values: np.ndarray, stretch: int) -> np.ndarray:
    """Where the least value of some stretch of neighbours first stands, ascending."""
    at, size = np.arange(len(values)), 1
    while size < min(stretch, len(values)):
        # Two stretches that touch or overlap make a longer one.
        step = min(size, stretch - size, len(values) - size)
        left, right = at[:-step], at[step:]
        at, size = np.where(values[right] < values[left], right, left), size + step
    return at[np.concatenate([[True], at[1:] != at[:-1]])]


def seeds(text: str, words: int = 5, stretch: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of the runs of words that are least in some stretch of runs.

    Every common run of ``words + stretch - 1`` words has a seed in both texts.
    Equal seeds that follow each other within a stretch, as in a word written
    many times, are numbered, so that two such texts match place by place.
    """
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, text.encode().lower().split()), np.uint64)
    n = len(hashes) - words + 1
    if n < 1:
        return np.array([], np.int64), np.array([], np.int64), np.array([], np.int64)
    runs = np.zeros(n, np.uint64)
    for i in range(words):
        runs = (runs ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    at = least_places(runs, stretch)
    found = runs[at]
    order = np.argsort(found, kind="stable")
    value = found[order]
    other = value[1:] != value[:-1]
    if not other.all():
        begins = np.flatnonzero(np.concatenate([[True], other | (np.diff(at[order]) > stretch)]))
        number = np.empty(len(at), np.uint64)
        number[order] = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
        found = found + number * np.uint64(0x9E3779B97F4A7C15)
    starts, ends = word_places(text)
    return found.view(np.int64), starts[at], ends[at + words - 1]


def chains(start: np.ndarray, end: np.ndarray, other: np.ndarray, gap_cost: float = 0.1) -> list[list[int]]:
    """Best chains of matches that ascend in both texts, each as its matches in order.

    A match adds its length; going on from one match to the next costs
    ``gap_cost`` for every character between their starts in either text.  A
    Fenwick tree over the other text's order gives the best chain to go on from.
    """
    order = np.lexsort((other, start))
    a, b, length = start[order].tolist(), other[order].tolist(), (end - start)[order].tolist()
    places = sorted(set(b))
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(places) + 1)
    score, before = [0.0] * len(a), [-1] * len(a)
    for i in range(len(a)):
        at = bisect_left(places, b[i])  # of matches further ahead only, as positions from 1 are searched up to here
        best, k = (float("-inf"), -1), at
        while k:
            best = max(best, tree[k])
            k &= k - 1
        passed = gap_cost * (a[i] + b[i])
        gained = best[0] - passed
        score[i] = length[i] + max(0.0, gained)
        before[i] = best[1] if gained > 0 else -1
        entry, k = (score[i] + passed, i), at + 1
        while k < len(tree):
            tree[k] = max(tree[k], entry)
            k += k & -k
    found, used = [], [False] * len(a)
    for last in sorted(range(len(a)), key=score.__getitem__, reverse=True):
        chain, i = [], last
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(int(order[i]))
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def common_words(a: list[bytes], b: list[bytes], most_edits: int) -> int | None:
    """Length of the longest common subsequence, or None if more insertions and deletions are needed.

    Follows the furthest place on each diagonal, so its work grows with the
    number of edits and not with the product of the lengths.
    """
    n, m, reach = len(a), len(b), {1: 0}
    for edits in range(min(most_edits, n + m) + 1):
        for diagonal in range(-edits, edits + 1, 2):
            down = diagonal == -edits or diagonal != edits and reach.get(diagonal - 1, -1) < reach.get(diagonal + 1, -1)
            x = reach.get(diagonal + 1, 0) if down else reach.get(diagonal - 1, 0) + 1
            y = x - diagonal
            while x < n and y < m and a[x] == b[y]:
                step = 64 if a[x:x + 64] == b[y:y + 64] and x + 64 <= n and y + 64 <= m else 1
                x, y = x + step, y + step
            reach[diagonal] = x
            if x >= n and y >= m:
                return (n + m - edits) // 2
    return None


def same_way_on(a: list[bytes], b: list[bytes], least: int) -> tuple[int, int, int]:
    """How far two lists go on alike from their start: words of each, and words in common.

    A changed, added or missing word is passed over if ``least`` equal words follow.
    """
    i = j = common = 0
    while True:
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i, j, common = i + 1, j + 1, common + 1
        for x, y in ((i + 1, j + 1), (i + 1, j), (i, j + 1)):
            if x + least <= len(a) and a[x:x + least] == b[y:y + least]:
                i, j = x, y
                break
        else:
            return i, j, common


def align(a: str, a_core: tuple[int, int], b: str, b_core: tuple[int, int],
          similarity: float) -> tuple[int, int, int, int, int, float, bool] | None:
    """Start and end in both texts, words and similarity of the passage around two matching stretches."""
    return next(aligned_passages(a, a_core, b, b_core, similarity, 0, split=False), None)


def equal_words_after_change(similarity: float) -> int:
    """Equal words that must follow a changed one, so that passing over it keeps the similarity."""
    return max(5, ceil(similarity / (1 - similarity))) if similarity < 1 else 1


def extended(a_words: list[bytes], b_words: list[bytes], core: tuple[int, int, int, int], common: int,
             similarity: float) -> tuple[int, int, int, int, int]:
    """First and end word in both lists, and words in common, of two matching stretches and how they go on around them."""
    i, k, j, m = core
    # Seeds that other documents held first are missing from the chain, so the passage may go on with changes beyond it.
    least = equal_words_after_change(similarity) if similarity < 1 else len(a_words) + 1
    before = same_way_on(a_words[:i][::-1], b_words[:j][::-1], least)
    after = same_way_on(a_words[k:], b_words[m:], least)
    return (i - before[0], k + after[0], j - before[1], m + after[1], common + before[2] + after[2])


def equal_runs(a_words: list[bytes], b_words: list[bytes], core: tuple[int, int, int, int], words: int = 5) -> list[tuple[int, int]]:
    """Where runs of words start that are equal in two stretches, ascending in both: as many as possible.

    A run that is repeated is matched by its number, the first with the first.
    """
    i, k, j, m = core
    runs = list(zip(*(b_words[j + n:m - words + 1 + n] for n in range(words))))
    # The first place of each run; a repeated one leads on to its next place.
    places = dict(zip(reversed(runs), range(j + len(runs) - 1, j - 1, -1)))
    following: dict[int, int] = {}
    if len(places) < len(runs):
        latest: dict[tuple, int] = {}
        for y, run in enumerate(runs, j):
            if run in latest:
                following[latest[run]] = y
            latest[run] = y
    # The longest ascending choice: for each length, the match that ends it earliest, and what each match goes on from.
    ends: list[int] = []
    last: list[int] = []
    found: list[tuple[int, int, int]] = []
    for x, run in enumerate(zip(*(a_words[i + n:k - words + 1 + n] for n in range(words))), i):
        y = places.get(run)
        if y is None:
            continue
        places[run] = following.get(y)
        if not ends or y > ends[-1]:
            found.append((x, y, last[-1] if last else -1))
            ends.append(y)
            last.append(len(found) - 1)
        else:
            at = bisect_left(ends, y)
            found.append((x, y, last[at - 1] if at else -1))
            ends[at], last[at] = y, len(found) - 1
    chosen, n = [], last[-1] if last else -1
    while n >= 0:
        x, y, n = found[n]
        chosen.append((x, y))
    return chosen[::-1]


def aligned_blocks(a_words: list[bytes], b_words: list[bytes], core: tuple[int, int, int, int],
                   words: int = 5) -> list[tuple[int, int, int, int, int, int]]:
    """Equal blocks of two stretches in order, each with the words in common before it and up to its end.

    Short stretches without an equal run are one block.

    Only the words between neighbouring blocks are aligned, so the work grows
    with the length of the texts.
    """
    i, k, j, m = core
    if k - i >= words and a_words[i:k] == b_words[j:m]:
        return [(i, k, j, m, 0, k - i)]
    found: list[tuple[int, int, int, int, int, int]] = []
    for i, j in equal_runs(a_words, b_words, core, words):
        k, m, common = i + words, j + words, 0
        if found:
            first, end, other_first, other_end, before, common = found[-1]
            if i <= end and i - j == end - other_end:
                found[-1] = first, k, other_first, m, before, common + k - end
                continue
            over = max(end - i, other_end - j, 0)
            i, j = i + over, j + over
            if i >= k:
                continue
            if max(i - end, j - other_end) <= MOST_GAP:
                common += common_words(a_words[end:i], b_words[other_end:j], i - end + j - other_end) or 0
        found.append((i, k, j, m, common, common + k - i))
    i, k, j, m = core
    if not found and max(k - i, m - j) <= MOST_GAP:  # stretches shorter than a run, or without an equal one
        found = [(i, k, j, m, 0, common_words(a_words[i:k], b_words[j:m], k - i + m - j) or 0)]
    return found


def shared_count(a: list[bytes], b: list[bytes]) -> int:
    """How many words two lists have in common in any order, repeats included."""
    return (Counter(a) & Counter(b)).total()


def ways_on(a: list[bytes], b: list[bytes], most_edits: int) -> list[tuple[int, int, int]]:
    """For each number of edits, how far two lists go on from their start up to an equal word: words of each, and in common."""
    n, m, reach, found = len(a), len(b), {1: 0}, [(0, 0, 0)]
    for edits in range(min(most_edits, n + m) + 1):
        best = (0, 0, 0)
        for diagonal in range(-edits, edits + 1, 2):
            down = diagonal == -edits or diagonal != edits and reach[diagonal - 1] < reach[diagonal + 1]
            x = first = reach[diagonal + 1] if down else reach[diagonal - 1] + 1
            y = x - diagonal
            while x < n and y < m and a[x] == b[y]:
                x, y = x + 1, y + 1
            reach[diagonal] = x
            if x > first and x + y > best[0] + best[1]:
                best = x, y, (x + y - edits) // 2
        if best[2]:
            found.append(best)
    return found


def widened(a_words: list[bytes], b_words: list[bytes], found: tuple[int, int, int, int, int], similarity: float,
            min_words: int) -> tuple[int, int, int, int, int] | None:
    """A short passage with the changed words around it, if that makes one of ``min_words`` that is similar enough."""
    i, k, j, m, common = found
    before = [x[max(0, at - min_words):at][::-1] for x, at in ((a_words, i), (b_words, j))]
    after = [x[at:at + min_words] for x, at in ((a_words, k), (b_words, m))]
    if common + shared_count(*before) + shared_count(*after) < similarity * min_words:
        return None
    edits = ceil(2 * min_words * (1 - similarity))
    best, best_score = None, float("-inf")
    ends = ways_on(*after, edits)
    for x, y, c in ways_on(*before, edits):
        for z, w, d in ends:
            n, o, both = k - i + x + z, m - j + y + w, common + c + d
            # Equal words add and edits take away, so that a passage at the least similarity has zero.
            score = 2 * both - similarity * (n + o)
            if min(n, o) >= min_words and score > max(best_score, -1e-9):
                best, best_score = (i - x, k + z, j - y, m + w, both), score
    return best


def whole_words(text: str, more: tuple[bool, bool]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Lowered words with their places, without one that may be cut where more text comes before or after."""
    (starts, ends), words = word_places(text), text.encode().lower().split()
    first = int(more[0] and text[:1].strip() != "")
    last = len(words) - int(more[1] and text[-1:].strip() != "")
    return words[first:last], starts[first:last], ends[first:last]


def may_go_on(words: int, more: bool, other_words: int, other_more: bool, least: int) -> bool:
    """Whether more text could lengthen a passage with so many words left beside it in both texts."""
    return (more and words <= least or other_more and other_words <= least) and (more or words > 0) and (
        other_more or other_words > 0)


def aligned_passages(a: str, a_core: tuple[int, int], b: str, b_core: tuple[int, int], similarity: float, min_words: int,
                     split: bool = True, a_more: tuple[bool, bool] = (False, False),
                     b_more: tuple[bool, bool] = (False, False)) -> Iterator[tuple[int, int, int, int, int, float, bool]]:
    """What ``align`` returns, for every passage of ``min_words`` in two matching stretches.

    Stretches that differ too much are split where their equal blocks are
    furthest apart, until the parts are similar enough.

    ``a_more`` and ``b_more`` tell whether the texts are cut from longer ones,
    before and after.  The last value of a row is true for a passage that may go
    on there; it can have fewer words.
    """
    a_words, a_starts, a_ends = whole_words(a, a_more)
    b_words, b_starts, b_ends = whole_words(b, b_more)

    def words(start: int, end: int, other_start: int, other_end: int) -> tuple[int, int, int, int]:
        return (int(np.searchsorted(a_starts, start)), int(np.searchsorted(a_ends, end)) + 1,
                int(np.searchsorted(b_starts, other_start)), int(np.searchsorted(b_ends, other_end)) + 1)

    matches = aligned_blocks(a_words, b_words, words(*a_core, *b_core))
    gaps = [max(y[0] - x[1], y[2] - x[3]) for x, y in zip(matches, matches[1:])]
    parts: list[tuple[int, int, int, int, int]] = []
    todo = []
    if matches:
        far = [n for n, gap in enumerate(gaps) if gap > MOST_GAP] if split else []
        todo = list(zip([0, *(n + 1 for n in far)], [*far, len(matches) - 1]))[::-1]
    while todo:
        first, last = todo.pop()
        i, k, j, m = matches[first][0], matches[last][1], matches[first][2], matches[last][3]
        if any(x[0] <= i and k <= x[1] and x[2] <= j and m <= x[3] for x in parts[-1:]):
            continue
        common = matches[last][5] - matches[first][4]
        if 2 * common >= int((k - i + m - j) * similarity):
            found = extended(a_words, b_words, (i, k, j, m), common, similarity)
            if min(found[1] - found[0], found[3] - found[2]) < min_words:
                found = widened(a_words, b_words, found, similarity, min_words) or found
            parts.append(found)
        elif split and first < last:
            at = max(range(first, last), key=gaps.__getitem__)
            todo += [(at + 1, last), (first, at)]
    least = equal_words_after_change(similarity)
    for i, k, j, m, common in parts:
        on = (may_go_on(i, a_more[0], j, b_more[0], least)
              or may_go_on(len(a_words) - k, a_more[1], len(b_words) - m, b_more[1], least))
        if on or min(k - i, m - j) >= min_words:
            yield (int(a_starts[i]), int(a_ends[k - 1]), int(b_starts[j]), int(b_ends[m - 1]), min(k - i, m - j),
                   2 * common / (k - i + m - j), on)


def repeated_passages(documents: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """(doc_id, start, end, other_id, other_start, other_end, n_words, similarity) of passages two documents share.

    Each document that holds a passage is paired with the smallest doc_id that
    holds the same seeds, so copies are not written as pairs of each other.
    Where smaller documents hold only pieces of a passage, it is searched again
    by runs of ``min_words`` equal words, so that its whole holders are paired.
    Places are in code points, end exclusive; words are compared with A-Z
    lowered.

    Rows with a null id or text take no part.  Rows that repeat a doc_id count
    as one document, whose passages may lie in any of its texts.  Repeats within
    one document are not reported; other columns are not read.  Very long texts
    are read in stretches around what they share, for as long as that goes on.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").where(
        F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    chained = _chained(_sown(texts.select("doc_id", F.lit(0).alias("low"), "text")))
    found = _passages(texts, chained, similarity, min_words)
    pieced = cut_lineage(_pieced(chained, found, min_words))
    n = pieced.count()
    if n:
        places = pieced.select("doc_id", F.greatest(F.col("start") - MARGIN, F.lit(0)).alias("low"), "end")
        parts = texts.join(F.broadcast(places) if n <= SENT_STRETCHES else places, "doc_id").select(
            "doc_id", "low", F.substring("text", F.col("low") + 1, F.col("end") + MARGIN - F.col("low")).alias("text"))
        # Whoever holds such a run first holds a whole passage, so none is missed here.
        found = found.unionByName(_passages(texts, _chained(_sown(parts, min_words, 1)), similarity, min_words))
    return _widest(found)


def _sown(texts: DataFrame, words: int = 5, stretch: int = 16) -> DataFrame:
    """(seed, doc_id, start, end) of the ``seeds`` of texts that begin at the place ``low`` of their documents."""

    def sow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            found = []
            for doc_id, low, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids, start, end = seeds(text, words, stretch)
                found.append((ids, np.full(len(ids), doc_id), start + low, end + low))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*found), _SEED)], schema=_SEED)

    return texts.mapInArrow(sow, "seed long, doc_id long, start int, end int")


def _chained(sown: DataFrame) -> DataFrame:
    """Chains of the seeds that each document shares with their first holders."""
    # Checkpointed, so that the join below has plain exchanges on both sides and a frequent seed can be split.
    first = cut_lineage(sown.groupBy("seed").agg(
        F.min(F.struct("doc_id", "start", "end")).alias("f"), F.max("doc_id").alias("last"))
        .where("f.doc_id <> last").select("seed", F.col("f.doc_id").alias("other_id"), F.col("f.start").alias("other_start"),
                                          F.col("f.end").alias("other_end")))
    shared = sown.join(first, "seed").where("doc_id <> other_id").select(
        "doc_id", "other_id", "start", "end", "other_start", "other_end")

    def chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for doc, other, start, end, other_start, other_end in sorted_groups(batches, 2):
                for found in chains(start, end, other_start):
                    a, b = found[0], found[-1]
                    yield (int(doc[0]), int(other[0]), int(start[a]), int(end[b]), int(other_start[a]), int(other_end[b]))
        return collected(rows(), _CHAIN)

    return cut_lineage(shared.repartition("doc_id", "other_id").sortWithinPartitions("doc_id", "other_id").mapInArrow(
        chain, "doc_id long, other_id long, start int, end int, other_start int, other_end int"))


def _passages(texts: DataFrame, chained: DataFrame, similarity: float, min_words: int) -> DataFrame:
    """The passages around chains, read on for as long as both texts agree."""
    found, reach = [], MARGIN
    stretches, few = chained, False
    while True:
        passages = cut_lineage(_aligned(texts, stretches, reach, few, similarity, min_words))
        found.append(passages.where(~F.col("goes_on")))
        stretches = cut_lineage(_merged(passages.where("goes_on").select(chained.columns), similarity))
        left = stretches.count()
        if not left:
            break
        reach, few = reach * MORE_MARGIN, left <= SENT_STRETCHES
    return reduce(DataFrame.unionByName, found).drop("goes_on")


def _pieced(chained: DataFrame, found: DataFrame, min_words: int, stretch: int = 16) -> DataFrame:
    """(doc_id, start, end) of neighbouring chains that no passage holds together.

    They may be pieces of one passage, each first held by another document.
    """
    rows = chained.select("doc_id", "start", "end", F.lit(0).alias("whole")).unionByName(
        found.select("doc_id", "start", "end", (F.col("end") - F.col("start")).alias("whole")))
    order = Window.partitionBy("doc_id").orderBy("start", "end", "whole")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("start") <= before + MARGIN, 0).otherwise(1)
    joined = rows.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order)).groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.max("whole").alias("whole"))
    # The outermost seeds leave out up to stretch - 1 words at each end; a word has at least a character and a blank.
    least = 2 * (min_words - 2 * (stretch - 1)) - 1
    length = F.col("end") - F.col("start")
    return joined.where((length > F.col("whole")) & (length >= least)).select("doc_id", "start", "end")


def _widest(passages: DataFrame) -> DataFrame:
    """Passages without those that lie, in both texts, within another one of the same pair; equal ones once."""
    before = Window.partitionBy("doc_id", "other_id").orderBy(
        "start", F.desc("end"), "other_start", F.desc("other_end"), "similarity").rowsBetween(Window.unboundedPreceding, -1)
    around = F.max(F.struct("end", (-F.col("other_start")).alias("before"), "other_end")).over(before)
    inside = ((F.col("end") <= F.col("around.end")) & (F.col("other_start") >= -F.col("around.before"))
              & (F.col("other_end") <= F.col("around.other_end")))
    return passages.withColumn("around", around).where(~F.coalesce(inside, F.lit(False))).drop("around")


def _merged(stretches: DataFrame, similarity: float) -> DataFrame:
    """The stretches of each pair, those in one that overlap in both texts and go on alike."""
    pair = Window.partitionBy("doc_id", "other_id").orderBy("start", "other_start", "end", "other_end")
    before = {c: F.lag(c).over(pair) for c in ("start", "end", "other_start", "other_end")}
    shift = F.abs(F.col("start") - before["start"] - F.col("other_start") + before["other_start"])
    same = ((F.col("start") <= before["end"]) & F.col("other_start").between(before["other_start"], before["other_end"])
            & (shift <= (1 - similarity) * (F.col("end") - before["start"])))
    numbered = stretches.withColumn("new", F.when(same, 0).otherwise(1)).withColumn("run", F.sum("new").over(pair))
    return numbered.groupBy("doc_id", "other_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("other_start").alias("other_start"),
        F.max("other_end").alias("other_end")).drop("run")


def _aligned(texts: DataFrame, stretches: DataFrame, reach: int, few: bool, similarity: float, min_words: int) -> DataFrame:
    """The passages in pairs of matching stretches, from their texts with ``reach`` characters on both sides."""

    def side(prefix: str, id_column: str) -> DataFrame:
        low = F.greatest(F.col(f"{prefix}start") - reach, F.lit(0))
        return stretches.select(F.xxhash64(*stretches.columns).alias("pair"), F.lit(id_column).alias("side"),
                                F.col(id_column).alias("at"), low.alias("low"), F.col(f"{prefix}start").alias("start"),
                                F.col(f"{prefix}end").alias("end"))

    places = side("", "doc_id").unionByName(side("other_", "other_id"))
    pieces = texts.withColumnRenamed("doc_id", "at").join(F.broadcast(places) if few else places, "at").withColumn(
        "more", F.char_length("text") > F.col("end") + reach).withColumn(
        "text", F.substring("text", F.col("low") + 1, F.col("end") + reach - F.col("low")))
    own, other = (pieces.where(F.col("side") == s).select(
        "pair", F.struct("at", "low", "start", "end", "text", "more").alias(s)) for s in ("doc_id", "other_id"))
    schema = pa.schema([*_CHAIN, ("n_words", pa.int32()), ("similarity", pa.float64()), ("goes_on", pa.bool_())])

    def aligned(rows: Iterator[tuple]) -> Iterator[tuple]:
        for a, b in rows:
            for found in aligned_passages(a["text"], (a["start"] - a["low"], a["end"] - a["low"]),
                                          b["text"], (b["start"] - b["low"], b["end"] - b["low"]), similarity, min_words,
                                          a_more=(a["low"] > 0, a["more"]), b_more=(b["low"] > 0, b["more"])):
                if found[5] >= similarity:
                    yield (a["at"], b["at"], a["low"] + found[0], a["low"] + found[1], b["low"] + found[2],
                           b["low"] + found[3], *found[4:])

    return own.join(other, "pair").select("doc_id", "other_id").mapInArrow(
        per_row(aligned, schema), "doc_id long, other_id long, start int, end int, other_start int, other_end int, "
                                  "n_words int, similarity double, goes_on boolean")


def passage_report(spark: SparkSession, root: str) -> DataFrame:
    """Passages of at least fifty words that documents share."""
    return repeated_passages(spark.read.parquet(table_path(root, "documents")))
