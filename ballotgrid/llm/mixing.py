"""Mix documents of several sources so that each source gives its share of words.

A document may belong to several sources.  Documents are counted by the set of
sources that they belong to, and a flow leads the words of every such set to the
sources' quotas.  Reading a set once more costs more each time, so words are
repeated only where new ones are missing.  Which documents of a set are read
once more follows from a seeded hash.
"""

from __future__ import annotations

from collections import defaultdict, deque

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import table_path

#: Parts of the seeded order that are taken or left as a whole, and documents weighed one by one at the end.
BUCKETS, WEIGHED = 4096, 256
#: Sets of sources that the flow is worked out for; a mix names its sources, so there are few.
MOST_SETS = 100_000

SourceSet = tuple[str | None, ...]


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
            most: float = 2.0) -> dict[str | None, float]:
    """Words that each source should give: ``share`` of all words by weight, but at most ``most`` times its own.

    The sources take the weights in turn, by name, no name last.  What a source
    cannot give goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    found: dict[str | None, float] = {}
    left = share * sum(sizes.values())
    while len(found) < len(names):
        open_weight = sum(w for s, w in weight.items() if s not in found)
        full = {s: most * sizes[s] for s in names if s not in found and left * weight[s] / open_weight > most * sizes[s]}
        if not full:
            return found | {s: left * w / open_weight for s, w in weight.items() if s not in found}
        found |= full
        left -= sum(full.values())
    return found


def cheapest_flow(capacity: dict[SourceSet, int], quota: dict[str | None, int], passes: int) -> dict[tuple[SourceSet, str | None], int]:
    """Words that each set of sources gives to each of its sources, as close to the quotas as possible.

    A set gives its capacity once in every pass, and a word of a later pass
    costs more.  Only passes have a cost, so the cheapest path is always one
    that starts in the earliest pass with words left, and passes are opened one
    after another.  A path may lead words given before to another source.
    """
    flow: dict[tuple[SourceSet, str | None], int] = defaultdict(int)
    givers: dict[str | None, set[SourceSet]] = defaultdict(set)
    left = dict(quota)

    def path_from(start: SourceSet) -> list[tuple[SourceSet, str | None]] | None:
        """Steps (set, source) to a source with room; between two steps the second set takes back from the first's source."""
        came: dict[str | None, tuple[SourceSet, str | None]] = {}
        seen, todo = {start}, deque([(start, None)])
        while todo:
            giver, through = todo.popleft()
            for source in giver:
                if source in came or source not in left:
                    continue
                came[source] = giver, through
                if left[source] > 0:
                    steps, at = [], source
                    while True:
                        giver, through = came[at]
                        steps.append((giver, at))
                        if giver == start:
                            return steps[::-1]
                        at = through
                for other in givers[source] - seen:
                    seen.add(other)
                    todo.append((other, source))
        return None

    for _ in range(passes):
        for start, words in capacity.items():
            while words > 0 and (steps := path_from(start)):
                taken_back = [(after[0], step[1]) for step, after in zip(steps, steps[1:])]
                amount = min(words, left[steps[-1][1]], *(flow[x] for x in taken_back))
                for x in steps:
                    flow[x] += amount
                    givers[x[1]].add(x[0])
                for x in taken_back:
                    flow[x] -= amount
                    if not flow[x]:
                        givers[x[1]].discard(x[0])
                words -= amount
                left[steps[-1][1]] -= amount
    return {x: amount for x, amount in flow.items() if amount}


def fill_up(sizes: list[int], copies: list[int], room: int) -> list[int]:
    """How many copies of each document to take, in order, so that their words come close to ``room``."""
    taken = []
    for size, n in zip(sizes, copies):
        taken.append(min(n, room // size) if size else 0)
        room -= taken[-1] * size
    over = min(((size, i) for i, (size, n) in enumerate(zip(sizes, copies)) if size and taken[i] < n), default=None)
    if over and over[0] < 2 * room:
        taken[over[1]] += 1
    return taken


def words_of_sets(documents: DataFrame) -> dict[SourceSet, int]:
    """The words of every set of sources; more than ``MOST_SETS`` sets are an error."""
    found = documents.groupBy("sources").agg(F.sum("size").alias("words")).limit(MOST_SETS + 1).collect()
    if len(found) > MOST_SETS:
        raise ValueError(f"documents belong to more than {MOST_SETS} different sets of sources")
    return {tuple(r["sources"]): r["words"] for r in found}


def mix(documents: DataFrame, quota: dict[str | None, int], passes: int = 2, seed: int = 42) -> DataFrame:
    """``documents`` (doc_id, sources, size) with ``taken``: the words that the mix takes of each, repeats counted.

    ``sources`` is an array of names; its order and repeats do not matter.  A
    document is taken whole, at most ``passes`` times, and the documents of one
    set of sources are taken equally often or once more.  Documents without
    words, without sources or of sources without a quota are not taken.  Every
    row counts, whatever its id; the same rows always give the same mix.
    """
    rows = cut_lineage(documents.select("doc_id", F.coalesce(F.array_sort(F.array_distinct("sources")), F.array().cast(
        "array<string>")).alias("sources"), F.coalesce("size", F.lit(0)).cast("long").alias("size")))
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "sources", "size"))
    rows = rows.withColumn("bucket", F.pmod("order", F.lit(BUCKETS)).cast("int"))
    sums = cut_lineage(rows.groupBy("sources", "bucket").agg(F.sum("size").alias("words"), F.count("*").alias("n")))
    capacity = words_of_sets(sums.withColumnRenamed("words", "size"))
    given: dict[SourceSet, int] = defaultdict(int)
    for (names, _), words in cheapest_flow(capacity, quota, passes).items():
        given[names] += words
    plan = rows.sparkSession.createDataFrame(
        [(list(names), *(divmod(given[names], words) if words else (0, 0))) for names, words in capacity.items()],
        "sources array<string>, whole long, rest long")

    # The order's parts are taken once more until the next would be too much; from there on documents are weighed.
    order = Window.partitionBy("sources").orderBy("bucket")
    upto = sums.join(plan, "sources").withColumn("upto", F.sum("words").over(order)).withColumn(
        "n_before", F.sum(F.when(F.col("upto") > F.col("rest"), F.col("n")).otherwise(0)).over(order) - F.col("n"))
    fits = F.col("upto") <= F.col("rest")
    cuts = upto.groupBy("sources").agg(
        F.first("whole").alias("whole"), F.coalesce(F.max(F.when(fits, F.col("bucket"))), F.lit(-1)).alias("last_whole"),
        F.max(F.when(~fits & (F.col("rest") > 0) & (F.col("n_before") < WEIGHED), F.col("bucket"))).alias("last_weighed"),
        (F.first("rest") - F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0))).alias("room"))
    # At most MOST_SETS rows.
    rows = rows.join(F.broadcast(cut_lineage(cuts)), "sources")
    weighed = (F.col("bucket") > F.col("last_whole")) & (F.col("bucket") <= F.coalesce("last_weighed", F.lit(-1)))
    more = (F.col("bucket") <= F.col("last_whole")) & (F.col("size") > 0)
    settled = rows.where(~weighed).select("doc_id", "sources", "size", (
        F.col("size") * (F.col("whole") + more.cast("long"))).alias("taken"))

    def weigh(table: pa.Table) -> pa.Table:
        table = table.sort_by([("bucket", "ascending"), ("order", "ascending"), ("doc_id", "ascending"), ("size", "ascending")])
        extra = fill_up(table["size"].to_pylist(), table["copies"].to_pylist(), table["room"][0].as_py())
        return table.select(["doc_id", "sources", "size", "whole", "copies"]).append_column("extra", pa.array(extra, pa.int64()))

    # Equal rows are weighed together and written out again in steps, so that no array holds them all.
    last = rows.where(weighed).groupBy("doc_id", "sources", "size", "whole", "room", "bucket", "order").agg(
        F.count("*").alias("copies"))
    last = last.groupBy("sources").applyInArrow(
        weigh, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, sources array<string>, size long, whole long, "
               "copies long, extra long")
    step = 10_000
    last = last.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(step).cast("long"))))
    last = last.withColumn("at", F.explode(F.sequence("first", F.least(F.col("first") + step, "copies") - 1)))
    return settled.unionByName(last.select("doc_id", "sources", "size", (
        F.col("size") * (F.col("whole") + (F.col("at") < F.col("extra")).cast("long"))).alias("taken")))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of every document in a mix one and a half times as large as the documents, weighted by source."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    docs = cut_lineage(spark.read.parquet(table_path(root, "documents")).select(
        F.col("doc_id").cast("long"), F.array("source").alias("sources"), F.coalesce(words, F.lit(0)).cast("long").alias("size")))
    sizes = {source: words for (source,), words in words_of_sets(docs).items()}
    target = targets(sizes)
    known = spark.createDataFrame([([s], sizes[s], target[s]) for s in sizes], "sources array<string>, source_size long, target double")
    mixed = mix(docs, {s: round(t) for s, t in target.items()})
    return mixed.join(F.broadcast(known), "sources").select("doc_id", "size", "source_size", "target", "taken")
