"""Targets, flow and choice of documents on made-up sources."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from ballotgrid.llm import mixing
from ballotgrid.sources.tables import table_path


def test_targets_stop_at_twice_the_source():
    # 1.5 * 1090 words by weights 5, 2, 1, 5: a, c and the source without a name are full, b takes the rest.
    assert mixing.targets({"a": 10, "b": 1000, "c": 50, None: 30}) == {"a": 20, "b": 1455, "c": 100, None: 60}
    assert mixing.targets({"a": 100, "b": 100}) == {"a": 200, "b": 100}
    assert mixing.targets({"a": 0, "b": 0}) == {"a": 0, "b": 0} and mixing.targets({}) == {}


def brute_cost(capacity: dict, quota: dict, passes: int) -> tuple[int, int]:
    """(most words, least cost) over all whole-number flows of a small case."""
    arcs = [(s, x) for s in capacity for x in s if x in quota]
    best = (0, 0)
    for amounts in product(*(range(min(capacity[s] * passes, quota[x]) + 1) for s, x in arcs)):
        given, got = Counter(), Counter()
        for (s, x), n in zip(arcs, amounts):
            given[s] += n
            got[x] += n
        if all(given[s] <= capacity[s] * passes for s in given) and all(got[x] <= quota[x] for x in got):
            cost = sum(min(n, capacity[s]) + 2 * max(0, n - capacity[s]) for s, n in given.items())
            best = max(best, (sum(amounts), -cost))
    return best[0], -best[1]


@pytest.mark.parametrize("seed", range(12))
def test_flow_is_the_largest_and_cheapest(seed):
    rng = random.Random(seed)
    capacity = {s: rng.randint(1, 3) for s in [("a",), ("a", "b"), ("b", "c"), ("c",)][:rng.randint(2, 4)]}
    quota = {x: rng.randint(0, 4) for x in "abc"}
    flow = mixing.cheapest_flow(capacity, quota, 2)
    given = Counter()
    for (s, _), n in flow.items():
        given[s] += n
    cost = sum(min(n, capacity[s]) + 2 * max(0, n - capacity[s]) for s, n in given.items())
    assert (sum(flow.values()), cost) == brute_cost(capacity, quota, 2)


def test_mix_meets_quotas_of_overlapping_sources(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([["a"], ["b", "a"], ["a", "b", "b"], ["b"], [None]]), rng.randint(1, 40), i) for i in range(9000)]
    # Odd rows: no id, no words, no source, a source without a quota, and one row many times.
    rows += [(None, ["a"], 5, 0), (9001, ["a"], 0, 0), (9002, ["a"], None, 0), (9003, None, 9, 0), (9004, [], 9, 0), (9005, ["z"], 9, 0)]
    rows += [(9006, ["a"], 7, 0)] * 12_000
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long, bucket int")
    words = defaultdict(int)
    for _, s, n, _ in rows:
        words[tuple(sorted(set(s or []), key=str))] += n or 0
    quota = {"a": words["a",] + words["a", "b"] // 2, "b": words["b",] + words["a", "b"], None: words[None,] // 3}
    got = mixing.mix(docs, quota).collect()
    again = mixing.mix(docs.repartition(5), quota).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, again))
    taken = defaultdict(int)
    for r in got:
        taken[tuple(r.sources)] += r.taken
        assert r.taken in (0, r["size"], 2 * r["size"])
    assert abs(taken[None,] - quota[None]) < 5 and taken["z",] == taken[()] == 0
    assert abs(taken["a",] + taken["b",] + taken["a", "b"] - quota["a"] - quota["b"]) < 5
    assert mixing.mix(docs.limit(0), quota).count() == 0


def test_documents_of_a_table(spark, tmp_path):
    rows = [(i, "word " * (i % 50), f"s{i % 4}" if i % 4 else None) for i in range(2000)] + [(2000, None, "s1"), (2001, "\x1cone word", "s1")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(table_path(str(tmp_path), "documents"))
    got = {r.doc_id: r for r in mixing.document_mix(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) and got[7]["size"] == 7 and got[2000]["size"] == 0 and got[2001]["size"] == 1
    for name in ("s1", "s2", "s3", None):
        mine = [got[i] for i, _, s in rows if s == name]
        assert {r.source_size for r in mine} == {sum(r["size"] for r in mine)}
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 2
