"""Ranked search against scoring every document, on made-up texts."""

from __future__ import annotations

import random

import duckdb
import numpy as np

from ballotgrid.llm import ranked_search
from ballotgrid.sources.tables import table_path


def texts(n: int) -> list[tuple]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    return [(i, ", ".join(rng.choices(words, weights, k=rng.randint(1, 80)))) for i in range(n)]


def test_ranking_equals_scoring_all(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 60)  # several turns over the index
    docs = texts(3000)
    docs += [(5000 + i, docs[0][1]) for i in range(70)]  # more copies than ranks: ties go to the smaller ids
    docs += [(6000, None), (6001, ""), (6002, " ., "), (6003, "W1 w1-W2 Ärger"), (6004, "w3 " * 200_000)]
    items = [(i, text) for i, (_, text) in enumerate(texts(12))] + [(20, "ärger Ärger w399"), (21, "nothing"), (22, None), (23, "")]
    root = str(tmp_path)
    spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, term int").write.parquet(table_path(root, "documents"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(table_path(root, "benchmark"))
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{table_path(root, name)}/*.parquet'")
    want = con.execute(ranked_search.BENCHMARK_RANKING_SQL).fetchall()
    got = [tuple(r) for r in ranked_search.benchmark_ranking(spark, root).collect()]
    assert sorted(got) == sorted(want) and {r[0] for r in got} == {*range(12), 20}


def test_repeated_and_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (1, "red hen"), (None, "red fox"), (2, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red"), (7, "fox fox"), (None, "red")], "item_id long, text string")
    got = ranked_search.rank_documents(docs, items).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in sorted(got, key=lambda r: r.rank)] == [(7, 1, 1), (7, 2, 1), (7, 3, 1)]
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0


def test_documents_that_cannot_win_are_left_out():
    rng = np.random.default_rng(2)
    lists = []
    for share in (0.01, 0.02, 0.3, 0.6, 0.9):
        docs = np.flatnonzero(rng.random(5000) < share)
        lists.append((docs, rng.integers(1, int(100 / share), len(docs))))
    scores = np.zeros(5000, np.int64)
    for docs, values in lists:
        scores[docs] += values
    least = int(np.sort(scores)[-40])
    docs, found = ranked_search.best_documents(lists, 5000, 10, least)
    assert len(docs) < 100 and (scores[docs] == found).all()
    assert set(np.argsort(-scores, kind="stable")[:10]) <= set(docs)
