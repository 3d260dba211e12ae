"""Vector search, sharding and revisits on small made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np

from ballotgrid.llm import revisits, shards, vector_search
from pyspark.sql import functions as F


def test_nearest_equals_comparing_all(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, (rng.normal(size=20) * (3 if i % 7 else 0)).tolist()) for i in range(300)]
    odd = [(1000, None), (1001, [None] * 20), (1002, [float("nan")] * 20), (1003, [1.0, 2.0]), (None, vectors[1][1])]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").select(
        "vec_id", vector_search.whole_units(F.col("embedding"), 256).alias("units"))
    got = vector_search.nearest(rows, rows.where("vec_id % 50 = 0"), k=5, block=64, query_block=2).collect()
    units = np.floor(np.array([v for _, v in vectors]) * 256).astype(int)
    wanted = set()
    for q in range(0, 300, 50):
        best = sorted((-int(units[q] @ units[i]), i) for i in range(300) if i != q)[:5]
        wanted |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == wanted
    assert vector_search.nearest(rows.limit(0), rows.limit(0)).count() == 0
    one = rows.where("vec_id = 50")
    assert {tuple(r) for r in vector_search.nearest(rows, one.unionByName(one)).collect()} == {x for x in wanted if x[0] == 50}


def test_shards_are_even_gapless_and_stable(spark, tmp_path):
    docs = spark.createDataFrame([(i, "x" * (i % 400)) for i in range(3000)] + [(None, None), (5, "x" * 5)],
                                 "doc_id long, text string")
    records = shards.with_slots(docs, slots=512)
    totals = shards.slot_totals(records)
    first = shards.edit_slot_map(totals, 8)
    shards.write_slot_map(first, str(tmp_path), 1)
    placed = shards.assign_shards(records, totals, shards.read_slot_map(spark, str(tmp_path), 1)).toPandas()
    assert len(placed) == 3002
    by_shard = placed.groupby("shard")
    assert by_shard["size"].sum().max() < 1.01 * by_shard["size"].sum().mean()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in by_shard)
    old = {r.virtual_slot: r.shard for r in first.collect()}
    new = {r.virtual_slot: r.shard for r in shards.edit_slot_map(totals, 9, previous=first).collect()}
    assert set(new) == set(old) and set(new.values()) == set(range(9))
    assert sum(old[s] != new[s] for s in old) < len(old) / 4
    assert shards.edit_slot_map(totals.limit(0), 4).count() == 0


def test_equal_rows_spread_over_shards(spark, monkeypatch):
    monkeypatch.setattr(shards, "COPIES", 7)
    records = shards.with_slots(spark.range(3000).selectExpr("1L doc_id", "'same text' text"))
    totals = shards.slot_totals(records)
    placed = shards.assign_shards(records, totals, shards.edit_slot_map(totals, 8)).groupBy("shard").agg(
        F.count("*").alias("n"), F.countDistinct("slot").alias("places"), F.max("slot").alias("last")).collect()
    assert sum(r.n for r in placed) == 3000 and max(r.n for r in placed) < 1.1 * 3000 / 8
    assert all(r.n == r.places == r.last + 1 for r in placed)


def test_revisits_take_the_latest_earlier_response(spark):
    start = datetime(2024, 1, 1, 12)

    def record(number, hours, kind, url="HTTP://Site.example:80/a#top", tag='"one"', status=None, **more):
        headers = [("ETag", tag)] if tag else []
        return (number, url, url and start + timedelta(hours=hours), kind, status or (200 if kind == "response" else 304),
                headers + [(k.replace("_", "-"), v) for k, v in more.items()])

    rows = [
        record(1, 0, "response", Content_Length="10", X="old"), record(2, 1, "revisit", Content_Length="0", X="new"),
        record(3, 50, "revisit", url="http://site.example/a"), record(4, 60, "response", tag='"two"'),
        record(5, 60, "revisit"), record(6, 61, "revisit"), record(7, 62, "revisit", tag=None),
        record(8, -1, "revisit"), record(9, 63, "response", status=404), record(10, 64, "revisit", tag='W/"two"'),
        record(11, 0, "revisit", url=None), record(12, 0, "revisit", url="no address"),
    ]
    records = spark.createDataFrame(
        rows, f"record_id long, url string, captured_at timestamp, kind string, status int, headers {revisits.HEADERS}")
    got = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {i: (r.state, r.response_id) for i, r in got.items()} == {
        2: ("resolved", 1), 3: ("resolved", 1), 5: ("resolved", 1), 6: ("mismatch", None), 7: ("unverified", 4),
        8: ("missing", None), 10: ("resolved", 4), 11: ("missing", None), 12: ("missing", None)}
    assert {h.name: h.value for h in got[2].headers} == {"ETag": '"one"', "Content-Length": "10", "X": "new"}
    assert revisits.resolve_revisits(records.limit(0)).count() == 0
    # Responses for two addresses with one record_id.
    twice = [record(1, 0, "response"), record(1, 0, "response", url="http://other.example/", tag='"three"'), record(2, 1, "revisit")]
    row, = revisits.resolve_revisits(spark.createDataFrame(twice + twice[:1], records.schema)).collect()
    assert (row.state, row.response_id) == ("resolved", 1)
