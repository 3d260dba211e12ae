"""Stages of the corpus pipeline on small made-up documents with null and repeated ids."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from ballotgrid.sources.tables import table_path


def words(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    def make(rows):
        return spark.createDataFrame([(i, text, lang, "web", len(text)) for i, text, lang in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return make


def kept(docs):
    return sorted(((r.doc_id, r.text, r.lang) for r in docs.collect()), key=str)


def test_line_dedup_keeps_every_row_with_its_own_columns(spark, documents):
    rows = [(None, words(1), "aa"), (None, words(2), "bb"), (5, words(3), "cc"), (5, words(4), "dd"), (6, words(5), "ee")]
    assert kept(corpus_pipeline.without_shared_lines(spark, documents(rows), "")) == sorted(rows, key=str)


def test_near_duplicates_leave_the_other_texts_of_an_id(spark, documents):
    rows = [(3, words(1), "aa"), (5, words(1), "bb"), (5, words(2), "cc"), (None, words(1), "dd"), (None, words(3), "ee")]
    got = kept(corpus_pipeline.one_of_each_group(spark, documents(rows), ""))
    assert got == sorted([rows[0], rows[2], rows[4]], key=str)


def test_benchmark_items_take_only_their_own_row(spark, documents, tmp_path):
    spark.createDataFrame([(1, words(9))], "item_id long, text string").write.parquet(table_path(str(tmp_path), "benchmark"))
    rows = [(5, words(9), "aa"), (5, words(2), "bb"), (None, words(9), "cc"), (None, words(3), "dd")]
    got = kept(corpus_pipeline.without_benchmark(spark, documents(rows), str(tmp_path)))
    assert got == sorted([rows[1], rows[3]], key=str)


def test_documents_stay_when_none_has_a_language(spark, documents):
    rows = [(1, words(1), None), (2, "", None), (3, None, None)]
    made = documents([(i, text or "", lang) for i, text, lang in rows])
    assert len(kept(corpus_pipeline.known_language(spark, made, ""))) == 3


def test_known_language_drops_what_is_none(spark, documents):
    # Two made-up languages with letters of their own.
    def text(letters: str, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))

    rows = [(i, text("abcde" if i % 2 else "vwxyz", i), "aa" if i % 2 else "vv") for i in range(120)] + [(500, "123 456", "aa")]
    assert [r[0] for r in sorted(kept(corpus_pipeline.known_language(spark, documents(rows), "")))] == list(range(120))
