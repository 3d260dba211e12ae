"""Clean a table of documents for training and encode it.

Each stage gets the documents that the one before kept, written and read again.
Ids may be null or repeated: every row is judged by its own text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotgrid.llm.decontamination import find_items
from ballotgrid.llm.language import UNKNOWN, held_out, identify, train
from ballotgrid.llm.line_dedup import drop_shared_lines
from ballotgrid.llm.near_duplicates import near_duplicate_groups
from ballotgrid.llm.tokenizer import encode_texts, read_definition
from ballotgrid.session import ensure_checkpoint_dir
from ballotgrid.sources.tables import table_path

#: A text whose most likely language is less likely than this is rejected.
LEAST_LANGUAGE_SCORE = 0.5
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language; texts without letters or of unclear language go.

    Without any document labelled with its language there is nothing to recognise, and all stay.
    """
    model = train(docs.where(~held_out(F.col("doc_id"))))
    if not model.languages:
        return docs.select(*COLUMNS)
    rejected = identify(by_row(docs), model).where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE))
    return without(docs, rejected.select("doc_id"))


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that at least five of them share."""
    return drop_shared_lines(docs, carried=["lang", "source"]).select(
        "doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    groups = near_duplicate_groups(by_row(docs)).select(F.col("doc_id").alias("row"), "component_id").distinct()
    ids = docs.select(row_key().alias("row"), "doc_id").distinct()
    # A null id comes after all others.
    first = groups.join(ids, "row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    return docs.withColumn("row", row_key()).join(first, "row", "left_semi").dropDuplicates(["row"]).select(*COLUMNS)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, find_items(by_row(docs), spark.read.parquet(table_path(sf_dir, "benchmark"))).select("doc_id").distinct())


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, read_definition())


def row_key() -> Column:
    """A key of id and text: rows that share it are equal to every stage."""
    return F.xxhash64("doc_id", "text")


def by_row(docs: DataFrame) -> DataFrame:
    """The texts with the key of their row as id."""
    return docs.select(row_key().alias("doc_id"), "text")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose row is not among the rejected ones, given as ``by_row`` names them."""
    return docs.withColumn("row", row_key()).join(
        rejected.select(F.col("doc_id").alias("row")), "row", "left_anti").select(*COLUMNS)


STAGES = [
    ("known language", known_language),
    ("without shared lines", without_shared_lines),
    ("one of each near-duplicate group", one_of_each_group),
    ("without benchmark items", without_benchmark),
    ("encoded", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is a table in the shared checkpoint folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
