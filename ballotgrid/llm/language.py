"""Language of texts by sparse logistic regression on character n-grams.

Features are counts of hashed character 1- to 3-grams weighted by inverse
document frequency (TF-IDF).  One multinomial model is trained with
follow-the-regularised-leader updates, whose elastic-net penalty keeps most
weights at zero; a temperature fitted on rows kept out of training then makes
its probabilities fit how often they are right.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .batches import per_row, row_slices

UNKNOWN = "und"
GRAMS = 3
BUCKETS = 1 << 15
#: Characters handled at once; longer texts are counted piece by piece.
PIECE = 1 << 20
ASCII_LETTER = re.compile("[A-Za-z]")


def has_letter(text: str) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(map(str.isalpha, text))


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a whole text's character n-grams, and how often each occurs."""
    total = np.zeros(BUCKETS, np.int64)
    lowered = text.lower()
    for start in range(0, len(lowered), PIECE):
        # Pieces overlap by the characters that an n-gram begun in one piece needs from the next.
        code = np.frombuffer(lowered[start:start + PIECE + GRAMS - 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        size = min(PIECE, len(lowered) - start)
        value = np.zeros(len(code), np.uint32)
        for n in range(GRAMS):
            value = value[:len(code) - n] * np.uint32(1_000_003) + code[n:] + np.uint32(n + 1)
            mixed = (value[:size] * np.uint32(2_654_435_761)) >> np.uint32(17)
            total += np.bincount(mixed, minlength=BUCKETS)
    buckets = np.flatnonzero(total)
    return buckets, total[buckets]


def tf_idf(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Weights of a text's n-grams, scaled to length one."""
    weights = (1 + np.log(counts)) * idf[buckets]
    return weights / max(np.sqrt(weights @ weights), 1e-12)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Trained weights; small enough to travel with each task (buckets times languages)."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its calibrated probability."""
        if not self.languages or text is None or not has_letter(text):
            return UNKNOWN, 0.0
        buckets, counts = gram_counts(text)
        p = softmax(tf_idf(buckets, counts, self.idf) @ self.weights[buckets] / self.temperature)
        return self.languages[best := int(p.argmax())], float(p[best])


def fit_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, alpha: float = 1.0, beta: float = 1.0,
             l1: float = 0.02, l2: float = 0.02, epochs: int = 3) -> np.ndarray:
    """Weights (bucket, class) from follow-the-regularised-leader updates with an elastic-net penalty."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def solved(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            buckets, x, label = examples[i]
            w = solved(z[buckets], n[buckets])
            error = softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            grown = n[buckets] + gradient**2
            z[buckets] += gradient - (np.sqrt(grown) - np.sqrt(n[buckets])) / alpha * w
            n[buckets] = grown
    return solved(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the given labels are most likely."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.02, 20, 200)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def document_frequencies(labelled: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and of texts with an n-gram in each bucket, over all rows."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)  # the last one counts the texts
        for batch in row_slices(batches):
            for text in batch["text"].to_pylist():
                seen[gram_counts(text)[0]] += 1
                seen[BUCKETS] += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["bucket", "n"])

    rows = labelled.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    found = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in rows:  # at most one row for each bucket
        found[bucket] = n
    return int(found[BUCKETS]), found[:BUCKETS]


def train(documents: DataFrame, rows_per_language: int = 1500) -> LanguageModel:
    """A model of the languages in ``documents`` (doc_id, text, lang).

    Document frequencies cover all labelled rows.  Weights are fitted on about
    ``rows_per_language`` rows of each language, chosen by a hash of the id and
    text, and a fifth of these is kept for the temperature.  Rows without a text,
    a letter or a language are not used; without any other row the model knows
    no language.
    """
    labelled = documents.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)))
    total, frequency = document_frequencies(labelled)
    idf = np.log((1 + total) / (1 + frequency)) + 1

    # A share of each language by hash needs no shuffle and no task that sees a whole language.
    share = F.lit(0.0)
    for name, size in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, rows_per_language / size)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    sample = labelled.where(draw < share).select("text", F.array_position(
        F.array(*map(F.lit, languages)), F.col("lang")).cast("long").alias("label"))

    def features(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((*gram_counts(text), label - 1) for text, label in rows)

    schema = pa.schema([("buckets", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())), ("label", pa.int64())])
    counted = sample.mapInArrow(per_row(features, schema), "buckets array<int>, counts array<int>, label long")

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.asarray(b), np.asarray(c), label) for batch in row_slices(batches)
                for b, c, label in zip(*(x.to_pylist() for x in batch.columns))]
        # Tasks may end in any order; the fit should not depend on it.
        rows.sort(key=lambda r: (r[2], len(r[0]), int(r[1].sum()), int(r[0] @ r[1])))
        examples = [(b, tf_idf(b, c, idf), label) for b, c, label in rows]
        kept_out, used = examples[::5], [x for i, x in enumerate(examples) if i % 5]
        weights = fit_ftrl(used, len(languages))
        scores = np.array([x @ weights[b] for b, x, _ in kept_out]).reshape(-1, len(languages))
        temperature = fit_temperature(scores, np.array([label for *_, label in kept_out], np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([weights.ravel()]), pa.array([temperature])], ["weights", "temperature"])

    # One task reads the sample, whose size does not grow with the data.
    fitted = counted.repartition(1).mapInArrow(fit, "weights array<double>, temperature double").first()
    return LanguageModel(languages, idf, np.asarray(fitted["weights"]).reshape(BUCKETS, -1), fitted["temperature"])


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) from the whole text of every row.

    A null text or one without a letter is ``und`` with score 0.  Rows with a
    repeated or null id are predicted on their own; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, *shared.value.predict(text)) for doc_id, text in rows)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        per_row(run, schema), "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a quarter of all, by checksum of the id; null ids never are."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document by a model that has not seen the held-out quarter."""
    documents = spark.read.parquet(table_path(root, "documents"))
    model = train(documents.where(~held_out(F.col("doc_id"))))
    return identify(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
