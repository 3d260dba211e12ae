"""Byte-pair encoding by an automaton built from the merge rules.

The automaton reads tokens and accepts exactly the sequences that the merge
rules produce.  It starts with one arc for each single symbol and no
restriction, and every rule (left, right) in turn adds its gadget: after
``left`` the arc ``right`` is closed, and an arc for the joined token opens
that starts like ``left`` and goes on like ``right``.  An encoding is the one
path whose arc labels spell the word.  Decoding writes the arc labels.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .batches import row_slices

#: Words and arcs that an encoder remembers; a table that is full is emptied.
CACHE = 1 << 18


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class MergeAutomaton:
    """Deterministic automaton over token ids, compiled from merge rules in order of priority."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]):
        self.ids = vocabulary
        self.longest = max(map(len, vocabulary), default=0)
        self.closed: dict[tuple[int, int], int] = {}  # when the arc `right` was closed after `left`
        self.starts: dict[int, tuple[int, int]] = {}  # the token that a joined token starts like, and since when
        self.goes_on: dict[int, tuple[int, int]] = {}  # the token that a joined token goes on like, and since when
        self.open: dict[int, bool] = {}  # arcs looked up lately
        for time, (left, right) in enumerate(merges):
            self.add_gadget(time, vocabulary[left], vocabulary[right], vocabulary[left + right])

    def add_gadget(self, time: int, left: int, right: int, joined: int) -> None:
        self.closed[left, right] = time
        self.starts[joined] = left, time
        self.goes_on[joined] = right, time

    def follows(self, before: int, token: int) -> bool:
        """Whether the state after ``before`` has an arc for ``token``."""
        arc = before << 32 | token
        if (known := self.open.get(arc)) is None:
            if len(self.open) >= CACHE:
                self.open.clear()
            known = self.open[arc] = self._is_open(before, token)
        return known

    def _is_open(self, before: int, token: int) -> bool:
        # A joined token took its arcs over when it was made, so only closures before that moment count.
        # Of two places where one rule fits, it joins the left one first: hence <= for the token.
        never = len(self.closed)
        state, state_until = before, never
        while True:
            arc, arc_until = token, never
            while True:
                time = self.closed.get((state, arc))
                if time is not None and time < state_until and time <= arc_until:
                    return False
                if arc not in self.starts:
                    break
                arc, arc_until = self.starts[arc]
            if state not in self.goes_on:
                return True
            state, state_until = self.goes_on[state]

    def encode(self, word: str, suffix: str = "") -> list[int]:
        """Labels of the one accepted path that spells the word, whose last symbol carries the suffix.

        Every prefix has one accepted path too, so an arc ends the path if it may
        follow the last arc of the prefix before it.
        """
        token_at, spelled, size = self.ids.get, word + suffix, len(word)
        last: dict[int, tuple[int, int]] = {0: (-1, 0)}  # for a prefix: its last arc, and where that begins

        def last_arc(end: int) -> int:
            stop, found = end if end < size else len(spelled), (-1, 0)
            for start in range(max(0, end - self.longest), end):
                if (token := token_at(spelled[start:stop])) is not None:
                    before = last[start][0] if start in last else last_arc(start)
                    if not start or before >= 0 and self.follows(before, token):
                        found = token, start
                        break
            last[end] = found
            return found[0]

        # Long words are done in steps, each of which goes back to the one before at most.
        for end in [*range(100, size, 100), size] if size else ():
            last_arc(end)
        path, at = [], size
        while at:
            path.append(last[at][0])
            at = last[at][1]
        return path[::-1]


class EncodedWords(dict):
    """Token ids of words as the bytes of 32-bit numbers, worked out when a word is first asked for."""

    def __init__(self, automaton: MergeAutomaton, end: str):
        super().__init__()
        self.automaton, self.end, self.symbols = automaton, end, byte_symbols()  # ASCII marks and letters stand for themselves

    def __missing__(self, word: str) -> bytes:
        symbols = word if word.isascii() and word.isprintable() else "".join(map(self.symbols.__getitem__, word.encode()))
        ids = np.array(self.automaton.encode(symbols, self.end), np.int32).tobytes()
        if len(self) >= CACHE:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids


class WordTokenizer:
    """Encoder and decoder for a JSON file of a lower-casing byte-level BPE with word ends."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        model = settings["model"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.encoded = EncodedWords(MergeAutomaton(model["vocab"], merges), model["end_of_word_suffix"])
        added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.special = {k: np.int32(v).tobytes() for k, v in added.items()}
        split = next(p["pattern"]["Regex"] for p in settings["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.cut = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; strings of special tokens become these tokens."""
        ids: list[bytes] = []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            if not part.isascii():
                # A capital sigma at a word's end is lowered like any other.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            ids += map(self.encoded.__getitem__, self.words.findall(part.lower()))
        return np.frombuffer(b"".join(ids), np.int32)


def arc_labels(definition: str) -> pa.Array:
    """The label of every token id, null where an id is not used."""
    settings = json.loads(definition)
    labels = {i: t for t, i in settings["model"]["vocab"].items()} | {t["id"]: t["content"] for t in settings["added_tokens"]}
    return pa.array([labels.get(i) for i in range(max(labels, default=-1) + 1)], pa.string())


def decode(ids: pa.ListArray, labels: pa.Array) -> pa.Array:
    """The labels of each list of ids, joined by spaces; ids outside the vocabulary are left out."""
    flat = ids.flatten()
    known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(labels)))
    words = labels.take(pc.if_else(known, flat, None))
    if words.null_count:
        there = words.is_valid().to_numpy(zero_copy_only=False)
        kept = np.concatenate([[0], np.cumsum(there)])
        starts = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(kept[starts], pa.int32()), words.drop_null()), " ")
    starts = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), words), " ")


@lru_cache(maxsize=1)
def tokenizer_of(definition: str) -> WordTokenizer:
    """The compiled tokenizer, kept by each Python worker from task to task."""
    return WordTokenizer(definition)


def encode_texts(documents: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids) for every whole text, by a tokenizer given as its JSON text.

    A null text is an empty one and has no ids.  Rows with a repeated or null id
    are encoded on their own; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(shared.value)
        for batch in row_slices(batches):
            ids = [tokenizer.encode(text or "") for text in batch["text"].to_pylist()]
            starts = np.cumsum([0, *map(len, ids)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.concatenate(ids)))],
                ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """(doc_id, ids, text): what the ids of every row spell; null ids are an empty list."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = arc_labels(shared.value)
        for batch in row_slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, decode(batch["ids"], labels)], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(
        run, "doc_id long, ids array<int>, text string")


def read_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's text; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, with digests of the ids and of the decoded text."""
    definition = read_definition()
    encoded = encode_texts(spark.read.parquet(table_path(root, "documents")), definition)
    return decode_ids(encoded, definition).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
