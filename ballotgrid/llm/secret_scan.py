"""Find credentials in texts by reading assignments.

A text is read as source code or configuration: every ``name = literal``,
``name: literal`` or ``"name" => "literal"`` becomes a name-literal pair,
names used as values are replaced by the literals they stand for, and a literal
is reported when the name it reaches is a sensitive one and the literal looks
like a credential.  Fixed patterns for three common shapes are reported beside.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .batches import per_row

#: Kinds of findings in the order in which findings with one start are listed.
KINDS = ["assign", "access", "hex", "literal"]
BASE_KINDS = KINDS[:3]

KEYWORD_VALUE = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")

_TERM = r"""(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|[^\s"'`,;(){}\[\]<>+]++)"""
# Brackets are read up to a length that no type has, so that very many open ones take no longer.
_INNER = r"[^\[\]<>\n=]{1,999}+"
_NAMED = (rf"[&*]?(?:'\w++\x20)?[A-Za-z_][\w.]*+"
          rf"(?:\[(?:{_INNER}|\[{_INNER}\]){{0,99}}+\]|<(?:{_INNER}|<{_INNER}>){{0,99}}+>)?+[?!]?")
#: A declared type between a name and its value, as in ``name: str = "..."``.
_TYPE = rf"[\x20\t]*+:[\x20\t]*+{_NAMED}(?:[\x20\t]*+\|[\x20\t]*+{_NAMED}){{0,9}}+(?=[\x20\t]*+=(?![=>]))"
ASSIGNMENT = re.compile(
    rf"""(?<![\w$.-])([A-Za-z_$][\w$.-]*+)["'\]]*+(?:{_TYPE})?+[\x20\t]*+(?::=|=>|[:=](?!=))[\x20\t]*+({_TERM}(?:[\x20\t]*+\+[\x20\t]*+{_TERM})*+)""",
    re.A)
TERM = re.compile(_TERM)
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

#: How strongly a word in a target name suggests a credential.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9,
             "apikey": 1.0, "credential": 1.0, "credentials": 1.0, "auth": 0.6, "bearer": 0.8, "private": 0.5,
             "signing": 0.5, "encryption": 0.5, "access": 0.4, "api": 0.5, "client": 0.2, "key": 0.5}
#: Words that make a name describe a credential instead of holding one.
DESCRIBING = {"length", "len", "count", "size", "min", "max", "path", "file", "url", "uri", "id", "field", "label",
              "hint", "type", "format", "policy", "expiry", "ttl", "timeout", "regex", "placeholder"}
#: Texts that stand for a credential; single template marks, and such words within others, also occur in passwords.
PLACEHOLDER = re.compile(
    r"\$\{[^{}]*\}|\{\{[^{}]*\}\}|\A(?:\$[A-Za-z_][\w.:-]*|\$\([^()]*\)|%\w+%|%\(\w+\)s|<[^<>]+>|\{[^{}]*\})\Z"
    r"|(?i:(?<![A-Za-z0-9])(?:your|example|changeme|placeholder|null|none|true|false|undefined)(?![A-Za-z0-9]))|(.)\1{5}")

FOUND = "array<struct<kind:string,start:int,end:int,name:string,score:double>>"
_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                             ("name", pa.string()), ("score", pa.float64())]))


def name_score(name: str) -> float:
    """How sensitive a target name is, from 0 to 1."""
    parts = [p.lower() for p in NAME_PART.findall(name)]
    if DESCRIBING.intersection(parts):
        return 0.0
    return min(1.0, sum(SENSITIVE.get(p, 0.0) for p in parts))


def literal_score(value: str) -> float:
    """How much a literal looks like a credential, from 0 to 1: mixed characters and enough information."""
    if len(value) < 6 or any(c.isspace() for c in value) or PLACEHOLDER.search(value):
        return 0.0
    bits = -sum(n * math.log2(n / len(value)) for n in Counter(value).values())
    mixed = sum(any(test(c) for c in value) for test in (str.isdigit, str.islower, str.isupper)) > 1
    return min(1.0, bits / 32) * (1.0 if mixed else 0.5)


def assigned_literals(text: str, threshold: float = 0.6) -> list[tuple[str, int, int, str, float]]:
    """Literals that reach a sensitive name, directly or through other names, with the name and the score."""
    known: dict[str, int] = {}  # the latest value of each name
    values: list[tuple[list[tuple[int, int]], list[int]]] = []  # literals of a value, and the values it refers to
    reached: list[float] = []  # the most sensitive name that each value has reached
    found: dict[tuple[int, int], tuple[str, float]] = {}
    for m in ASSIGNMENT.finditer(text):
        literals, references = [], []
        for term in TERM.finditer(text, *m.span(2)):
            if term[0][0] in "\"'":
                literals.append((term.start() + 1, term.end() - 1))
            elif term[0] in known:
                references.append(known[term[0]])
            elif text[term.end():term.end() + 1] != "(":  # else the name of a function
                literals.append(term.span())
        known[m[1]] = len(values)
        values.append((literals, references))
        reached.append(0.0)
        sensitive, todo = name_score(m[1]), [known[m[1]]]
        while todo:
            if reached[value := todo.pop()] >= sensitive:
                continue
            reached[value] = sensitive
            for a, b in values[value][0]:
                score = round(sensitive * literal_score(text[a:b]), 4)
                if score >= threshold:
                    found[a, b] = (m[1], score)
            todo += values[value][1]
    return [("literal", a, b, name, score) for (a, b), (name, score) in found.items()]


def scan_text(text: str) -> list[tuple[str, int, int, str | None, float]]:
    """All findings of one text as (kind, start, end, name, score), ordered by start and kind."""
    found: list = [("assign", *m.span(), m[1], 1.0) for m in KEYWORD_VALUE.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span(), None, 1.0) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), None, 1.0) for m in LONG_HEX.finditer(text)]
    found += assigned_literals(text)
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def find_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, secrets): every finding in every whole text, in code points, end exclusive.

    One narrow pass without a shuffle.  A null text counts as an empty one and
    has no findings; rows with a repeated or null id are scanned on their own;
    other columns are not read.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")

    def scan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, [dict(zip(("kind", "start", "end", "name", "score"), x)) for x in scan_text(text or "")]

    return documents.mapInArrow(per_row(scan, pa.schema([("doc_id", pa.int64()), ("secrets", _FOUND)])),
                                f"doc_id long, secrets {FOUND}")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each kind of credential per document, with the places found."""
    found = find_secrets(spark.read.parquet(table_path(root, "documents")))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def places(secrets: F.Column) -> F.Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(places(base), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"),
                        count("literal").alias("n_literal"))
