"""The hash tree against one built level by level, on made-up rows."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotgrid.llm import manifest
from ballotgrid.sources.tables import table_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree int, place string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(leaves: list[str]) -> list[list[str]]:
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def siblings(tree: list[list[str]], place: int) -> list[tuple[str, str]]:
    steps = []
    for level in tree[:-1]:
        first = place // 8 * 8
        steps.append(("".join(level[first:place]), "".join(level[place + 1:first + 8])))
        place //= 8
    return steps


def leaf(row: tuple, lower: bool = False) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    if lower and text is not None:
        text = text.encode().lower().decode()
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def expected(rows: list[tuple]) -> list[tuple]:
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == x), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for x in langs]
    trees = [levels([leaf(r) for r in g]) for g in groups]
    top = levels([t[-1][0] for t in trees])
    found = []
    for number, (group, tree) in enumerate(zip(groups, trees)):
        for place, row in enumerate(group):
            path = siblings(tree, place) + siblings(top, number)
            node = leaf(row, lower=row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0)
            for before, after in path:
                node = digest(before, node, after)
            found.append((row[0], leaf(row), tree[-1][0], top[-1][0], digest(*(b + a for b, a in path)), node, node == top[-1][0]))
    return found


def test_places_in_a_block_are_distinct_and_dense():
    for height in range(4):
        places = np.concatenate([manifest.layout(height + 1, d, np.arange(8**d)) for d in range(height + 1)])
        assert sorted(places) == list(range(manifest.slots(height + 1)))


@pytest.mark.parametrize("n", [1, 9, 513, 4200])
def test_proofs_equal_a_tree_built_level_by_level(spark, tmp_path, n):
    # Several languages, one of a single document, and enough documents for two tiers of blocks in the largest case.
    rows = [(i * 7 % 100_003, f"Text {i} É", "en" if i % 5 else "fr", None if i % 3 else "web", i, 1, "x") for i in range(n)]
    rows += [(200_000, None, None, None, None, None, None), (200_001, "", "", "web", 0, None, None), (None, "No id", "de", "a", 5, 1, "y"),
             (200_002, "twice", "de", "a", 5, 1, "y"), (200_002, "twice", "de", "a", 5, 1, "y"), (200_002, "Other", "de", "a", 5, 1, "y"),
             (200_003, "Long " * 100_000, "de", "a", 500_000, 1, "y")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(table_path(str(tmp_path), "documents"))
    got = [tuple(r) for r in manifest.document_proofs(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_one_document_is_its_own_root_and_none_gives_none(spark):
    leaves = spark.createDataFrame([(1, "en", "ab" * 32)], "doc_id long, lang string, leaf string")
    row, = manifest.manifest_proofs(leaves).collect()
    assert (row.subroot, row.root, row.path) == ("ab" * 32, "ab" * 32, [])
    none = manifest.manifest_proofs(leaves.where(F.lit(False)))
    assert none.count() == 0 and none.columns == [*leaves.columns, "subroot", "root", "path"]
