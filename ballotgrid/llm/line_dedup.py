"""Drop lines that many documents share, keeping each in one document.

Lines are exploded, normalised and hashed; the hash is counted over distinct
documents; lines over the threshold are dropped by position and the texts are
put together again from the positions that stay.  Only hashes and positions are
shuffled for the counts.  All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import table_path

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def drop_shared_lines(documents: DataFrame, min_length: int = 40, min_documents: int = 5,
                      carried: Sequence[str] = ()) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped, and the carried columns): every document without the lines that others hold too.

    A line's key is the line without blanks at its ends and with A-Z in lower
    case.  A key of at least ``min_length`` characters found in at least
    ``min_documents`` documents loses its lines everywhere but in the largest
    doc_id that holds it.  Other lines stay, in order.

    A null or empty text is one empty line.  Rows that repeat a doc_id count as
    one document and keep their own texts; rows with a null id are together one
    document, smaller than all others.  Columns not named in ``carried`` are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                             F.struct(F.lit(0).alias("_"), *carried).alias("others"))
    # The hash of the text tells rows with the same id apart.
    texts = texts.withColumn("row", F.xxhash64("text"))
    lines = texts.select("doc_id", "row", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    key = ascii_lower(F.btrim("line", F.lit(BLANKS)))
    keys = (lines.where(F.length("line") >= min_length).withColumn("key", key).where(F.length("key") >= min_length)
            .select("doc_id", "row", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    keys = cut_lineage(keys)
    shared = (keys.groupBy("h1", "h2")
              .agg(F.count_distinct(F.struct("doc_id")).alias("n"), F.max("doc_id").alias("keeper"))
              .where(F.col("n") >= min_documents).drop("n"))
    # Checkpointed, so that both sides of the join below are plain exchanges and a frequent line can be split.
    dropped = (keys.join(cut_lineage(shared), ["h1", "h2"])
               .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy("doc_id", "row").agg(F.collect_set("at").alias("gone")))
    both = texts.alias("t").join(
        dropped.alias("d"), F.col("t.doc_id").eqNullSafe(F.col("d.doc_id")) & (F.col("t.row") == F.col("d.row")), "left")
    # A one-element transform splits the text once and not again for every line that stays.
    parts = F.transform(F.array(F.split("t.text", "\n", -1)), lambda all_lines: F.struct(
        F.size(all_lines).alias("n"),
        F.when(F.col("gone").isNull(), F.col("t.text")).otherwise(F.array_join(F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("gone")),
            lambda at: F.get(all_lines, at)), "\n")).alias("kept")))
    return both.select(F.col("t.doc_id").alias("doc_id"), F.element_at(parts, 1).alias("p"), "gone", "others").select(
        "doc_id", F.col("p.kept").alias("text"), F.col("p.n").cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_dropped"),
        *(F.col("others")[c].alias(c) for c in carried))


def line_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and dropped, and a digest of what stays, for every document."""
    kept = drop_shared_lines(spark.read.parquet(table_path(root, "documents")))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: What the report states, by brute force over the same table.
LINE_DEDUP_SQL = r"""
WITH t AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(range(len(lines))) AS pos, unnest(lines) AS line FROM t),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
shared AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
marked AS (
  SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.keeper AS gone FROM keyed k LEFT JOIN shared s USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
