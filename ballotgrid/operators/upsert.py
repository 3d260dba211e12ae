"""Keyed current-results table for election returns.

Of every batch the table keeps, per result (election_year, cntyvtd, trimmed
office, candidate), the distinct raw rows at the latest ``report_ts``.  Reading
it reduces the rows of all batches in the same way, which is associative,
commutative and idempotent: batches may arrive in any order, overlap, or be
replayed after a failure without changing the result.  The published view
collapses those rows to one per result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import SCHEMAS
from .returns import RESULT_KEY, current_reports

CURRENT_COLUMNS = ["election_year", "cntyvtd", "office", "candidate", "fips", "vtd", "party", "incumbent", "votes",
                   "report_ts"]


def latest_rows(rows: DataFrame) -> DataFrame:
    """Distinct rows at each result's latest report time (office trimmed)."""
    return current_reports(rows)


def collapse_current(latest: DataFrame) -> DataFrame:
    """One row per result: votes summed over the distinct latest rows (null only if all are null);
    the other columns come from the row with the largest votes."""
    pick = F.max(F.struct(F.col("votes"), "fips", "vtd", "party", "incumbent"))
    g = latest.groupBy(*RESULT_KEY).agg(
        F.sum("votes").cast("long").alias("votes"), pick.alias("_p"), F.max("report_ts").alias("report_ts"))
    return g.select("election_year", "cntyvtd", "office", "candidate", F.col("_p.fips").alias("fips"),
                    F.col("_p.vtd").alias("vtd"), F.col("_p.party").alias("party"),
                    F.col("_p.incumbent").alias("incumbent"), "votes", "report_ts")


def current_results(rows: DataFrame) -> DataFrame:
    """The latest report of every result from a set of raw rows, in one pass."""
    return collapse_current(latest_rows(rows))


class CurrentResultsTable:
    """An ordinary Parquet table by election year that raw return batches are added to.

    A merge only adds the batch's own latest rows, whatever the table holds
    already, so a correction costs as much as its batch.  Rows that later ones
    replace stay in the table, which is never larger than the returns
    themselves.  Opening a table creates it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.merge(spark.createDataFrame([], SCHEMAS["vote_returns"]))

    def merge(self, batch: DataFrame) -> None:
        """Adds a batch; one that fails on the way adds nothing and can be repeated, as can one that did not."""
        columns = SCHEMAS["vote_returns"].fieldNames()
        # In the order of the key, so that equal text lies together and both files and later exchanges stay small.
        rows = latest_rows(batch.select(*columns)).select(*columns).sortWithinPartitions(*RESULT_KEY)
        rows.write.mode("append").partitionBy("election_year").parquet(self.path)

    def state(self, years: list[int | None] | None = None) -> DataFrame:
        """The latest raw rows of all results, or of those of some years."""
        rows = self.spark.read.schema(SCHEMAS["vote_returns"]).parquet(self.path).select(*SCHEMAS["vote_returns"].fieldNames())
        if years is not None:
            year = F.col("election_year")
            rows = rows.where(year.isin([y for y in years if y is not None]) | (year.isNull() if None in years else F.lit(False)))
        return latest_rows(rows)

    def current(self) -> DataFrame:
        """One row per result."""
        return collapse_current(self.state())
