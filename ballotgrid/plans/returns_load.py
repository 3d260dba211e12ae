"""Loading raw returns: validation with a quarantine, and the keyed current-results table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import strip_zeros
from ..operators.upsert import current_results
from ..sources.tables import SCHEMAS, read_table

RETURN_COLUMNS = SCHEMAS["vote_returns"].fieldNames()
#: Files that a task keeps open at once, one for each election year.
MOST_YEARS = 32


def invalid_reason():
    """Why a raw return row is unusable, first applicable reason; null for a valid row."""
    key_ok = F.col("cntyvtd") == F.concat(strip_zeros("fips"), F.col("vtd"))
    return (
        F.when(F.col("votes").isNull(), F.lit("null_votes"))
        .when(F.col("votes") < 0, F.lit("negative_votes"))
        .when(~F.coalesce(key_ok, F.lit(False)), F.lit("bad_key"))
    )


def classify_returns(returns: DataFrame) -> DataFrame:
    """Raw rows with a ``reason`` column (null when valid)."""
    return returns.withColumn("reason", invalid_reason())


def clean_returns(classified: DataFrame) -> DataFrame:
    """Valid rows: county trimmed and upper-cased, office trimmed, all other values unchanged."""
    valid = classified.where(F.col("reason").isNull()).drop("reason")
    valid = valid.withColumn("county", F.upper(F.trim("county"))).withColumn("office", F.trim("office"))
    return valid.select(*RETURN_COLUMNS)


def returns_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Valid return rows with normalised county and office text; repeated rows stay."""
    return clean_returns(classify_returns(read_table(spark, root, "vote_returns")))


def publish_returns(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Writes valid rows partitioned by election year and the quarantine with reasons; returns the counts.

    Rows go straight from the scan to the files of their years: nothing is kept in memory, and a task need not sort
    its rows by year as long as they are of at most ``MOST_YEARS`` years.
    """
    seen = Observation()
    rejected = F.col("reason").isNotNull()
    classified = classify_returns(read_table(spark, root, "vote_returns"))
    counted = classified.observe(seen, F.count(F.lit(1)).alias("read"), F.count_if(~rejected).alias("kept"),
                                 F.count_if(rejected).alias("quarantined"))
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers, None)
    spark.conf.set(writers, str(MOST_YEARS))
    try:
        (clean_returns(counted).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("election_year").parquet(os.path.join(out, "returns")))
    finally:
        if before is None:
            spark.conf.unset(writers)
        else:
            spark.conf.set(writers, before)
    classified.where(rejected).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return {k: int(seen.get[k]) for k in ("read", "kept", "quarantined")}


def returns_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current-results table that merging all returns produces: one row per result."""
    return current_results(read_table(spark, root, "vote_returns"))


# DuckDB reference for the valid rows.
RETURNS_INGEST_SQL = """
SELECT election_year, report_ts, upper(trim(county)) AS county, fips, vtd, cntyvtd, trim(office) AS office,
       candidate, party, incumbent, votes
FROM vote_returns
WHERE votes IS NOT NULL AND votes >= 0 AND cntyvtd = ltrim(fips, '0') || vtd
"""

RETURNS_UPSERT_SQL = """
WITH t AS (SELECT DISTINCT election_year, report_ts, county, fips, vtd, cntyvtd, trim(office) AS office, candidate,
                  party, incumbent, votes FROM vote_returns),
m AS (SELECT *, max(report_ts) OVER (PARTITION BY election_year, cntyvtd, office, candidate) AS mx FROM t),
l AS (SELECT * FROM m WHERE report_ts = mx)
SELECT election_year, cntyvtd, office, candidate,
       arg_max(fips, (coalesce(votes, -1), fips, vtd, coalesce(party, ''), incumbent)) AS fips,
       arg_max(vtd, (coalesce(votes, -1), fips, vtd, coalesce(party, ''), incumbent)) AS vtd,
       arg_max(party, (coalesce(votes, -1), fips, vtd, coalesce(party, ''), incumbent)) AS party,
       arg_max(incumbent, (coalesce(votes, -1), fips, vtd, coalesce(party, ''), incumbent)) AS incumbent,
       CAST(sum(votes) AS BIGINT) AS votes, max(report_ts) AS report_ts
FROM l GROUP BY election_year, cntyvtd, office, candidate
"""
