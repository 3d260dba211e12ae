"""Data-quality checks that tie the returns, the precinct polygons and the county layer together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import strip_zeros
from ..sources.tables import read_table


def _blank_trim(col):
    """Trim surrounding white space of any kind, not only spaces."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def unmatched_precincts(spark: SparkSession, root: str) -> DataFrame:
    """Precinct keys found only in the returns ('no_polygon') or only among the polygons ('no_returns')."""
    r = read_table(spark, root, "vote_returns").groupBy("cntyvtd").agg(F.count("*").alias("r_rows"))
    v = read_table(spark, root, "vtd_shapes").groupBy("cntyvtd").agg(F.count("*").alias("v_rows"))
    j = r.join(v, "cntyvtd", "full_outer").where(F.col("r_rows").isNull() | F.col("v_rows").isNull())
    return j.where(F.col("cntyvtd").isNotNull()).select(
        "cntyvtd",
        F.when(F.col("v_rows").isNull(), "no_polygon").otherwise("no_returns").alias("side"),
        F.coalesce("r_rows", "v_rows").cast("long").alias("n_rows"),
    )


def county_name_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """County names typed in the returns that are not exactly the county layer's name for that code."""
    pairs = read_table(spark, root, "vote_returns").groupBy("fips", "county").agg(F.count("*").alias("n_rows"))
    names = read_table(spark, root, "county_shapes").groupBy("fips").agg(F.collect_set("fename").alias("_names"))
    j = pairs.join(names, "fips", "left")
    exact = F.coalesce(F.array_contains("_names", F.col("county")), F.lit(False))
    norm = F.coalesce(F.array_contains("_names", F.upper(_blank_trim("county"))), F.lit(False))
    reason = (F.when(F.col("_names").isNull(), "unknown_fips").when(F.col("county").isNull(), "null_name")
              .when(norm, "case_or_blanks").otherwise("different"))
    return j.where(~exact).select("fips", "county", "n_rows", reason.alias("reason"))


def vtd_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Precinct keys carried by two or more voting-district polygons."""
    g = read_table(spark, root, "vtd_shapes").groupBy("cntyvtd").agg(
        F.count("*").alias("features"),
        F.sort_array(F.collect_list("fid")).alias("fids"),
        F.sum(F.when(F.col("geometry").isNull(), 1).otherwise(0)).cast("long").alias("null_geometries"),
    )
    return g.where(F.col("features") >= 2)


def vtd_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each polygon's key matches its county and precinct codes, and its county name the layer's."""
    v = read_table(spark, root, "vtd_shapes").select("fid", "cntyvtd", "cnty", "vtd", "county_name")
    c = read_table(spark, root, "county_shapes").select(
        F.col("fips").alias("cnty"), F.upper(_blank_trim("fename")).alias("_name")).distinct()
    j = v.join(c, (v["cnty"] == c["cnty"]) & (F.upper(_blank_trim(v["county_name"])) == c["_name"]), "left")
    key_ok = F.coalesce(F.col("cntyvtd") == F.concat(strip_zeros(v["cnty"]), F.col("vtd")), F.lit(False))
    return j.groupBy("fid", "cntyvtd").agg(
        F.max(key_ok).alias("key_ok"), F.max(c["_name"].isNotNull()).alias("county_ok"))


UNMATCHED_PRECINCTS_SQL = """
WITH r AS (SELECT cntyvtd, count(*) AS n FROM vote_returns GROUP BY 1),
v AS (SELECT cntyvtd, count(*) AS n FROM vtd_shapes GROUP BY 1)
SELECT coalesce(r.cntyvtd, v.cntyvtd) AS cntyvtd,
       CASE WHEN v.n IS NULL THEN 'no_polygon' ELSE 'no_returns' END AS side,
       CAST(coalesce(r.n, v.n) AS BIGINT) AS n_rows
FROM r FULL OUTER JOIN v ON r.cntyvtd = v.cntyvtd
WHERE r.n IS NULL OR v.n IS NULL
"""

COUNTY_NAME_MISMATCH_SQL = """
WITH p AS (SELECT fips, county, count(*) AS n_rows FROM vote_returns GROUP BY ALL),
j AS (SELECT p.*, (SELECT list(fename) FROM county_shapes c WHERE c.fips = p.fips) AS names FROM p)
SELECT fips, county, n_rows,
       CASE WHEN len(names) = 0 OR names IS NULL THEN 'unknown_fips'
            WHEN county IS NULL THEN 'null_name'
            WHEN list_contains(names, upper(regexp_replace(county, '^\\s+|\\s+$', '', 'g'))) THEN 'case_or_blanks'
            ELSE 'different' END AS reason
FROM j WHERE county IS NULL OR names IS NULL OR len(names) = 0 OR NOT list_contains(names, county)
"""

VTD_DUPLICATE_KEYS_SQL = """
SELECT cntyvtd, count(*) AS features, list(fid ORDER BY fid) AS fids,
       CAST(sum(CASE WHEN geometry IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_geometries
FROM vtd_shapes GROUP BY cntyvtd HAVING count(*) >= 2
"""

VTD_KEY_CHECK_SQL = """
SELECT fid, cntyvtd, coalesce(cntyvtd = ltrim(cnty, '0') || vtd, false) AS key_ok,
       EXISTS (SELECT 1 FROM county_shapes c WHERE c.fips = v.cnty
               AND upper(regexp_replace(c.fename, '^\\s+|\\s+$', '', 'g'))
                 = upper(regexp_replace(v.county_name, '^\\s+|\\s+$', '', 'g'))) AS county_ok
FROM vtd_shapes v
"""
