"""Census jobs: adult counts and Hispanic shares per tract and county, survey estimates, and the
yearly county population estimates.  Each function takes ``(spark, root, ...)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio, whole_percent
from ..sources.census import (
    ADULT_CELLS,
    AGE_TABLES,
    ALL_CELLS,
    CHILD_CELLS,
    FEMALE_AGE_CELLS,
    MALE_AGE_CELLS,
    acs_extract_load,
    age_rows,
    cell_sum,
    county_code,
    population_estimates_load,
)
from ..sources.tables import read_table


def tract_adults(spark: SparkSession, root: str, table: str = "tract_ages") -> DataFrame:
    """(census_year, geo_id2, geo_display_label, adults) per distinct row of a sex-by-age table."""
    return age_rows(spark, root, table).select("census_year", "geo_id2", "geo_display_label",
                                               cell_sum(ADULT_CELLS).alias("adults"))


def tract_hispanic_share(spark: SparkSession, root: str) -> DataFrame:
    """Per census year and tract: adults, Hispanic adults and the Hispanic share of adults."""
    total = tract_adults(spark, root).withColumnRenamed("adults", "total_over_18_pop")
    hisp = tract_adults(spark, root, "tract_ages_hispanic").select(
        "census_year", "geo_id2", F.col("adults").alias("hispanic_over_18_pop"))
    j = total.join(hisp, ["census_year", "geo_id2"], "left")
    return j.select(
        "census_year", "geo_id2", "geo_display_label", "total_over_18_pop", "hispanic_over_18_pop",
        whole_percent("hispanic_over_18_pop", "total_over_18_pop").alias("hispanic_pop_perc"),
        ratio("hispanic_over_18_pop", "total_over_18_pop").alias("hispanic_share"),
    )


def tract_adult_population(spark: SparkSession, root: str) -> DataFrame:
    """Per census year and tract: total people, children and adults, and whether the cells add up."""
    rows = age_rows(spark, root)
    ok = ((F.col("d001") == F.col("d002") + F.col("d026")) & (F.col("d002") == cell_sum(MALE_AGE_CELLS))
          & (F.col("d026") == cell_sum(FEMALE_AGE_CELLS)))
    return rows.select(
        "census_year", "geo_id2", F.col("d001").alias("total"), cell_sum(CHILD_CELLS).alias("children"),
        cell_sum(ADULT_CELLS).alias("adults"), F.coalesce(ok, F.lit(False)).alias("cells_ok"))


def county_hispanic_share(spark: SparkSession, root: str) -> DataFrame:
    """Per census year and county: tracts, adults, Hispanic adults and the Hispanic share of adults."""
    keys = ["census_year", "countyfp"]
    total = tract_adults(spark, root).withColumn("countyfp", county_code()).groupBy(*keys).agg(
        F.countDistinct("geo_id2").alias("tracts"), F.coalesce(F.sum("adults"), F.lit(0)).cast("long").alias("adults"))
    hisp = tract_adults(spark, root, "tract_ages_hispanic").withColumn("countyfp", county_code()).groupBy(*keys).agg(
        F.coalesce(F.sum("adults"), F.lit(0)).cast("long").alias("hispanic_adults"))
    j = total.join(hisp, keys, "left").fillna(0, ["hispanic_adults"])
    return j.select(*keys, "tracts", "adults", "hispanic_adults",
                    whole_percent("hispanic_adults", "adults").alias("hispanic_perc"),
                    ratio("hispanic_adults", "adults").alias("hispanic_share"))


def _acs_best(spark: SparkSession, root: str) -> DataFrame:
    """One survey row per (survey, tract): the one with the largest total estimate, nulls last."""
    rows = acs_extract_load(spark, root)
    pick = F.max(F.struct(F.col("total_est").isNotNull().alias("k0"), F.coalesce("total_est", F.lit(-1)).alias("k1"),
                          F.coalesce("hispanic_est", F.lit(-1)).alias("k2"), "total_est", "hispanic_est"))
    g = rows.groupBy("survey", "geo_id2").agg(pick.alias("_p"))
    return g.select("survey", "geo_id2", F.col("_p.total_est").alias("total_est"),
                    F.col("_p.hispanic_est").alias("hispanic_est"))


def acs_hispanic_share(spark: SparkSession, root: str) -> DataFrame:
    """Per survey and tract: the survey's Hispanic share of all people."""
    b = _acs_best(spark, root)
    return b.select("survey", "geo_id2", "total_est", "hispanic_est",
                    whole_percent("hispanic_est", "total_est").alias("hispanic_perc"),
                    ratio("hispanic_est", "total_est").alias("hispanic_share"))


def census_acs_compare(spark: SparkSession, root: str, census_year: int = 2010,
                       survey: str = "ACS_10_5YR") -> DataFrame:
    """Census count share of Hispanic people against the survey's estimate, in percentage points."""
    t = age_rows(spark, root).where(F.col("census_year") == census_year).select("geo_id2",
                                                                                F.col("d001").alias("_t"))
    h = age_rows(spark, root, "tract_ages_hispanic").where(F.col("census_year") == census_year).select(
        "geo_id2", F.col("d001").alias("_h"))
    census = t.join(h, "geo_id2", "left").select("geo_id2", ratio("_h", "_t").alias("census_share"))
    acs = _acs_best(spark, root).where(F.col("survey") == survey).select(
        "geo_id2", ratio("hispanic_est", "total_est").alias("acs_share"))
    j = census.join(acs, "geo_id2", "full_outer")
    return j.select("geo_id2", "census_share", "acs_share",
                    (100 * (F.col("acs_share") - F.col("census_share"))).alias("diff_points"))


def acs_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient of variation of the total and Hispanic survey estimates (90% margins)."""
    rows = acs_extract_load(spark, root)
    return rows.select("survey", "geo_id2", ratio(F.col("total_moe") / 1.645, F.col("total_est")).alias("cv_total"),
                       ratio(F.col("hispanic_moe") / 1.645, F.col("hispanic_est")).alias("cv_hispanic"))


def county_age_profile(spark: SparkSession, root: str) -> DataFrame:
    """People per census year, county and sex-by-age cell, for both population tables.

    The wide cells are summed per county first (a partial aggregate), and only
    the small per-county result is turned into long rows.
    """
    cells = [c for c in ALL_CELLS if c not in ("d001", "d002", "d026")]
    parts = []
    for table_id, table in AGE_TABLES.items():
        g = age_rows(spark, root, table).withColumn("countyfp", county_code()).groupBy("census_year", "countyfp").agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c.upper()) for c in cells])
        parts.append(g.withColumn("table_id", F.lit(table_id)))
    wide = parts[0].unionByName(parts[1])
    long = wide.unpivot(["table_id", "census_year", "countyfp"], [c.upper() for c in cells], "code", "people")
    return long.select("table_id", "census_year", "countyfp", "code", "people")


def tract_age_long(spark: SparkSession, root: str) -> DataFrame:
    """Both sex-by-age tables as long rows, labelled from the code book."""
    parts = []
    for table_id, table in AGE_TABLES.items():
        rows = age_rows(spark, root, table).withColumn("table_id", F.lit(table_id))
        parts.append(rows.select("table_id", "census_year", "geo_id2", *[F.col(c).alias(c.upper()) for c in ALL_CELLS]))
    wide = parts[0].unionByName(parts[1])
    long = wide.unpivot(["table_id", "census_year", "geo_id2"], [c.upper() for c in ALL_CELLS], "code", "people")
    # The code book is a fixed table of two short columns.
    book = read_table(spark, root, "census_dictionary").select("table_id", "code", "label").dropDuplicates(
        ["table_id", "code"])
    return long.join(F.broadcast(book), ["table_id", "code"], "left").select(
        "table_id", "census_year", "geo_id2", "code", "label", "people")


def tract_density(spark: SparkSession, root: str) -> DataFrame:
    """Adults per square kilometre of land for every tract feature and vintage."""
    tracts = read_table(spark, root, "tract_shapes").select("fid", "vintage", "geoid", "aland")
    adults = tract_adults(spark, root).select(F.col("census_year").alias("vintage"), F.col("geo_id2").alias("geoid"),
                                              "adults").dropDuplicates(["vintage", "geoid"])
    j = tracts.join(adults, ["vintage", "geoid"], "left")
    land = F.col("aland") / 1_000_000
    return j.select("fid", "vintage", "geoid", "adults", land.alias("land_km2"),
                    F.when(F.col("aland") != 0, F.col("adults") / land).alias("density"))


# --------------------------------------------------------------------------- yearly county estimates


def county_year_totals(spark: SparkSession, root: str) -> DataFrame:
    return population_estimates_load(spark, root).groupBy("fips", "year").agg(
        F.sum("population").cast("long").alias("population"),
        F.sum(F.when(F.col("origin") == 2, F.col("population")).otherwise(0)).cast("long").alias("hispanic"))


def county_population_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly county population with the change from the year before."""
    t = county_year_totals(spark, root)
    w = Window.partitionBy("fips").orderBy("year")
    t = t.withColumn("_py", F.lag("year").over(w)).withColumn("_pp", F.lag("population").over(w))
    prev = F.when(F.col("_py") == F.col("year") - 1, F.col("_pp"))
    t = t.withColumn("_prev", prev)
    return t.select("fips", "year", "population", (F.col("population") - F.col("_prev")).alias("prev_change"),
                    ratio(F.col("population") - F.col("_prev"), F.col("_prev")).alias("growth"))


def county_origin_share(spark: SparkSession, root: str) -> DataFrame:
    """Hispanic share of each county's estimated population per year."""
    t = county_year_totals(spark, root)
    return t.select("fips", "year", "population", "hispanic",
                    whole_percent("hispanic", "population").alias("hispanic_perc"),
                    ratio("hispanic", "population").alias("hispanic_share"))


def population_growth_top(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k counties that grew fastest between the first and last estimate years."""
    t = county_year_totals(spark, root)
    span = t.agg(F.min("year").alias("a"), F.max("year").alias("b")).first()
    first = t.where(F.col("year") == span["a"]).select("fips", F.col("population").alias("first_population"))
    last = t.where(F.col("year") == span["b"]).select("fips", F.col("population").alias("last_population"))
    j = first.join(last, "fips").where((F.col("first_population") > 0) & (F.col("last_population") > 0))
    j = j.withColumn("growth", (F.col("last_population") - F.col("first_population")) / F.col("first_population"))
    top = j.orderBy(F.col("growth").desc(), F.col("fips").asc()).limit(k)
    # The window runs over at most k rows, after the distributed top-k.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("growth").desc(), F.col("fips").asc())))
    return ranked.select(F.col("rank").cast("int"), "fips", "first_population", "last_population", "growth")


# --------------------------------------------------------------------------- reference SQL (DuckDB dialect)

_ADULTS = " + ".join(ADULT_CELLS)

TRACT_HISPANIC_SHARE_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM tract_ages), h AS (SELECT DISTINCT * FROM tract_ages_hispanic),
a AS (SELECT census_year, geo_id2, geo_display_label, CAST({_ADULTS} AS BIGINT) AS total_over_18_pop FROM t),
b AS (SELECT census_year, geo_id2, CAST({_ADULTS} AS BIGINT) AS hispanic_over_18_pop FROM h)
SELECT a.census_year, a.geo_id2, geo_display_label, total_over_18_pop, hispanic_over_18_pop,
       CASE WHEN total_over_18_pop IS NULL OR hispanic_over_18_pop IS NULL OR total_over_18_pop = 0 THEN 0
            ELSE (200 * hispanic_over_18_pop + total_over_18_pop) // (2 * total_over_18_pop) END AS hispanic_pop_perc,
       CASE WHEN total_over_18_pop = 0 THEN NULL ELSE hispanic_over_18_pop::DOUBLE / total_over_18_pop END
         AS hispanic_share
FROM a LEFT JOIN b USING (census_year, geo_id2)
"""

TRACT_ADULT_POPULATION_SQL = f"""
SELECT census_year, geo_id2, d001 AS total, CAST({' + '.join(CHILD_CELLS)} AS BIGINT) AS children,
       CAST({_ADULTS} AS BIGINT) AS adults,
       coalesce(d001 = d002 + d026 AND d002 = {' + '.join(MALE_AGE_CELLS)} AND d026 = {' + '.join(FEMALE_AGE_CELLS)},
                false) AS cells_ok
FROM (SELECT DISTINCT * FROM tract_ages)
"""

COUNTY_HISPANIC_SHARE_SQL = f"""
WITH a AS (SELECT census_year, substr(geo_id2, 3, 3) AS countyfp, count(DISTINCT geo_id2) AS tracts,
                  CAST(coalesce(sum({_ADULTS}), 0) AS BIGINT) AS adults
           FROM (SELECT DISTINCT * FROM tract_ages) GROUP BY ALL),
b AS (SELECT census_year, substr(geo_id2, 3, 3) AS countyfp, CAST(coalesce(sum({_ADULTS}), 0) AS BIGINT) AS h
      FROM (SELECT DISTINCT * FROM tract_ages_hispanic) GROUP BY ALL)
SELECT a.census_year, a.countyfp, tracts, adults, coalesce(h, 0) AS hispanic_adults,
       CASE WHEN adults = 0 THEN 0 ELSE (200 * coalesce(h, 0) + adults) // (2 * adults) END AS hispanic_perc,
       CASE WHEN adults = 0 THEN NULL ELSE coalesce(h, 0)::DOUBLE / adults END AS hispanic_share
FROM a LEFT JOIN b USING (census_year, countyfp)
"""

_ACS_NUM = "CASE WHEN regexp_full_match(trim({c}), '(\\+/-)?[0-9]+') THEN CAST(regexp_extract(trim({c}), '([0-9]+)$', 1) AS BIGINT) END"

ACS_EXTRACT_LOAD_SQL = f"""
SELECT survey, trim(geo_id2) AS geo_id2, geo_display_label,
       {_ACS_NUM.format(c='hd01_vd01')} AS total_est, {_ACS_NUM.format(c='hd02_vd01')} AS total_moe,
       {_ACS_NUM.format(c='hd01_vd02')} AS not_hispanic_est, {_ACS_NUM.format(c='hd02_vd02')} AS not_hispanic_moe,
       {_ACS_NUM.format(c='hd01_vd03')} AS hispanic_est, {_ACS_NUM.format(c='hd02_vd03')} AS hispanic_moe
FROM acs_extract WHERE regexp_full_match(trim(geo_id2), '[0-9]+')
"""

ACS_HISPANIC_SHARE_SQL = f"""
WITH l AS ({ACS_EXTRACT_LOAD_SQL}),
b AS (SELECT survey, geo_id2,
             arg_max(total_est, (total_est IS NOT NULL, coalesce(total_est, -1), coalesce(hispanic_est, -1))) AS t,
             arg_max(hispanic_est, (total_est IS NOT NULL, coalesce(total_est, -1), coalesce(hispanic_est, -1))) AS h
      FROM l GROUP BY ALL)
SELECT survey, geo_id2, t AS total_est, h AS hispanic_est,
       CASE WHEN t IS NULL OR h IS NULL OR t = 0 THEN 0 ELSE (200 * h + t) // (2 * t) END AS hispanic_perc,
       CASE WHEN t = 0 THEN NULL ELSE h::DOUBLE / t END AS hispanic_share
FROM b
"""

ACS_RELIABILITY_SQL = f"""
WITH l AS ({ACS_EXTRACT_LOAD_SQL})
SELECT survey, geo_id2,
       CASE WHEN total_est = 0 THEN NULL ELSE (total_moe / 1.645) / total_est END AS cv_total,
       CASE WHEN hispanic_est = 0 THEN NULL ELSE (hispanic_moe / 1.645) / hispanic_est END AS cv_hispanic
FROM l
"""

CENSUS_ACS_COMPARE_SQL = f"""
WITH t AS (SELECT DISTINCT geo_id2, d001 FROM (SELECT DISTINCT * FROM tract_ages) WHERE census_year = 2010),
h AS (SELECT DISTINCT geo_id2, d001 FROM (SELECT DISTINCT * FROM tract_ages_hispanic) WHERE census_year = 2010),
c AS (SELECT t.geo_id2, CASE WHEN t.d001 = 0 THEN NULL ELSE h.d001::DOUBLE / t.d001 END AS census_share
      FROM t LEFT JOIN h USING (geo_id2)),
a AS (SELECT geo_id2, CASE WHEN total_est = 0 THEN NULL ELSE hispanic_est::DOUBLE / total_est END AS acs_share
      FROM ({ACS_HISPANIC_SHARE_SQL}) WHERE survey = 'ACS_10_5YR')
SELECT coalesce(c.geo_id2, a.geo_id2) AS geo_id2, census_share, acs_share,
       100 * (acs_share - census_share) AS diff_points
FROM c FULL OUTER JOIN a ON c.geo_id2 = a.geo_id2
"""

_POP_LINES = """
WITH r AS (SELECT rtrim(line, ' ') AS l FROM county_population),
p AS (SELECT 1900 + CAST(substr(l, 1, 2) AS INTEGER) AS year, substr(l, 5, 5) AS fips,
             CAST(trim(substr(l, 10, 3)) AS INTEGER) AS age_group, CAST(trim(substr(l, 13, 2)) AS INTEGER) AS race_sex,
             CAST(trim(substr(l, 15, 2)) AS INTEGER) AS origin, CAST(trim(substr(l, 17, 7)) AS BIGINT) AS population
      FROM r WHERE length(l) = 23 AND regexp_full_match(substr(l, 1, 2), '[0-9]{2}')
        AND regexp_full_match(substr(l, 5, 5), '[0-9]{5}')
        AND regexp_full_match(trim(substr(l, 10, 3)), '[0-9]+') AND regexp_full_match(trim(substr(l, 13, 2)), '[0-9]+')
        AND regexp_full_match(trim(substr(l, 15, 2)), '[0-9]+') AND regexp_full_match(trim(substr(l, 17, 7)), '[0-9]+'))
"""

POPULATION_ESTIMATES_LOAD_SQL = _POP_LINES + "SELECT * FROM p"

_POP_TOTALS = _POP_LINES + """
, t AS (SELECT fips, year, CAST(sum(population) AS BIGINT) AS population,
               CAST(sum(CASE WHEN origin = 2 THEN population ELSE 0 END) AS BIGINT) AS hispanic FROM p GROUP BY ALL)
"""

COUNTY_POPULATION_TREND_SQL = _POP_TOTALS + """
SELECT a.fips, a.year, a.population, a.population - b.population AS prev_change,
       CASE WHEN b.population = 0 THEN NULL ELSE (a.population - b.population)::DOUBLE / b.population END AS growth
FROM t a LEFT JOIN t b ON a.fips = b.fips AND b.year = a.year - 1
"""

COUNTY_ORIGIN_SHARE_SQL = _POP_TOTALS + """
SELECT fips, year, population, hispanic,
       CASE WHEN population = 0 OR population IS NULL THEN 0
            ELSE (200 * hispanic + population) // (2 * population) END AS hispanic_perc,
       CASE WHEN population = 0 THEN NULL ELSE hispanic::DOUBLE / population END AS hispanic_share
FROM t
"""

POPULATION_GROWTH_TOP_SQL = _POP_TOTALS + """
, s AS (SELECT min(year) AS a, max(year) AS b FROM p),
g AS (SELECT f.fips, f.population AS first_population, l.population AS last_population,
             (l.population - f.population)::DOUBLE / f.population AS growth
      FROM t f JOIN t l ON f.fips = l.fips, s WHERE f.year = s.a AND l.year = s.b
        AND f.population > 0 AND l.population > 0)
SELECT CAST(row_number() OVER (ORDER BY growth DESC, fips) AS INTEGER) AS rank, fips, first_population,
       last_population, growth
FROM g ORDER BY growth DESC, fips LIMIT 10
"""

TRACT_DENSITY_SQL = f"""
WITH a AS (SELECT census_year, geo_id2, CAST({_ADULTS} AS BIGINT) AS adults FROM (SELECT DISTINCT * FROM tract_ages))
SELECT fid, vintage, geoid, adults, aland / 1000000.0 AS land_km2,
       CASE WHEN aland = 0 THEN NULL ELSE adults / (aland / 1000000.0) END AS density
FROM tract_shapes s LEFT JOIN a ON a.geo_id2 = s.geoid AND a.census_year = s.vintage
"""
