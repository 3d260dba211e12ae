"""Census inputs: sex-by-age tables, the survey download and the fixed-width county estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import digits_or_null
from .tables import read_table

# Sex-by-age cells: d001 total, d002 male total, d026 female total; d003-d006 and d027-d030 are
# under 18, d007-d025 and d031-d049 are 18 and over.
ADULT_CELLS = [f"d{i:03d}" for i in list(range(7, 26)) + list(range(31, 50))]
CHILD_CELLS = [f"d{i:03d}" for i in list(range(3, 7)) + list(range(27, 31))]
MALE_AGE_CELLS = [f"d{i:03d}" for i in range(3, 26)]
FEMALE_AGE_CELLS = [f"d{i:03d}" for i in range(27, 50)]
ALL_CELLS = [f"d{i:03d}" for i in range(1, 50)]

AGE_TABLES = {"P12": "tract_ages", "P12H": "tract_ages_hispanic"}

# Survey download cells in output order: estimate then margin of total, not Hispanic and Hispanic.
ACS_CELLS = [
    ("hd01_vd01", "total_est"),
    ("hd02_vd01", "total_moe"),
    ("hd01_vd02", "not_hispanic_est"),
    ("hd02_vd02", "not_hispanic_moe"),
    ("hd01_vd03", "hispanic_est"),
    ("hd02_vd03", "hispanic_moe"),
]


def cell_sum(cells: list[str]) -> Column:
    """Row-wise sum of count cells; null when any cell is null."""
    total = F.col(cells[0])
    for c in cells[1:]:
        total = total + F.col(c)
    return total.cast("long")


def age_rows(spark: SparkSession, root: str, table: str = "tract_ages") -> DataFrame:
    """Distinct rows of a sex-by-age table (copies are removed once, before any sum)."""
    return read_table(spark, root, table).distinct()


def county_code(geo_id2="geo_id2") -> Column:
    """Three-digit county code: characters 3-5 of the 11-character tract id."""
    return F.substring(F.col(geo_id2), 3, 3)


def acs_typed(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows with numeric cells plus ``is_data``: label rows have a non-numeric id."""
    raw = read_table(spark, root, "acs_extract")
    gid = F.trim("geo_id2")
    return raw.select(
        "survey", gid.alias("geo_id2"), "geo_display_label",
        *[digits_or_null(src).alias(dst) for src, dst in ACS_CELLS],
        F.coalesce(gid.rlike(r"^[0-9]+$"), F.lit(False)).alias("is_data"),
    )


def acs_extract_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed survey rows; label rows are set aside, annotations become null, repeats stay."""
    return acs_typed(spark, root).where("is_data").drop("is_data")


def acs_rejected(spark: SparkSession, root: str) -> DataFrame:
    """The label and malformed rows that the load sets aside."""
    return acs_typed(spark, root).where(~F.col("is_data")).drop("is_data")


def _all_digits(t: Column) -> Column:
    """Non-empty and made of ASCII digits only (cheaper than a regular expression per row)."""
    return (F.length(t) > 0) & (F.translate(t, "0123456789", "") == "")


def _int_field(line: Column, start: int, length: int) -> Column:
    t = F.trim(F.substring(line, start, length))
    return F.when(_all_digits(t), t.cast("long"))


def population_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-width county estimate lines split into fields, with ``ok`` false for lines that fail."""
    raw = read_table(spark, root, "county_population")
    df = raw.select(F.rtrim("line").alias("_l"))
    yy = F.substring("_l", 1, 2)
    fields = {
        "year": F.when(_all_digits(yy) & (F.length(yy) == 2), F.lit(1900) + yy.cast("int")).cast("int"),
        "fips": F.substring("_l", 5, 5),
        "age_group": _int_field(F.col("_l"), 10, 3).cast("int"),
        "race_sex": _int_field(F.col("_l"), 13, 2).cast("int"),
        "origin": _int_field(F.col("_l"), 15, 2).cast("int"),
        "population": _int_field(F.col("_l"), 17, 7),
    }
    df = df.select("_l", *[c.alias(n) for n, c in fields.items()])
    ok = (F.length("_l") == 23) & _all_digits(F.col("fips")) & (F.length("fips") == 5)
    for n in ("year", "age_group", "race_sex", "origin", "population"):
        ok = ok & F.col(n).isNotNull()
    return df.withColumn("ok", F.coalesce(ok, F.lit(False)))


def population_estimates_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the yearly county population estimates; lines that fail to parse are set aside."""
    return population_parsed(spark, root).where("ok").select("year", "fips", "age_group", "race_sex", "origin",
                                                             "population")


def population_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Estimate lines that fail to parse."""
    return population_parsed(spark, root).where(~F.col("ok")).select(F.col("_l").alias("line"))
