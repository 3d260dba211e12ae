"""Jobs that follow congressional districts through elections and redistricting, with the people who live in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import fitted_line, ratio
from ..operators.returns import HOUSE_OFFICE, VOTE_COLUMNS, current_tally, winner_code, with_percents
from ..sources.tables import read_table
from .census import tract_hispanic_share
from .elections import returns_of
from .overlays import adults_by_tract, district_demographics, precinct_tract_assignment, tract_point_district


def plan_sequence(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(plan year, plan) of every plan, oldest first; a state has a handful of plans."""
    plans = read_table(spark, root, "district_plans").groupBy("plan").agg(F.min("plan_year").alias("plan_year"))
    return sorted((r["plan_year"], r["plan"]) for r in plans.where(F.col("plan_year").isNotNull()).collect())


def district_timeline(spark: SparkSession, root: str, vintage: int = 2010) -> DataFrame:
    """Per election year and congressional district: the plan in force, its people, the party vote and the winner.

    The plan in force is the newest one not after the election year. People are those of the whole tracts of
    ``vintage`` that meet the district; they are null where that plan has no such district.
    """
    house = returns_of(spark, root).where(F.trim("office").rlike(HOUSE_OFFICE))
    votes = current_tally(house, ["election_year", "office"]).groupBy(
        "election_year", F.regexp_extract("office", r"([0-9]+)$", 1).cast("int").alias("district")).agg(
        *[F.sum(c).alias(c) for c in VOTE_COLUMNS])
    in_force = [F.when(F.col("election_year") >= year, F.lit(plan)) for year, plan in plan_sequence(spark, root)[::-1]]
    votes = with_percents(votes).withColumn("plan", F.coalesce(*in_force, F.lit(None).cast("string")))
    people = district_demographics(spark, root, vintage).select(
        "plan", "district", "tracts", "adults", "hispanic_adults", "hispanic_perc")
    return votes.join(people, ["plan", "district"], "left").select(
        "election_year", "district", "plan", "tracts", "adults", "hispanic_adults", "hispanic_perc", *VOTE_COLUMNS,
        "rep_perc", "dem_perc", winner_code().alias("winner"))


def district_population_moves(spark: SparkSession, root: str, vintage: int = 2010) -> DataFrame:
    """Tracts, adults and Hispanic adults by old and new district for every pair of successive plans.

    A tract counts whole in the district that holds its internal point. Tracts outside every district count as a
    district of their own (null), so each pair of plans adds up to the same people.
    """
    plans = [plan for _, plan in plan_sequence(spark, root)]
    placed = tract_point_district(spark, root, vintage).withColumn(
        "_order", F.array_position(F.array(*[F.lit(p) for p in plans]).cast("array<string>"), F.col("plan")))
    # One row per plan for each tract.
    later = Window.partitionBy("fid").orderBy("_order")
    moves = placed.select("geoid", "vintage", F.col("plan").alias("old_plan"), F.lead("plan").over(later).alias("new_plan"),
                          F.col("district").alias("old_district"), F.lead("district").over(later).alias("new_district"))
    moves = moves.where(F.col("new_plan").isNotNull())
    for table, name in (("tract_ages", "adults"), ("tract_ages_hispanic", "hispanic_adults")):
        moves = moves.join(adults_by_tract(spark, root, table, name), ["vintage", "geoid"], "left")
    sums = moves.groupBy("old_plan", "new_plan", "old_district", "new_district").agg(
        F.count("*").alias("tracts"), *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                                        for c in ("adults", "hispanic_adults")])
    old = Window.partitionBy("old_plan", "new_plan", "old_district")
    return sums.withColumn("adults_share", ratio(F.col("adults"), F.sum("adults").over(old)))


def vote_polarization(spark: SparkSession, root: str, vintage: int = 2020) -> DataFrame:
    """Per contest, the Democratic share of the major-party vote expected of Hispanic and of other voters.

    A line is fitted through the precincts: their Democratic share over the Hispanic share of adults in their tract,
    weighted by votes. Its ends, at no and at only Hispanic adults, are the two estimates; they can leave 0 to 1.
    """
    tract = precinct_tract_assignment(spark, root, vintage).groupBy("cntyvtd").agg(F.min_by("geoid", "fid").alias("geoid"))
    share = tract_hispanic_share(spark, root).where(F.col("census_year") == vintage).groupBy(
        F.col("geo_id2").alias("geoid")).agg(F.max("hispanic_share").alias("h"))
    places = tract.join(share, "geoid").where(F.col("h").isNotNull()).select("cntyvtd", "h")
    votes = current_tally(returns_of(spark, root), ["election_year", "office", "cntyvtd"], whole=True).withColumn(
        "n", F.col("rep_votes") + F.col("dem_votes"))
    known = votes.join(places, "cntyvtd", "left").withColumn("used", F.col("h").isNotNull() & (F.col("n") > 0))
    used = known.select("election_year", "office", *[F.when(F.col("used"), c).alias(n) for n, c in (
        ("n", F.col("n")), ("h", F.col("h")), ("y", F.try_divide(F.col("dem_votes"), F.col("n"))))])
    fits = used.groupBy("election_year", "office").agg(
        F.count("n").alias("precincts"), F.coalesce(F.sum("n"), F.lit(0)).alias("votes"), fitted_line("h", "y", "n").alias("line"))
    return fits.select("election_year", "office", "precincts", "votes", F.col("line.intercept").alias("dem_other"),
                       (F.col("line.intercept") + F.col("line.slope")).alias("dem_hispanic"), F.col("line.r2").alias("r2"))
