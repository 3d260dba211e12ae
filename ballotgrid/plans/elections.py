"""Election jobs over raw precinct returns.

Each job reads ``vote_returns`` with its declared schema, keeps the current
report of every result (latest ``report_ts``, identical rows once, office
trimmed) and tallies it.  Every function takes ``(spark, root, ...)`` where
``root`` is the folder holding the tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import ratio, whole_percent
from ..operators.returns import (
    HOUSE_OFFICE,
    PRECINCT_CONTEST,
    RESULT_KEY,
    VOTE_COLUMNS,
    by_precinct_contest,
    candidate_votes,
    current_reports,
    current_tally,
    filter_contest,
    latest_votes,
    ranked_candidates,
    report_tallies,
    tally,
    top_office_rows,
    winner_code,
    with_percents,
)
from ..sources.tables import read_table

SHARE_COLUMNS = ["election_year", "cntyvtd", "total_votes", "rep_votes", "dem_votes", "rep_perc", "dem_perc"]


def returns_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vote_returns")


def contest_returns(spark: SparkSession, root: str, office: str) -> DataFrame:
    """Raw rows of one contest.  The ``contains`` test is a superset of the trimmed
    equality that Parquet can evaluate in the scan, so most row groups' rows are
    dropped before any expression runs."""
    raw = returns_of(spark, root).where(F.col("office").contains(office.strip()))
    return filter_contest(raw, office)


def current_contest(spark: SparkSession, root: str, office: str) -> DataFrame:
    return current_reports(contest_returns(spark, root, office))


def all_current(spark: SparkSession, root: str) -> DataFrame:
    return current_reports(returns_of(spark, root))


# --------------------------------------------------------------------------- precinct level


def precinct_results(spark: SparkSession, root: str, office: str = "U.S. Rep 27") -> DataFrame:
    """Per year and precinct: total, Republican and Democratic votes and whole-number party percents."""
    tallies = current_tally(contest_returns(spark, root, office), ["election_year", "cntyvtd"])
    return with_percents(tallies).select(*SHARE_COLUMNS)


def precinct_winner(spark: SparkSession, root: str, office: str = "U.S. Rep 27") -> DataFrame:
    """Per year and precinct: the major party with more votes, 'TIE', or null with no votes."""
    tallies = current_tally(contest_returns(spark, root, office), ["election_year", "cntyvtd"])
    return tallies.select("election_year", "cntyvtd", "total_votes", "rep_votes", "dem_votes",
                          winner_code().alias("winner"))


def all_contest_results(spark: SparkSession, root: str) -> DataFrame:
    """Precinct results of every contest and year in one job, with percents and winner."""
    tallies = current_tally(returns_of(spark, root), ["election_year", "office", "cntyvtd"], whole=True)
    return with_percents(tallies).select(
        "election_year", "office", "cntyvtd", "total_votes", "rep_votes", "dem_votes", "rep_perc", "dem_perc",
        winner_code().alias("winner"),
    )


def precinct_party_votes(spark: SparkSession, root: str) -> DataFrame:
    """Current votes per year, contest, precinct and party, with the party's share of the precinct's contest."""
    grouped = all_current(spark, root).groupBy("election_year", "office", "cntyvtd", "party").agg(
        F.sum(F.coalesce("votes", F.lit(0))).cast("long").alias("votes")
    )
    total = F.sum("votes").over(Window.partitionBy("election_year", "office", "cntyvtd"))
    return grouped.select("election_year", "office", "cntyvtd", "party", "votes",
                          ratio(F.col("votes"), total).alias("share"))


def contest_rows(spark: SparkSession, root: str, office: str = "U.S. Rep 27") -> DataFrame:
    """All raw rows of one contest for every year: repeats and corrections kept, values unchanged."""
    return contest_returns(spark, root, office)


def precinct_swing(spark: SparkSession, root: str, office: str = "President") -> DataFrame:
    """Change in a precinct's Republican share since the previous election of the same office."""
    t = current_tally(contest_returns(spark, root, office), ["election_year", "cntyvtd"]).select(
        "election_year", "cntyvtd", ratio("rep_votes", "total_votes").alias("rep_share")
    )
    # One row per election of the office; the previous year comes from a partitioned window.
    years = (
        contest_returns(spark, root, office).select(F.trim("office").alias("office"), "election_year").distinct()
        .withColumn("prev_year", F.lag("election_year").over(Window.partitionBy("office").orderBy("election_year")))
        .where(F.col("prev_year").isNotNull())
        .select("election_year", "prev_year")
    )
    cur = t.join(F.broadcast(years), "election_year")
    prev = t.select(F.col("election_year").alias("prev_year"), "cntyvtd", F.col("rep_share").alias("prev_rep_share"))
    joined = cur.join(prev, ["prev_year", "cntyvtd"])
    return joined.select(
        "cntyvtd", "election_year", "prev_year", "rep_share", "prev_rep_share",
        (F.col("rep_share") - F.col("prev_rep_share")).alias("swing"),
    )


def closest_precincts(spark: SparkSession, root: str, office: str = "U.S. Rep 27", k: int = 10) -> DataFrame:
    """Per year, the k precincts with the narrowest gap between the two major parties."""
    t = current_tally(contest_returns(spark, root, office), ["election_year", "cntyvtd"]).where(F.col("total_votes") > 0)
    t = t.withColumn("margin", F.abs(F.col("rep_votes") - F.col("dem_votes")))
    w = Window.partitionBy("election_year").orderBy(F.col("margin").asc(), F.col("total_votes").desc(),
                                                    F.col("cntyvtd").asc())
    # row_number with a limit filter is planned as a per-partition group limit before the shuffle.
    ranked = t.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("election_year", "rank", "cntyvtd", "margin", "total_votes", "rep_votes", "dem_votes")


def _house(current: DataFrame) -> DataFrame:
    return current.where(F.col("office").rlike(HOUSE_OFFICE))


def split_ticket_precincts(spark: SparkSession, root: str) -> DataFrame:
    """Precincts where one major party won the top of the ticket and the other the house race."""
    cur = all_current(spark, root)
    rd = {"r": F.sum(F.when(F.col("party") == "R", F.coalesce("votes", F.lit(0))).otherwise(0)),
          "d": F.sum(F.when(F.col("party") == "D", F.coalesce("votes", F.lit(0))).otherwise(0))}

    def winner(df, keys, name):
        g = df.groupBy(*keys).agg(rd["r"].alias("r"), rd["d"].alias("d"))
        return g.select(*keys, F.when(F.col("r") > F.col("d"), "R").when(F.col("d") > F.col("r"), "D").alias(name))

    top = winner(top_office_rows(cur), ["election_year", "cntyvtd"], "top_winner")
    house = winner(_house(cur).withColumnRenamed("office", "house_office"),
                   ["election_year", "cntyvtd", "house_office"], "house_winner")
    j = top.join(house, ["election_year", "cntyvtd"])
    j = j.where(F.col("top_winner").isNotNull() & F.col("house_winner").isNotNull()
                & (F.col("top_winner") != F.col("house_winner")))
    return j.select("election_year", "cntyvtd", "house_office", "top_winner", "house_winner")


def rolloff(spark: SparkSession, root: str) -> DataFrame:
    """Per precinct and year, the share of top-of-ticket voters who skipped the house contests."""
    cur = all_current(spark, root)
    v = F.coalesce("votes", F.lit(0))
    top = top_office_rows(cur).groupBy("election_year", "cntyvtd").agg(F.sum(v).cast("long").alias("top_votes"))
    house = _house(cur).groupBy("election_year", "cntyvtd").agg(F.sum(v).cast("long").alias("house_votes"))
    j = top.join(house, ["election_year", "cntyvtd"], "left").fillna(0, ["house_votes"])
    return j.select("election_year", "cntyvtd", "top_votes", "house_votes",
                    F.when(F.col("top_votes") != 0, 1 - F.col("house_votes") / F.col("top_votes")).alias("rolloff"))


def precinct_turnout(spark: SparkSession, root: str) -> DataFrame:
    """Top-of-ticket votes as a share of each precinct's published voting-age population."""
    cur = all_current(spark, root)
    votes = top_office_rows(cur).groupBy("election_year", "cntyvtd").agg(
        F.sum(F.coalesce("votes", F.lit(0))).cast("long").alias("votes"))
    vap = read_table(spark, root, "vtd_shapes").groupBy("cntyvtd").agg(F.sum("vap_estimate").cast("long").alias("vap"))
    j = votes.join(vap, "cntyvtd", "left")
    return j.select("election_year", "cntyvtd", "votes", "vap", ratio("votes", "vap").alias("turnout"))


# --------------------------------------------------------------------------- county and contest level


def county_results(spark: SparkSession, root: str, office: str = "President") -> DataFrame:
    """Per year and county code: precincts, party votes and whole-number percents of one contest."""
    per_precinct = tally(current_contest(spark, root, office), ["election_year", "fips", "cntyvtd"])
    t = per_precinct.groupBy("election_year", "fips").agg(
        F.count("*").alias("precincts"),
        F.sum("total_votes").cast("long").alias("total_votes"),
        F.sum("rep_votes").cast("long").alias("rep_votes"),
        F.sum("dem_votes").cast("long").alias("dem_votes"),
    )
    return with_percents(t).select("election_year", "fips", "precincts", "total_votes", "rep_votes", "dem_votes",
                                   "rep_perc", "dem_perc")


def with_first_of_precinct(results: DataFrame) -> DataFrame:
    """Adds ``_first``: 1 for one result of each precinct's contest, else 0, so that a sum counts precincts."""
    w = Window.partitionBy(*PRECINCT_CONTEST).orderBy("candidate")
    first = (F.row_number().over(w) == 1) & F.col("cntyvtd").isNotNull()
    return results.withColumn("_first", first.cast("long"))


def contest_totals(spark: SparkSession, root: str) -> DataFrame:
    """Statewide size and party split of every contest in every year."""
    per = current_tally(returns_of(spark, root), ["election_year", "office", "cntyvtd", "candidate"], whole=True)
    g = with_first_of_precinct(per).groupBy("election_year", "office").agg(
        F.sum("_first").alias("precincts"),
        F.countDistinct("candidate").alias("candidates"),
        F.sum("total_votes").cast("long").alias("total_votes"),
        F.sum("rep_votes").cast("long").alias("rep_votes"),
        F.sum("dem_votes").cast("long").alias("dem_votes"),
    )
    return g.withColumn("other_votes", F.col("total_votes") - F.col("rep_votes") - F.col("dem_votes"))


def contest_winners(spark: SparkSession, root: str) -> DataFrame:
    """Winner, party, votes, share and margin of every contest in every year."""
    keys = ["election_year", "office"]
    ranked = ranked_candidates(candidate_votes(all_current(spark, root), keys), keys)
    w = Window.partitionBy(*keys)
    ordered = w.orderBy(F.col("votes").desc(), F.col("candidate").asc())
    ranked = ranked.withColumn("_all", F.sum("votes").over(w)).withColumn("_next", F.lead("votes").over(ordered))
    top = ranked.where(F.col("_rank") == 1)
    return top.select(
        *keys, F.col("candidate").alias("winner"), "party", "votes",
        ratio("votes", "_all").alias("share"),
        (F.col("votes") - F.coalesce(F.col("_next"), F.lit(0))).cast("long").alias("margin"),
    )


def uncontested_contests(spark: SparkSession, root: str) -> DataFrame:
    """Contests whose rows name exactly one candidate."""
    keys = ["election_year", "office"]
    cur = all_current(spark, root)
    per = cur.groupBy(*keys, "candidate", "cntyvtd").agg(
        F.sum(F.coalesce("votes", F.lit(0))).alias("v"),
        F.max_by("party", F.when(F.col("party").isNotNull(), F.struct(F.coalesce("votes", F.lit(0)), "party")))
        .alias("party"),
    )
    g = with_first_of_precinct(per).groupBy(*keys).agg(
        F.countDistinct("candidate").alias("_n"),
        F.min("candidate").alias("candidate"),
        F.max_by("party", F.when(F.col("party").isNotNull(), F.struct("v", "party"))).alias("party"),
        F.sum("v").cast("long").alias("votes"),
        F.sum("_first").alias("precincts"),
    )
    return g.where(F.col("_n") == 1).select(*keys, "candidate", "party", "votes", "precincts")


def congressional_district_results(spark: SparkSession, root: str) -> DataFrame:
    """Per year and congressional district: party votes, percents and the winning candidate."""
    house = _house(all_current(spark, root)).withColumn(
        "district", F.regexp_extract("office", r"([0-9]+)$", 1).cast("int"))
    keys = ["election_year", "district"]
    totals = with_percents(tally(house, keys))
    ranked = ranked_candidates(candidate_votes(house, keys), keys).where(F.col("_rank") == 1).select(
        *keys, F.col("candidate").alias("winner"), F.col("party").alias("winner_party"))
    return totals.join(ranked, keys, "left").select(
        "election_year", "district", "total_votes", "rep_votes", "dem_votes", "rep_perc", "dem_perc", "winner",
        "winner_party")


def incumbent_share(spark: SparkSession, root: str) -> DataFrame:
    """Incumbents' vote share in every contest that has one, and whether an incumbent won."""
    keys = ["election_year", "office"]
    cur = all_current(spark, root)
    cands = cur.groupBy(*keys, "candidate").agg(
        F.sum(F.coalesce("votes", F.lit(0))).cast("long").alias("votes"),
        F.max(F.col("incumbent") == "Y").alias("is_inc"),
    )
    g = cands.groupBy(*keys).agg(
        F.sum(F.when(F.col("is_inc"), F.col("votes")).otherwise(0)).cast("long").alias("incumbent_votes"),
        F.sum("votes").cast("long").alias("total_votes"),
        F.max(F.when(F.col("is_inc"), F.col("votes"))).alias("_inc_best"),
        F.max("votes").alias("_best"),
        F.max("is_inc").alias("_has"),
    )
    return g.where(F.col("_has")).select(
        *keys, "incumbent_votes", "total_votes", ratio("incumbent_votes", "total_votes").alias("share"),
        (F.col("_inc_best") == F.col("_best")).alias("incumbent_won"),
    )


def correction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per year and county code: results, corrected results, net vote change and delay of corrections."""
    rows = by_precinct_contest(returns_of(spark, root)).dropDuplicates()
    key = ["election_year", "fips", "cntyvtd", "office", "candidate"]
    v = F.coalesce("votes", F.lit(0))
    by_time = rows.groupBy(*key, "report_ts").agg(F.sum(v).alias("_v"))
    # min_by and max_by skip null report times, as the first and last report do.
    per = by_time.groupBy(*key).agg(
        F.count("report_ts").alias("_times"),
        F.coalesce(F.min_by("_v", "report_ts"), F.lit(0)).alias("_first_votes"),
        F.coalesce(F.max_by("_v", "report_ts"), F.lit(0)).alias("_last_votes"),
        F.min("report_ts").alias("_first_ts"),
        F.max("report_ts").alias("_last_ts"),
    )
    corrected = F.col("_times") >= 2
    delay = F.expr("timestampdiff(DAY, _first_ts, _last_ts)")
    return per.groupBy("election_year", "fips").agg(
        F.count("*").alias("results"),
        F.sum(F.when(corrected, 1).otherwise(0)).cast("long").alias("corrected"),
        F.sum(F.when(corrected, F.col("_last_votes") - F.col("_first_votes")).otherwise(0)).cast("long")
        .alias("net_change"),
        F.max("_last_ts").alias("last_report"),
        F.max(F.when(corrected, delay)).cast("int").alias("max_delay_days"),
    )


def count_progress(spark: SparkSession, root: str) -> DataFrame:
    """Votes, leading party and precincts reported of every contest, as known at the end of each hour with a report.

    Every result adds its change since its own last report to the hour of the new one; running sums of these changes
    are the counts. Corrections can be negative.
    """
    contest = ["election_year", "office"]
    hourly = report_tallies(returns_of(spark, root), whole=True).groupBy(
        *RESULT_KEY, F.date_trunc("hour", "report_ts").cast("timestamp_ntz").alias("hour")).agg(
        *latest_votes())
    # A result has one row per hour here, however often it was reported.
    result = Window.partitionBy(*RESULT_KEY).orderBy("hour")
    changes = hourly.select(*contest, "cntyvtd", "hour", *[
        (F.col(c) - F.coalesce(F.lag(c).over(result), F.lit(0))).alias(c) for c in VOTE_COLUMNS])
    per_precinct = changes.groupBy(*contest, "cntyvtd", "hour").agg(*[F.sum(c).alias(c) for c in VOTE_COLUMNS])
    first = F.lag("hour").over(Window.partitionBy(*contest, "cntyvtd").orderBy("hour")).isNull()
    per_hour = per_precinct.withColumn("precincts", first.cast("long")).groupBy(*contest, "hour").agg(
        *[F.sum(c).alias(c) for c in [*VOTE_COLUMNS, "precincts"]])
    so_far = Window.partitionBy(*contest).orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = per_hour.select(
        *contest, "hour", *[F.sum(c).over(so_far).cast("long").alias(c) for c in [*VOTE_COLUMNS, "precincts"]],
        F.sum("precincts").over(Window.partitionBy(*contest)).alias("_all"))
    return counts.select(*contest, "hour", *VOTE_COLUMNS, winner_code().alias("leader"), "precincts",
                         ratio("precincts", "_all").alias("precincts_share"))


def approx_precinct_counts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct precincts per year and county from HyperLogLog++ sketches, with exact row counts."""
    return returns_of(spark, root).groupBy("election_year", "fips").agg(
        F.approx_count_distinct("cntyvtd", rsd).cast("double").alias("precincts"),
        F.count("*").alias("n_rows"),
    )


def approx_vote_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of precinct top-of-ticket votes per year (Greenwald-Khanna summaries)."""
    per = top_office_rows(all_current(spark, root)).groupBy("election_year", "cntyvtd").agg(
        F.sum(F.coalesce("votes", F.lit(0))).cast("long").alias("v"))
    qs = F.percentile_approx("v", [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    g = per.groupBy("election_year").agg(F.count("*").alias("n"), qs.alias("q"))
    return g.select("election_year", "n", *[F.col("q")[i].cast("long").alias(n)
                                          for i, n in enumerate(["q10", "q25", "q50", "q75", "q90"])])


# --------------------------------------------------------------------------- reference SQL (DuckDB dialect)

CURRENT_REPORTS_SQL = """
WITH t AS (
  SELECT election_year, report_ts, county, fips, vtd, cntyvtd, trim(office) AS office, candidate, party,
         incumbent, votes
  FROM vote_returns),
m AS (SELECT *, max(report_ts) OVER (PARTITION BY election_year, cntyvtd, office, candidate) AS mx FROM t),
cur AS (SELECT DISTINCT election_year, report_ts, county, fips, vtd, cntyvtd, office, candidate, party,
               incumbent, votes FROM m WHERE report_ts = mx)
"""

PRECINCT_RESULTS_SQL = CURRENT_REPORTS_SQL + """
, g AS (
  SELECT election_year, cntyvtd,
         CAST(sum(coalesce(votes, 0)) AS BIGINT) AS total_votes,
         CAST(sum(CASE WHEN party = 'R' THEN coalesce(votes, 0) ELSE 0 END) AS BIGINT) AS rep_votes,
         CAST(sum(CASE WHEN party = 'D' THEN coalesce(votes, 0) ELSE 0 END) AS BIGINT) AS dem_votes
  FROM cur WHERE office = 'U.S. Rep 27' GROUP BY election_year, cntyvtd)
SELECT election_year, cntyvtd, total_votes, rep_votes, dem_votes,
       CASE WHEN total_votes = 0 THEN 0 ELSE (200 * rep_votes + total_votes) // (2 * total_votes) END AS rep_perc,
       CASE WHEN total_votes = 0 THEN 0 ELSE (200 * dem_votes + total_votes) // (2 * total_votes) END AS dem_perc
FROM g
"""

PRECINCT_WINNER_SQL = CURRENT_REPORTS_SQL + """
, g AS (
  SELECT election_year, cntyvtd,
         CAST(sum(coalesce(votes, 0)) AS BIGINT) AS total_votes,
         CAST(sum(CASE WHEN party = 'R' THEN coalesce(votes, 0) ELSE 0 END) AS BIGINT) AS rep_votes,
         CAST(sum(CASE WHEN party = 'D' THEN coalesce(votes, 0) ELSE 0 END) AS BIGINT) AS dem_votes
  FROM cur WHERE office = 'U.S. Rep 27' GROUP BY election_year, cntyvtd)
SELECT election_year, cntyvtd, total_votes, rep_votes, dem_votes,
       CASE WHEN rep_votes > dem_votes THEN 'R' WHEN dem_votes > rep_votes THEN 'D'
            WHEN total_votes = 0 THEN NULL ELSE 'TIE' END AS winner
FROM g
"""

COUNTY_RESULTS_SQL = CURRENT_REPORTS_SQL + """
, g AS (
  SELECT election_year, fips, count(DISTINCT cntyvtd) AS precincts,
         CAST(sum(coalesce(votes, 0)) AS BIGINT) AS total_votes,
         CAST(sum(CASE WHEN party = 'R' THEN coalesce(votes, 0) ELSE 0 END) AS BIGINT) AS rep_votes,
         CAST(sum(CASE WHEN party = 'D' THEN coalesce(votes, 0) ELSE 0 END) AS BIGINT) AS dem_votes
  FROM cur WHERE office = 'President' GROUP BY election_year, fips)
SELECT election_year, fips, precincts, total_votes, rep_votes, dem_votes,
       CASE WHEN total_votes = 0 THEN 0 ELSE (200 * rep_votes + total_votes) // (2 * total_votes) END AS rep_perc,
       CASE WHEN total_votes = 0 THEN 0 ELSE (200 * dem_votes + total_votes) // (2 * total_votes) END AS dem_perc
FROM g
"""

CONTEST_TOTALS_SQL = CURRENT_REPORTS_SQL + """
SELECT election_year, office, count(DISTINCT cntyvtd) AS precincts, count(DISTINCT candidate) AS candidates,
       CAST(sum(coalesce(votes, 0)) AS BIGINT) AS total_votes,
       CAST(sum(CASE WHEN party = 'R' THEN coalesce(votes, 0) ELSE 0 END) AS BIGINT) AS rep_votes,
       CAST(sum(CASE WHEN party = 'D' THEN coalesce(votes, 0) ELSE 0 END) AS BIGINT) AS dem_votes,
       CAST(sum(CASE WHEN party IS NULL OR party NOT IN ('R', 'D') THEN coalesce(votes, 0) ELSE 0 END) AS BIGINT)
         AS other_votes
FROM cur GROUP BY election_year, office
"""

CONTEST_WINNERS_SQL = CURRENT_REPORTS_SQL + """
, c AS (SELECT election_year, office, candidate, CAST(sum(coalesce(votes, 0)) AS BIGINT) AS votes,
               arg_max(party, CASE WHEN party IS NOT NULL THEN (coalesce(votes, 0), party) END) AS party
        FROM cur GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY election_year, office ORDER BY votes DESC, candidate) AS rk,
             sum(votes) OVER (PARTITION BY election_year, office) AS allv,
             lead(votes) OVER (PARTITION BY election_year, office ORDER BY votes DESC, candidate) AS nxt
      FROM c)
SELECT election_year, office, candidate AS winner, party, votes,
       CASE WHEN allv = 0 THEN NULL ELSE votes::DOUBLE / allv END AS share,
       CAST(votes - coalesce(nxt, 0) AS BIGINT) AS margin
FROM r WHERE rk = 1
"""

UNCONTESTED_CONTESTS_SQL = CURRENT_REPORTS_SQL + """
SELECT election_year, office, min(candidate) AS candidate,
       arg_max(party, CASE WHEN party IS NOT NULL THEN (coalesce(votes, 0), party) END) AS party,
       CAST(sum(coalesce(votes, 0)) AS BIGINT) AS votes, count(DISTINCT cntyvtd) AS precincts
FROM cur GROUP BY election_year, office HAVING count(DISTINCT candidate) = 1
"""

PRECINCT_PARTY_VOTES_SQL = CURRENT_REPORTS_SQL + """
, g AS (SELECT election_year, office, cntyvtd, party, CAST(sum(coalesce(votes, 0)) AS BIGINT) AS votes
        FROM cur GROUP BY ALL)
SELECT *, CASE WHEN sum(votes) OVER w = 0 THEN NULL ELSE votes::DOUBLE / sum(votes) OVER w END AS share
FROM g WINDOW w AS (PARTITION BY election_year, office, cntyvtd)
"""

CONTEST_ROWS_SQL = """
SELECT * FROM vote_returns WHERE trim(office) = 'U.S. Rep 27'
"""

ALL_CONTEST_RESULTS_SQL = CURRENT_REPORTS_SQL + """
, g AS (
  SELECT election_year, office, cntyvtd,
         CAST(sum(coalesce(votes, 0)) AS BIGINT) AS total_votes,
         CAST(sum(CASE WHEN party = 'R' THEN coalesce(votes, 0) ELSE 0 END) AS BIGINT) AS rep_votes,
         CAST(sum(CASE WHEN party = 'D' THEN coalesce(votes, 0) ELSE 0 END) AS BIGINT) AS dem_votes
  FROM cur GROUP BY ALL)
SELECT *,
       CASE WHEN total_votes = 0 THEN 0 ELSE (200 * rep_votes + total_votes) // (2 * total_votes) END AS rep_perc,
       CASE WHEN total_votes = 0 THEN 0 ELSE (200 * dem_votes + total_votes) // (2 * total_votes) END AS dem_perc,
       CASE WHEN rep_votes > dem_votes THEN 'R' WHEN dem_votes > rep_votes THEN 'D'
            WHEN total_votes = 0 THEN NULL ELSE 'TIE' END AS winner
FROM g
"""

TOP_OFFICE_SQL = """
, py AS (SELECT DISTINCT election_year FROM cur WHERE office = 'President'),
top AS (SELECT cur.* FROM cur LEFT JOIN py USING (election_year)
        WHERE (py.election_year IS NOT NULL AND office = 'President')
           OR (py.election_year IS NULL AND office = 'Governor'))
"""

ROLLOFF_SQL = CURRENT_REPORTS_SQL + TOP_OFFICE_SQL + """
, tt AS (SELECT election_year, cntyvtd, CAST(sum(coalesce(votes, 0)) AS BIGINT) AS top_votes FROM top GROUP BY ALL),
h AS (SELECT election_year, cntyvtd, CAST(sum(coalesce(votes, 0)) AS BIGINT) AS house_votes FROM cur
      WHERE regexp_full_match(office, 'U\\.S\\. Rep [0-9]+') GROUP BY ALL)
SELECT tt.election_year, tt.cntyvtd, top_votes, coalesce(house_votes, 0) AS house_votes,
       CASE WHEN top_votes = 0 THEN NULL ELSE 1 - coalesce(house_votes, 0)::DOUBLE / top_votes END AS rolloff
FROM tt LEFT JOIN h USING (election_year, cntyvtd)
"""

SPLIT_TICKET_PRECINCTS_SQL = CURRENT_REPORTS_SQL + TOP_OFFICE_SQL + """
, tt AS (SELECT election_year, cntyvtd,
               sum(CASE WHEN party = 'R' THEN coalesce(votes, 0) ELSE 0 END) AS r,
               sum(CASE WHEN party = 'D' THEN coalesce(votes, 0) ELSE 0 END) AS d FROM top GROUP BY ALL),
h AS (SELECT election_year, cntyvtd, office AS house_office,
             sum(CASE WHEN party = 'R' THEN coalesce(votes, 0) ELSE 0 END) AS r,
             sum(CASE WHEN party = 'D' THEN coalesce(votes, 0) ELSE 0 END) AS d FROM cur
      WHERE regexp_full_match(office, 'U\\.S\\. Rep [0-9]+') GROUP BY ALL),
j AS (SELECT t.election_year, t.cntyvtd, house_office,
             CASE WHEN t.r > t.d THEN 'R' WHEN t.d > t.r THEN 'D' END AS top_winner,
             CASE WHEN h.r > h.d THEN 'R' WHEN h.d > h.r THEN 'D' END AS house_winner
      FROM tt AS t JOIN h USING (election_year, cntyvtd))
SELECT * FROM j WHERE top_winner IS NOT NULL AND house_winner IS NOT NULL AND top_winner <> house_winner
"""

PRECINCT_TURNOUT_SQL = CURRENT_REPORTS_SQL + TOP_OFFICE_SQL + """
, tt AS (SELECT election_year, cntyvtd, CAST(sum(coalesce(votes, 0)) AS BIGINT) AS votes FROM top GROUP BY ALL),
v AS (SELECT cntyvtd, CAST(sum(vap_estimate) AS BIGINT) AS vap FROM vtd_shapes GROUP BY ALL)
SELECT election_year, cntyvtd, votes, vap, CASE WHEN vap = 0 THEN NULL ELSE votes::DOUBLE / vap END AS turnout
FROM tt LEFT JOIN v USING (cntyvtd)
"""

CLOSEST_PRECINCTS_SQL = CURRENT_REPORTS_SQL + """
, g AS (
  SELECT election_year, cntyvtd,
         CAST(sum(coalesce(votes, 0)) AS BIGINT) AS total_votes,
         CAST(sum(CASE WHEN party = 'R' THEN coalesce(votes, 0) ELSE 0 END) AS BIGINT) AS rep_votes,
         CAST(sum(CASE WHEN party = 'D' THEN coalesce(votes, 0) ELSE 0 END) AS BIGINT) AS dem_votes
  FROM cur WHERE office = 'U.S. Rep 27' GROUP BY election_year, cntyvtd),
r AS (SELECT *, abs(rep_votes - dem_votes) AS margin,
             row_number() OVER (PARTITION BY election_year
                                ORDER BY abs(rep_votes - dem_votes), total_votes DESC, cntyvtd) AS rank
      FROM g WHERE total_votes > 0)
SELECT election_year, CAST(rank AS INTEGER) AS rank, cntyvtd, margin, total_votes, rep_votes, dem_votes
FROM r WHERE rank <= 10
"""

PRECINCT_SWING_SQL = CURRENT_REPORTS_SQL + """
, g AS (
  SELECT election_year, cntyvtd,
         CASE WHEN sum(coalesce(votes, 0)) = 0 THEN NULL
              ELSE sum(CASE WHEN party = 'R' THEN coalesce(votes, 0) ELSE 0 END)::DOUBLE / sum(coalesce(votes, 0))
         END AS rep_share
  FROM cur WHERE office = 'President' GROUP BY election_year, cntyvtd),
y AS (SELECT election_year, lag(election_year) OVER (ORDER BY election_year) AS prev_year
      FROM (SELECT DISTINCT election_year FROM vote_returns WHERE trim(office) = 'President'))
SELECT a.cntyvtd, a.election_year, y.prev_year, a.rep_share, b.rep_share AS prev_rep_share,
       a.rep_share - b.rep_share AS swing
FROM g a JOIN y ON a.election_year = y.election_year
JOIN g b ON b.election_year = y.prev_year AND b.cntyvtd = a.cntyvtd
"""

INCUMBENT_SHARE_SQL = CURRENT_REPORTS_SQL + """
, c AS (SELECT election_year, office, candidate, CAST(sum(coalesce(votes, 0)) AS BIGINT) AS votes,
               bool_or(incumbent = 'Y') AS inc FROM cur GROUP BY ALL)
SELECT election_year, office,
       CAST(sum(CASE WHEN inc THEN votes ELSE 0 END) AS BIGINT) AS incumbent_votes,
       CAST(sum(votes) AS BIGINT) AS total_votes,
       CASE WHEN sum(votes) = 0 THEN NULL ELSE sum(CASE WHEN inc THEN votes ELSE 0 END)::DOUBLE / sum(votes) END
         AS share,
       max(CASE WHEN inc THEN votes END) = max(votes) AS incumbent_won
FROM c GROUP BY election_year, office HAVING bool_or(inc)
"""

CONGRESSIONAL_DISTRICT_RESULTS_SQL = CURRENT_REPORTS_SQL + """
, h AS (SELECT *, CAST(regexp_extract(office, '([0-9]+)$', 1) AS INTEGER) AS district FROM cur
        WHERE regexp_full_match(office, 'U\\.S\\. Rep [0-9]+')),
g AS (SELECT election_year, district,
             CAST(sum(coalesce(votes, 0)) AS BIGINT) AS total_votes,
             CAST(sum(CASE WHEN party = 'R' THEN coalesce(votes, 0) ELSE 0 END) AS BIGINT) AS rep_votes,
             CAST(sum(CASE WHEN party = 'D' THEN coalesce(votes, 0) ELSE 0 END) AS BIGINT) AS dem_votes
      FROM h GROUP BY ALL),
c AS (SELECT election_year, district, candidate, sum(coalesce(votes, 0)) AS votes,
             arg_max(party, CASE WHEN party IS NOT NULL THEN (coalesce(votes, 0), party) END) AS party FROM h GROUP BY ALL),
w AS (SELECT *, row_number() OVER (PARTITION BY election_year, district ORDER BY votes DESC, candidate) AS rk FROM c)
SELECT g.*,
       CASE WHEN total_votes = 0 THEN 0 ELSE (200 * rep_votes + total_votes) // (2 * total_votes) END AS rep_perc,
       CASE WHEN total_votes = 0 THEN 0 ELSE (200 * dem_votes + total_votes) // (2 * total_votes) END AS dem_perc,
       w.candidate AS winner, w.party AS winner_party
FROM g LEFT JOIN w ON w.election_year = g.election_year AND w.district = g.district AND w.rk = 1
"""

CORRECTION_AUDIT_SQL = """
WITH t AS (SELECT DISTINCT election_year, report_ts, county, fips, vtd, cntyvtd, trim(office) AS office, candidate,
                  party, incumbent, votes FROM vote_returns),
s AS (SELECT *, min(report_ts) OVER k AS f, max(report_ts) OVER k AS l FROM t
      WINDOW k AS (PARTITION BY election_year, fips, cntyvtd, office, candidate)),
r AS (SELECT election_year, fips, cntyvtd, office, candidate, count(DISTINCT report_ts) AS times,
             sum(CASE WHEN report_ts = f THEN coalesce(votes, 0) ELSE 0 END) AS fv,
             sum(CASE WHEN report_ts = l THEN coalesce(votes, 0) ELSE 0 END) AS lv,
             min(report_ts) AS fts, max(report_ts) AS lts FROM s GROUP BY ALL)
SELECT election_year, fips, count(*) AS results,
       CAST(sum(CASE WHEN times >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS corrected,
       CAST(sum(CASE WHEN times >= 2 THEN lv - fv ELSE 0 END) AS BIGINT) AS net_change,
       max(lts) AS last_report,
       CAST(max(CASE WHEN times >= 2 THEN floor(epoch(lts - fts) / 86400) END) AS INTEGER) AS max_delay_days
FROM r GROUP BY election_year, fips
"""

COUNT_PROGRESS_SQL = """
WITH t AS (SELECT DISTINCT * REPLACE (trim(office) AS office) FROM vote_returns),
h AS (SELECT DISTINCT election_year, office, date_trunc('hour', report_ts)::TIMESTAMP AS hour FROM t),
known AS (
  SELECT h.hour, t.*, max(report_ts) OVER (PARTITION BY h.hour, election_year, cntyvtd, office, candidate) AS latest
  FROM h JOIN t USING (election_year, office) WHERE t.report_ts < h.hour + INTERVAL 1 HOUR),
g AS (
  SELECT election_year, office, hour,
         CAST(sum(coalesce(votes, 0)) AS BIGINT) AS total_votes,
         CAST(sum(CASE WHEN party = 'R' THEN coalesce(votes, 0) ELSE 0 END) AS BIGINT) AS rep_votes,
         CAST(sum(CASE WHEN party = 'D' THEN coalesce(votes, 0) ELSE 0 END) AS BIGINT) AS dem_votes,
         count(DISTINCT cntyvtd) AS precincts
  FROM known WHERE report_ts = latest GROUP BY ALL)
SELECT election_year, office, hour, total_votes, rep_votes, dem_votes,
       CASE WHEN rep_votes > dem_votes THEN 'R' WHEN dem_votes > rep_votes THEN 'D'
            WHEN total_votes <> 0 THEN 'TIE' END AS leader,
       precincts, precincts / max(precincts) OVER (PARTITION BY election_year, office) AS precincts_share
FROM g
"""
