"""Election-return operators: contest filters, current reports and party tallies.

A *result* is one (election_year, cntyvtd, office, candidate).  Counties send
corrections as new rows with a later ``report_ts``; the *current report* of a
result is the set of distinct rows at its latest time.  Offices are compared
after trimming surrounding blanks, and precinct keys always as text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import whole_percent

RESULT_KEY = ["election_year", "cntyvtd", "office", "candidate"]
PRECINCT_CONTEST = ["election_year", "cntyvtd", "office"]
VOTE_COLUMNS = ["total_votes", "rep_votes", "dem_votes"]
HOUSE_OFFICE = r"^U\.S\. Rep [0-9]+$"


def trim_office(returns: DataFrame) -> DataFrame:
    """Office text without surrounding blanks, so ``'President '`` and ``'President'`` are one contest."""
    return returns.withColumn("office", F.trim("office"))


def filter_contest(returns: DataFrame, offices: str | Iterable[str]) -> DataFrame:
    """Rows of the given contests; the comparison trims blanks on both sides and keeps case."""
    names = [offices] if isinstance(offices, str) else list(offices)
    return returns.where(F.trim("office").isin([n.strip() for n in names]))


def by_precinct_contest(returns: DataFrame) -> DataFrame:
    """Rows with trimmed office, those of one precinct's contest in one place.

    This is the only exchange that carries whole rows: grouping by result, by report time or by precinct and contest
    needs no further one.  A precinct with many rows still spreads over its years and contests.
    """
    return trim_office(returns).repartition(*PRECINCT_CONTEST)


def current_reports(returns: DataFrame) -> DataFrame:
    """Distinct rows at the latest ``report_ts`` of each result, office trimmed.

    Copies are found in the order of all columns, which begins with the result key, so one sort serves both steps.
    """
    rows = by_precinct_contest(returns)
    columns = [*RESULT_KEY, *(c for c in rows.columns if c not in RESULT_KEY)]
    copy = F.row_number().over(Window.partitionBy(*columns).orderBy("report_ts"))
    latest = F.max("report_ts").over(Window.partitionBy(*RESULT_KEY))
    current = rows.withColumn("_copy", copy).where(F.col("_copy") == 1).withColumn("_latest", latest)
    return current.where(F.col("report_ts") == F.col("_latest")).drop("_copy", "_latest")


def vote_sums(votes: Column | str = "votes") -> dict[str, Column]:
    """Total, Republican and Democratic votes of a group; null votes count 0."""
    v = F.coalesce(F.col(votes) if isinstance(votes, str) else votes, F.lit(0))
    return {
        "total_votes": F.sum(v).cast("long"),
        "rep_votes": F.sum(F.when(F.col("party") == "R", v).otherwise(0)).cast("long"),
        "dem_votes": F.sum(F.when(F.col("party") == "D", v).otherwise(0)).cast("long"),
    }


def tally(current: DataFrame, keys: list[str]) -> DataFrame:
    """Party tallies per group in a single aggregate (partial sums before the shuffle)."""
    sums = vote_sums()
    return current.groupBy(*keys).agg(*[c.alias(n) for n, c in sums.items()])


def report_tallies(returns: DataFrame, whole: bool = False) -> DataFrame:
    """Party votes of every result at each of its report times, identical rows counted once.

    ``whole`` is for returns of all contests: their rows hardly repeat, so they are moved once as they are instead of
    being aggregated before each of several exchanges.
    """
    rows = (by_precinct_contest if whole else trim_office)(returns.where(F.col("report_ts").isNotNull())).distinct()
    return tally(rows, [*RESULT_KEY, "report_ts"])


def latest_votes() -> list[Column]:
    """Aggregates: the votes at the latest report time. One value each, as a struct would need a sorting aggregate."""
    return [F.max_by(c, "report_ts").alias(c) for c in VOTE_COLUMNS]


def current_tally(returns: DataFrame, keys: list[str], whole: bool = False) -> DataFrame:
    """``tally(current_reports(returns), keys)`` for ``keys`` out of the result key, from one scan without a join.

    Votes are summed per result and report time first, so picking the latest time is an ordinary aggregate.
    ``whole`` is as for ``report_tallies``.
    """
    results = report_tallies(returns, whole).groupBy(*RESULT_KEY).agg(*latest_votes())
    return results.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in VOTE_COLUMNS])


def with_percents(tallies: DataFrame) -> DataFrame:
    """Adds whole-number Republican and Democratic percents of the total."""
    return tallies.withColumn("rep_perc", whole_percent("rep_votes", "total_votes")).withColumn(
        "dem_perc", whole_percent("dem_votes", "total_votes")
    )


def winner_code(rep="rep_votes", dem="dem_votes", total="total_votes") -> Column:
    """'R' or 'D' for the major party with more votes, 'TIE' on equal votes, null with no votes."""
    r, d, t = F.col(rep), F.col(dem), F.col(total)
    return (
        F.when(r > d, F.lit("R")).when(d > r, F.lit("D")).when(t == 0, F.lit(None).cast("string")).otherwise(F.lit("TIE"))
    )


def top_office_rows(current: DataFrame) -> DataFrame:
    """Rows of the top of the ticket: 'President' in years that hold it, else 'Governor'."""
    years = (
        current.where(F.col("office") == "President").select("election_year").distinct().withColumn("_pres", F.lit(True))
    )
    tops = current.where(F.col("office").isin("President", "Governor"))
    # The set of presidential years is tiny (one row per year), so it is broadcast.
    tops = tops.join(F.broadcast(years), "election_year", "left")
    return tops.where(
        (F.col("_pres").isNotNull() & (F.col("office") == "President"))
        | (F.col("_pres").isNull() & (F.col("office") == "Governor"))
    ).drop("_pres")


def candidate_votes(current: DataFrame, keys: list[str]) -> DataFrame:
    """Votes per candidate of a contest; party is the label of the candidate's largest-vote row
    that has one (null only when no row has a party)."""
    v = F.coalesce(F.col("votes"), F.lit(0))
    labelled = F.when(F.col("party").isNotNull(), F.struct(v, F.col("party")))
    return current.groupBy(*keys, "candidate").agg(
        F.sum(v).cast("long").alias("votes"),
        F.max_by("party", labelled).alias("party"),
    )


def ranked_candidates(cands: DataFrame, keys: list[str]) -> DataFrame:
    """Candidates ordered by votes descending, ties broken by name in code-point order."""
    w = Window.partitionBy(*keys).orderBy(F.col("votes").desc(), F.col("candidate").asc())
    return cands.withColumn("_rank", F.row_number().over(w))
