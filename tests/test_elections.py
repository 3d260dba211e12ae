"""Election jobs against reference SQL in DuckDB, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ballotgrid.functions.numeric import whole_percent
from ballotgrid.operators.returns import current_reports, tally, with_percents, winner_code
from ballotgrid.plans import elections as E
from ballotgrid.plans import quality as Q
from ballotgrid.plans import returns_load as R
from ballotgrid.sources.tables import SCHEMAS

from .conftest import assert_same, duck

CASES = [
    (E.precinct_results, E.PRECINCT_RESULTS_SQL),
    (E.precinct_winner, E.PRECINCT_WINNER_SQL),
    (E.county_results, E.COUNTY_RESULTS_SQL),
    (E.contest_totals, E.CONTEST_TOTALS_SQL),
    (E.contest_winners, E.CONTEST_WINNERS_SQL),
    (E.uncontested_contests, E.UNCONTESTED_CONTESTS_SQL),
    (E.precinct_party_votes, E.PRECINCT_PARTY_VOTES_SQL),
    (E.contest_rows, E.CONTEST_ROWS_SQL),
    (E.all_contest_results, E.ALL_CONTEST_RESULTS_SQL),
    (E.rolloff, E.ROLLOFF_SQL),
    (E.split_ticket_precincts, E.SPLIT_TICKET_PRECINCTS_SQL),
    (E.precinct_turnout, E.PRECINCT_TURNOUT_SQL),
    (E.closest_precincts, E.CLOSEST_PRECINCTS_SQL),
    (E.precinct_swing, E.PRECINCT_SWING_SQL),
    (E.incumbent_share, E.INCUMBENT_SHARE_SQL),
    (E.congressional_district_results, E.CONGRESSIONAL_DISTRICT_RESULTS_SQL),
    (E.correction_audit, E.CORRECTION_AUDIT_SQL),
    (E.count_progress, E.COUNT_PROGRESS_SQL),
    (R.returns_ingest, R.RETURNS_INGEST_SQL),
    (R.returns_upsert, R.RETURNS_UPSERT_SQL),
    (Q.unmatched_precincts, Q.UNMATCHED_PRECINCTS_SQL),
    (Q.county_name_mismatch, Q.COUNTY_NAME_MISMATCH_SQL),
    (Q.vtd_duplicate_keys, Q.VTD_DUPLICATE_KEYS_SQL),
    (Q.vtd_key_check, Q.VTD_KEY_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd).toPandas(), duck(odd).execute(sql).df())


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_reference_sql_at_sf001(spark, sf001, job, sql):
    assert_same(job(spark, sf001).toPandas(), duck(sf001).execute(sql).df())


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["vote_returns"])


def _r(year, ts, cntyvtd, office, cand, party, votes, fips="001", vtd=None):
    return (year, ts, "A", fips, vtd or cntyvtd[1:], cntyvtd, office, cand, party, "N", votes)


T0 = dt.datetime(2020, 11, 3, 20, 0)
T1 = dt.datetime(2020, 11, 10, 9, 0)


def test_percent_rounds_exact_halves_up(spark):
    df = spark.createDataFrame([(153, 408), (29, 200), (0, 0), (1, 3), (5, 8)], "p long, t long")
    got = [r[0] for r in df.select(whole_percent("p", "t")).collect()]
    assert got == [38, 15, 0, 33, 63]


def test_current_reports_keep_latest_and_count_copies_once(spark):
    rows = [
        _r(2020, T0, "1000001", "U.S. Rep 27", "Ann", "R", 10),
        _r(2020, T1, "1000001", "U.S. Rep 27 ", "Ann", "R", 12),  # correction, office with a trailing blank
        _r(2020, T1, "1000001", "U.S. Rep 27", "Ann", "R", 12),  # same row again once trimmed
        _r(2020, T0, "1000001", "U.S. Rep 27", "Bob", "D", None),
        _r(2020, T0, "1000001", "U.S. Rep 27", "Cy", None, 3),
        _r(2020, T0, "1000002", "U.S. Rep 27", "Ann", "R", 0),
        _r(2020, T0, "1000002", "U.S. Rep 27", "Bob", "D", 0),
        _r(2020, T0, "1000003", "U.S. Rep 27", "Ann", "R", 5),
        _r(2020, T0, "1000003", "U.S. Rep 27", "Bob", "D", 5),
    ]
    t = with_percents(tally(current_reports(_rows(spark, rows)), ["election_year", "cntyvtd"]))
    got = {r["cntyvtd"]: r for r in t.withColumn("winner", winner_code()).collect()}
    assert (got["1000001"]["total_votes"], got["1000001"]["rep_votes"], got["1000001"]["dem_votes"]) == (15, 12, 0)
    assert got["1000001"]["rep_perc"] == 80 and got["1000001"]["winner"] == "R"
    assert got["1000002"]["winner"] is None and got["1000002"]["rep_perc"] == 0
    assert got["1000003"]["winner"] == "TIE"


def test_current_reports_match_brute_force_with_null_keys(spark):
    """Null keys group together, null report times never count as latest, copies count once."""
    T2 = dt.datetime(2020, 11, 12, 9, 0)
    rows = [
        (2020, T0, "A", "001", "1", None, "U.S. Rep 27", "Ann", "R", "N", 4),
        (2020, T1, "A", "001", "1", None, "U.S. Rep 27", "Ann", "R", "N", 6),
        (2020, T1, "A", "001", "1", None, "U.S. Rep 27", "Ann", "R", "N", 6),
        (2020, T1, "A", "001", "2", "1000002", "U.S. Rep 27", None, None, "N", 3),
        (2020, T2, "A", "001", "2", "1000002", "U.S. Rep 27", None, "D", "N", 5),
        (2020, None, "A", "001", "3", "1000003", "U.S. Rep 27", "Bob", "D", "N", 9),
        (2020, T0, "A", "001", "3", "1000003", "U.S. Rep 27", "Bob", "D", "N", 2),
        (2020, None, "A", "001", "4", "1000004", "U.S. Rep 27", "Cy", "R", "N", 7),
        (None, T0, "A", "001", "5", "1000005", "U.S. Rep 27", "Dee", "R", "N", None),
        (None, T0, "A", "001", "5", "1000005", "U.S. Rep 27", "Dee", "R", "Y", None),
    ]
    def order(t):
        return tuple((x is None, str(x)) for x in t)

    got = sorted((tuple(r) for r in current_reports(_rows(spark, rows)).collect()), key=order)

    key = [0, 5, 6, 7]
    latest = {}
    for r in rows:
        k = tuple(r[i] for i in key)
        if r[1] is not None and (k not in latest or r[1] > latest[k]):
            latest[k] = r[1]
    want = sorted({r for r in rows if r[1] is not None and latest.get(tuple(r[i] for i in key)) == r[1]}, key=order)
    assert got == want
    assert len(want) == 5


def test_results_do_not_depend_on_partitioning(spark, odd):
    a = E.precinct_results(spark, odd).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = E.precinct_results(spark, odd).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same(a, b)


def test_precinct_results_plan_shuffles_only_partial_aggregates(spark, odd):
    """No Python and no window; every hash exchange carries map-side partial aggregates, so no task
    receives all raw rows of one precinct or result."""
    import re

    plan = E.precinct_results(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan and "Window" not in plan
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges
    for i in exchanges:
        assert re.search(r"HashAggregate\(keys=.*functions=\[(partial_|\])", lines[i + 1]), lines[i + 1]


@pytest.fixture
def few_returns(spark, tmp_path):
    """A folder with three returns made up for the test, one of them without votes."""
    at = dt.datetime(2020, 11, 3, 20)
    rows = [(year, at, "A", "1", "0001", "10001", "President", "X", "R", "N", votes)
            for year, votes in ((2016, 5), (2020, 7), (2020, None))]
    spark.createDataFrame(rows, SCHEMAS["vote_returns"]).write.parquet(str(tmp_path / "vote_returns.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("job", [R.returns_upsert, E.all_contest_results, E.precinct_party_votes])
def test_whole_returns_are_moved_once(spark, few_returns, job):
    plan = job(spark, few_returns)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize("job", [E.contest_totals, E.correction_audit, E.uncontested_contests, E.incumbent_share, E.contest_winners])
def test_summaries_of_whole_returns_read_them_once_without_copies(spark, few_returns, job):
    plan = job(spark, few_returns)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == plan.count("FileScan") == 1
    assert "Join" not in plan and "Expand" not in plan


def test_loaded_returns_are_not_kept_in_memory(spark, few_returns, tmp_path, monkeypatch):
    from pyspark.sql import DataFrame

    def kept(*_):
        raise AssertionError("rows are kept in memory")

    monkeypatch.setattr(type(spark.range(0)), "persist", kept)
    monkeypatch.setattr(DataFrame, "persist", kept)
    counts = R.publish_returns(spark, few_returns, str(tmp_path))
    assert counts == {"read": 3, "kept": 2, "quarantined": 1}
    for name, part in (("kept", "returns"), ("quarantined", "quarantine")):
        assert counts[name] == spark.read.parquet(str(tmp_path / part)).count()


def test_contest_filter_reaches_the_scan(spark, odd):
    plan = E.precinct_results(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(office,U.S. Rep 27)" in plan


def test_upsert_in_batches_equals_one_merge(spark, odd, tmp_path):
    from ballotgrid.operators.upsert import CurrentResultsTable

    raw = spark.read.schema(SCHEMAS["vote_returns"]).parquet(f"{odd}/vote_returns.parquet")
    late = raw.where(F.col("report_ts") >= F.lit(dt.datetime(2020, 1, 1)))
    early = raw.where(F.col("report_ts") < F.lit(dt.datetime(2020, 1, 1)))
    table = CurrentResultsTable(spark, str(tmp_path / "current"))
    table.merge(late)
    table.merge(early)
    table.merge(late)  # replayed batch
    assert_same(table.current().toPandas(), R.returns_upsert(spark, odd).toPandas())
