"""The keyed current-results table and the stream that feeds it: failed merges and restarts."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ballotgrid.operators.upsert import CurrentResultsTable, collapse_current, current_results
from ballotgrid.plans.returns_load import returns_upsert
from ballotgrid.sources.tables import read_table
from ballotgrid.streaming.returns import run_current_results_stream

from .conftest import assert_same


def test_a_failed_merge_changes_nothing(spark, odd, tmp_path):
    raw = read_table(spark, odd, "vote_returns")
    table = CurrentResultsTable(spark, str(tmp_path / "current"))
    table.merge(raw.where(F.col("election_year") < 2014))
    before = table.current().toPandas()
    fails = F.when(F.col("votes") > 0, F.raise_error(F.lit("lost"))).otherwise(0).cast("long")
    with pytest.raises(Exception, match="lost"):
        table.merge(raw.withColumn("votes", fails))
    assert_same(table.current().toPandas(), before)
    # What a writer leaves that stops before its merge is finished: rows that no job has committed.
    newest = sorted(p for p in os.listdir(tmp_path / "current") if p.startswith("election_year="))[-1]
    shutil.copytree(tmp_path / "current" / newest, tmp_path / "current" / "_temporary" / "0" / "election_year=2022")
    assert_same(table.current().toPandas(), before)
    table.merge(raw)
    assert_same(table.current().toPandas(), returns_upsert(spark, odd).toPandas())


def test_a_stopped_stream_goes_on_where_it_was(spark, odd, tmp_path):
    raw, source, work = read_table(spark, odd, "vote_returns"), str(tmp_path / "in"), str(tmp_path / "work")
    half = F.pmod(F.hash("cntyvtd", "votes"), F.lit(2))
    for part in (0, 1):
        raw.where(half == part).coalesce(1).write.mode("append").parquet(source)
        run_current_results_stream(spark, source, work)
    want = returns_upsert(spark, odd).toPandas()
    assert_same(CurrentResultsTable(spark, os.path.join(work, "current")).current().toPandas(), want)


def test_batches_in_any_order_with_and_without_a_year(spark, odd, tmp_path):
    raw = read_table(spark, odd, "vote_returns").withColumn(
        "election_year", F.when(F.col("election_year") != 2012, F.col("election_year")))
    part = F.pmod(F.hash("cntyvtd", "votes"), F.lit(3))
    table = CurrentResultsTable(spark, str(tmp_path / "current"))
    assert table.current().isEmpty()
    for n in (2, 0, 1, 0):
        table.merge(raw.where(part == n))
    want = current_results(raw)
    assert want.where("election_year is null").count() > 0
    assert_same(table.current().toPandas(), want.toPandas())
    assert_same(collapse_current(table.state([None, 2014])).toPandas(),
                want.where("election_year is null or election_year = 2014").toPandas())
