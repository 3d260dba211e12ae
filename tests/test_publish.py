"""Jobs that store their result: what they return, what the files hold, and what a second run replaces."""

from __future__ import annotations

import csv
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from ballotgrid.plans import borders, census, elections, layers, publish, returns_load
from ballotgrid.sources import census as census_sources

from .conftest import assert_same

JOBS = [
    (publish.precinct_results, elections.precinct_results),
    (publish.contest_rows, elections.contest_rows),
    (publish.tract_hispanic_share, census.tract_hispanic_share),
    (publish.all_contest_results, elections.all_contest_results),
    (publish.acs_extract_load, census_sources.acs_extract_load),
    (publish.population_estimates_load, census_sources.population_estimates_load),
    (publish.returns_ingest, returns_load.returns_ingest),
    (publish.returns_upsert, returns_load.returns_upsert),
    (publish.plan_stack, layers.plan_stack),
    (publish.layer_bbox_index, layers.layer_bbox_index),
    (publish.geometry_validate, borders.geometry_validate),
]


@pytest.mark.parametrize("stored,plain", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_stored_result_is_the_result(spark, odd, tmp_path, stored, plain):
    got, want = stored(spark, odd, str(tmp_path / "out")), plain(spark, odd)
    assert got.columns == want.columns
    text = [F.to_json(F.struct(F.struct("*"))).alias("row")]  # nested geometry compares as text
    assert_same(got.select(text).toPandas(), want.select(text).toPandas())


def rows_of(folder):
    files = glob.glob(os.path.join(folder, "*.csv"))
    assert len(files) == 1
    with open(files[0], newline="") as f:
        return list(csv.reader(f))


def test_yearly_files_hold_all_columns_and_a_rerun_replaces_only_its_years(spark, tmp_path):
    out = str(tmp_path / "files")
    first = spark.createDataFrame([(2010, "a", 1), (2012, 'b "x", y', 2)], "election_year int, k string, n int")
    publish.yearly_files(first, "election_year", out)
    publish.yearly_files(spark.createDataFrame([(2012, "c", 3)], first.schema), "election_year", out)
    head = ["election_year", "k", "n"]
    assert rows_of(os.path.join(out, "year=2010")) == [head, ["2010", "a", "1"]]
    assert rows_of(os.path.join(out, "year=2012")) == [head, ["2012", "c", "3"]]


def test_rejected_rows_are_counted(spark, odd, tmp_path):
    kept = publish.acs_extract_load(spark, odd, str(tmp_path)).count()
    lines = [open(path).read() for path in glob.glob(str(tmp_path / "counts" / "*.json"))]
    assert json.loads("".join(lines)) == {"rows": kept, "rejected": census_sources.acs_rejected(spark, odd).count()}
