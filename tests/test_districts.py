"""Jobs that follow districts through elections and redistricting."""

from __future__ import annotations

import numpy as np
import pytest

from ballotgrid.functions.numeric import fitted_line
from ballotgrid.plans import districts as D
from ballotgrid.plans.elections import congressional_district_results


def line(spark, rows):
    return spark.createDataFrame(rows, "x double, y double, w long").agg(fitted_line("x", "y", "w").alias("l")).first()["l"]


def test_fitted_line_equals_least_squares(spark):
    rng = np.random.default_rng(3)
    x, y, w = rng.random(50), rng.random(50), rng.integers(1, 900, 50)
    got = line(spark, [(float(a), float(b), int(c)) for a, b, c in zip(x, y, w)])
    slope, intercept = np.polyfit(x, y, 1, w=np.sqrt(w))
    rest = np.sum(w * (y - intercept - slope * x) ** 2) / np.sum(w * (y - np.average(y, weights=w)) ** 2)
    assert (got["intercept"], got["slope"], got["r2"]) == pytest.approx((intercept, slope, 1 - rest))


def test_fitted_line_without_spread(spark):
    assert tuple(line(spark, [(0.3, 0.1, 5), (0.3, 0.9, 2), (None, None, None)])) == (None, None, None)
    flat = line(spark, [(0.1, 0.5, 5), (0.3, 0.5, 2)])
    assert (flat["intercept"], flat["slope"]) == pytest.approx((0.5, 0.0)) and flat["r2"] is None


def test_moves_keep_all_people(spark, odd):
    moves = D.district_population_moves(spark, odd).toPandas()
    sums = moves.groupby(["old_plan", "new_plan"])[["tracts", "adults", "hispanic_adults"]].sum()
    assert len(sums) == len(D.plan_sequence(spark, odd)) - 1
    assert (sums == sums.iloc[0]).all(axis=None) and sums["adults"].iloc[0] > 0


def test_timeline_has_district_votes_and_the_plan_in_force(spark, odd):
    keys = ["election_year", "district"]
    got = D.district_timeline(spark, odd).toPandas().set_index(keys).sort_index()
    votes = congressional_district_results(spark, odd).toPandas().set_index(keys).sort_index()
    same = ["total_votes", "rep_votes", "dem_votes", "rep_perc", "dem_perc"]
    assert got[same].equals(votes[same])
    plans = D.plan_sequence(spark, odd)
    for (year, _), plan in got["plan"].items():
        assert plan == max(p for p in plans if p[0] <= year)[1]
