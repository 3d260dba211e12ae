"""Jobs that relate layers and tables, on small tables with known answers."""

from __future__ import annotations

from datetime import datetime

import pytest

from ballotgrid.functions.geometry import to_lcc
from ballotgrid.operators.attributes import attach_attributes
from ballotgrid.plans import overlays
from ballotgrid.sources.tables import SCHEMAS


def square(x, y, size):
    corners = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    return [[[{"x": float(a), "y": float(b)} for a, b in corners]]]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def table(name, rows):
        fields = SCHEMAS[name].fieldNames()
        return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name])

    # Four by four tracts of a tenth of a degree, in two vintages.
    tracts = [{"fid": vintage * 100 + 4 * i + j, "vintage": vintage, "geoid": f"{i}{j}",
               "geometry": square(-98 + i / 10, 28 + j / 10, 0.1)}
              for vintage in (2010, 2020) for i in range(4) for j in range(4)]
    table("tract_shapes", tracts).write.parquet(f"{folder}/tract_shapes.parquet")
    plans = [{"plan": "A", "fid": 0, "district": "27", "geometry": square(-97.95, 28.05, 0.1)},
             {"plan": "A", "fid": 1, "district": "27", "geometry": square(-97.67, 28.32, 0.05)},
             {"plan": "A", "fid": 2, "district": "7", "geometry": square(-97.75, 28.05, 0.1)},
             {"plan": "B", "fid": 3, "district": "27", "geometry": square(-98, 28, 0.4)}]
    table("district_plans", plans).withColumn("geometry", to_lcc()).write.parquet(f"{folder}/district_plans.parquet")
    table("vtd_shapes", [{"fid": n, "cntyvtd": key, "geometry": square(n, 0, 1)} for n, key in enumerate(["one", "two", None, "one"])]
          ).write.parquet(f"{folder}/vtd_shapes.parquet")
    votes = [(2020, "one", "R", 30), (2020, "one", "D", 10), (2018, "one", "D", 5), (2020, "mail", "R", 9), (2020, None, "R", 9)]
    table("vote_returns", [{"election_year": year, "report_ts": datetime(year, 11, 5), "cntyvtd": key, "office": "U.S. Rep 27",
                            "candidate": party, "party": party, "votes": n} for year, key, party, n in votes]
          ).write.parquet(f"{folder}/vote_returns.parquet")
    return folder


def test_tracts_of_a_district_are_whole_and_appear_once(spark, root):
    got = overlays.district_tracts(spark, root, "A", 27, 2010).collect()
    assert sorted(r.geoid for r in got) == ["00", "01", "10", "11", "33"]
    assert {r.vintage for r in got} == {2010} and {r.district for r in got} == {27}
    assert all(len(r.geometry[0][0]) == 5 for r in got)
    assert overlays.district_tracts(spark, root, "B", 27, 2020).count() == 16
    assert overlays.district_tracts(spark, root, "B", 7, 2020).count() == 0


def test_results_are_put_on_every_polygon_of_their_precinct(spark, root):
    got = overlays.precinct_result_features(spark, root, "U.S. Rep 27", 2020)
    assert got.columns == ["fid", "cntyvtd", "all_votes", "rep_votes", "dem_votes", "rep_perc", "dem_perc", "geometry"]
    # Precincts without a polygon, and polygons without results, are left out.
    assert sorted(tuple(r)[:-1] for r in got.collect()) == [(0, "one", 40, 30, 10, 75, 25), (3, "one", 40, 30, 10, 75, 25)]
    years = overlays.precinct_result_features_all_years(spark, root, "U.S. Rep 27").collect()
    assert sorted((r.election_year, r.fid) for r in years) == [(2018, 0), (2018, 3), (2020, 0), (2020, 3)]


def test_the_first_of_several_attribute_rows_counts(spark):
    layer = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "a")], "fid int, key string")
    table = spark.createDataFrame([("a", 5, "late"), ("a", 2, "z"), ("a", 2, "y"), (None, 1, "x"), ("c", 1, "x")],
                                  "key string, rank int, label string")
    got = attach_attributes(layer, table, "key", ["rank"]).select("fid", "rank", "label").collect()
    assert sorted(map(tuple, got)) == [(1, 2, "y"), (2, None, None), (3, None, None), (4, 2, "y")]
    assert attach_attributes(layer, table, "key", ["rank"], how="inner").count() == 2
