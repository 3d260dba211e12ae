"""Jobs that relate layers in space: tracts meeting districts, points and centroids assigned to
polygons, and the tallies that follow from those assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import feature_measures, lcc_forward_sql, to_lcc, to_lonlat
from ..functions.numeric import district_number, ratio, whole_percent
from ..operators.attributes import attach_attributes
from ..operators.returns import tally
from ..operators.spatial import containing_polygons, intersecting_pairs
from ..sources.census import ADULT_CELLS, age_rows, cell_sum
from ..sources.tables import read_table
from .census import tract_hispanic_share
from .elections import current_contest, precinct_results


def districts(spark: SparkSession, root: str, degrees: bool = False) -> DataFrame:
    """District features with integer numbers; optionally converted to longitude and latitude."""
    d = read_table(spark, root, "district_plans").select(
        "plan", F.col("fid").alias("district_fid"), district_number("district").alias("district"), "geometry")
    return d.withColumn("geometry", to_lonlat("geometry")) if degrees else d


def tracts(spark: SparkSession, root: str, metres: bool = False) -> DataFrame:
    t = read_table(spark, root, "tract_shapes").withColumnRenamed("fid", "tract_fid")
    return t.withColumn("geometry", to_lcc("geometry")) if metres else t


def tracts_of(spark: SparkSession, root: str, vintage: int | None) -> DataFrame:
    """Tracts of one vintage, or of all."""
    t = tracts(spark, root)
    return t if vintage is None else t.where(F.col("vintage") == vintage)


def tract_district_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every intersecting (district feature, tract feature) pair over all plans and tract vintages."""
    from ..operators.overlay import intersecting_overlaps

    d = districts(spark, root, degrees=True)
    t = tracts(spark, root).select("tract_fid", "vintage", "geoid", "geometry")
    out = intersecting_overlaps(t.select("tract_fid", "geometry"), d.select("district_fid", "geometry"),
                                ["tract_fid"], ["district_fid"])
    out = out.join(d.drop("geometry"), "district_fid").join(t.drop("geometry"), "tract_fid")
    touch = ~(F.col("overlap") > 0)
    return out.select("plan", "district_fid", "district", "tract_fid", "vintage", "geoid", touch.alias("touch_only"))


def district_tracts(spark: SparkSession, root: str, plan: str = "CP2006D", district: int = 27,
                    vintage: int = 2010) -> DataFrame:
    """Whole tracts of one vintage that share any point with one district of one plan."""
    d = districts(spark, root, degrees=True).where((F.col("plan") == plan) & (F.col("district") == district))
    t = tracts(spark, root).where(F.col("vintage") == vintage)
    pairs = intersecting_pairs(t.select("tract_fid", "geometry"), d.select("district_fid", "geometry"),
                               ["tract_fid"], ["district_fid"]).select("tract_fid").distinct()
    out = t.join(pairs, "tract_fid", "left_semi")
    return out.select(F.col("tract_fid").alias("fid"), "vintage", "geoid", "name", "aland", "awater",
                      F.lit(district).cast("int").alias("district"), "geometry")


def tract_share_features(spark: SparkSession, root: str, plan: str = "CP2006D", district: int = 27,
                         vintage: int = 2010, census_year: int = 2010) -> DataFrame:
    """Tracts meeting one district, labelled with their name and whole-number Hispanic share of adults."""
    t = district_tracts(spark, root, plan, district, vintage)
    s = tract_hispanic_share(spark, root).where(F.col("census_year") == census_year).select(
        F.col("geo_id2").alias("geoid"), F.col("geo_display_label").alias("geo_label"),
        F.col("hispanic_pop_perc").alias("hisp_perc"))
    return attach_attributes(t, s, "geoid", ["geo_label"]).select("fid", "geoid", "geo_label", "hisp_perc", "geometry")


def adults_by_tract(spark: SparkSession, root: str, table: str, name: str) -> DataFrame:
    """(vintage, geoid, ``name``): adults of a sex-by-age table, repeated rows counted once."""
    a = age_rows(spark, root, table).select(F.col("census_year").alias("vintage"), F.col("geo_id2").alias("geoid"),
                                            cell_sum(ADULT_CELLS).alias(name))
    return a.groupBy("vintage", "geoid").agg(F.sum(name).alias(name))


def district_demographics(spark: SparkSession, root: str, vintage: int | None = None) -> DataFrame:
    """Adults and Hispanic adults of the whole tracts meeting each district, per plan and tract vintage (default: all)."""
    d = districts(spark, root, degrees=True)
    t = tracts_of(spark, root, vintage).select("tract_fid", "vintage", "geoid", "geometry")
    pairs = intersecting_pairs(t.select("tract_fid", "geometry"), d.select("district_fid", "geometry"),
                               ["tract_fid"], ["district_fid"])
    pairs = pairs.join(d.select("district_fid", "plan", "district"), "district_fid").join(
        t.select("tract_fid", "vintage", "geoid"), "tract_fid")
    pairs = pairs.select("plan", "district", "vintage", "tract_fid", "geoid").distinct()

    j = pairs.join(adults_by_tract(spark, root, "tract_ages", "a"), ["vintage", "geoid"], "left").join(
        adults_by_tract(spark, root, "tract_ages_hispanic", "h"), ["vintage", "geoid"], "left")
    g = j.groupBy("plan", "district", "vintage").agg(
        F.count("*").alias("tracts"), F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("adults"),
        F.coalesce(F.sum("h"), F.lit(0)).cast("long").alias("hispanic_adults"))
    return g.withColumn("hispanic_perc", whole_percent("hispanic_adults", "adults"))


def _parse_signed(col: str):
    t = F.regexp_replace(F.trim(F.col(col)), r"^\+", "")
    return F.when(t.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"), t.cast("double"))


def tract_internal_point_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each tract's published internal point lies in its own polygon (planar degrees)."""
    t = tracts(spark, root).select("tract_fid", "geoid", _parse_signed("intptlon").alias("lon"),
                                   _parse_signed("intptlat").alias("lat"), "geometry")
    pts = t.where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("geometry").isNotNull())
    pts = pts.select("tract_fid", F.col("lon").alias("px"), F.col("lat").alias("py"))
    inside = containing_polygons(pts.withColumnRenamed("tract_fid", "pt"), t.select("tract_fid", "geometry"),
                                 ["pt"], ["tract_fid"]).where(F.col("pt") == F.col("tract_fid")).select(
        "tract_fid").withColumn("_in", F.lit(True))
    out = t.join(inside, "tract_fid", "left")
    known = F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("geometry").isNotNull()
    return out.select(F.col("tract_fid").alias("fid"), "geoid", "lon", "lat",
                      F.when(known, F.coalesce(F.col("_in"), F.lit(False))).alias("inside"))


def tract_point_district(spark: SparkSession, root: str, vintage: int | None = None) -> DataFrame:
    """For every tract (of one vintage, or all) and every plan, the district holding its internal point (EPSG:3081)."""
    t = tracts_of(spark, root, vintage).select("tract_fid", "geoid", "vintage", _parse_signed("intptlon").alias("lon"),
                                   _parse_signed("intptlat").alias("lat"))
    x, y = lcc_forward_sql("lon", "lat")
    pts = t.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "tract_fid", F.expr(x).alias("px"), F.expr(y).alias("py"))
    d = districts(spark, root)
    hits = containing_polygons(pts, d.select("district_fid", "geometry"), ["tract_fid"], ["district_fid"])
    hits = hits.join(d.select("district_fid", "plan", "district"), "district_fid").groupBy("tract_fid", "plan").agg(
        F.min("district").alias("district"))
    # The plan names are a short list (one per plan), so each tract is repeated once per plan.
    plans = [r[0] for r in d.select("plan").distinct().orderBy("plan").collect()]
    grid = t.select("tract_fid", "geoid", "vintage").withColumn(
        "plan", F.explode(F.array(*[F.lit(p) for p in plans]) if plans else F.array().cast("array<string>")))
    out = grid.join(hits, ["tract_fid", "plan"], "left")
    return out.select(F.col("tract_fid").alias("fid"), "geoid", "vintage", "plan", "district")


def _vtd_centroids(spark: SparkSession, root: str) -> DataFrame:
    v = read_table(spark, root, "vtd_shapes").where(F.col("geometry").isNotNull())
    m = v.select("fid", "cntyvtd", feature_measures().alias("m"))
    return m.select("fid", "cntyvtd", F.col("m.cx").alias("px"), F.col("m.cy").alias("py"))


def precinct_district_assignment(spark: SparkSession, root: str, plan: str = "CP2012E") -> DataFrame:
    """Every voting-district polygon assigned to the district of a plan containing its centroid."""
    c = _vtd_centroids(spark, root)
    d = districts(spark, root).where(F.col("plan") == plan)
    pts = c.where(F.col("px").isNotNull()).select("fid", "px", "py")
    hits = containing_polygons(pts, d.select("district_fid", "geometry"), ["fid"], ["district_fid"])
    hits = hits.join(d.select("district_fid", "district"), "district_fid").groupBy("fid").agg(
        F.min("district").alias("district"))
    return c.join(hits, "fid", "left").select("fid", "cntyvtd", F.lit(plan).alias("plan"), "district")


def precinct_tract_assignment(spark: SparkSession, root: str, vintage: int = 2020) -> DataFrame:
    """Every voting-district polygon assigned to the census tract containing its centroid (EPSG:3081)."""
    c = _vtd_centroids(spark, root)
    t = tracts(spark, root, metres=True).where(F.col("vintage") == vintage).select("tract_fid", "geoid", "geometry")
    pts = c.where(F.col("px").isNotNull()).select("fid", "px", "py")
    hits = containing_polygons(pts, t.select("tract_fid", "geometry"), ["fid"], ["tract_fid"])
    hits = hits.join(t.select("tract_fid", "geoid"), "tract_fid").groupBy("fid").agg(F.min("geoid").alias("geoid"))
    return c.join(hits, "fid", "left").select("fid", "cntyvtd", F.lit(vintage).alias("vintage"), "geoid")


def district_vote_reaggregation(spark: SparkSession, root: str, office: str = "President", election_year: int = 2020,
                                plan: str = "CP2012E") -> DataFrame:
    """One contest's precinct results re-tallied into the districts of a chosen plan."""
    cur = current_contest(spark, root, office).where(F.col("election_year") == election_year)
    per = tally(cur, ["cntyvtd"])
    a = precinct_district_assignment(spark, root, plan).where(F.col("district").isNotNull())
    pick = a.groupBy("cntyvtd").agg(F.min_by("district", "fid").alias("district"))
    j = per.join(pick, "cntyvtd", "left")
    g = j.groupBy("district").agg(F.count("*").alias("precincts"),
                                  F.sum("total_votes").cast("long").alias("total_votes"),
                                  F.sum("rep_votes").cast("long").alias("rep_votes"),
                                  F.sum("dem_votes").cast("long").alias("dem_votes"))
    return g.select(F.lit(plan).alias("plan"), "district", "precincts", "total_votes", "rep_votes", "dem_votes",
                    whole_percent("rep_votes", "total_votes").alias("rep_perc"),
                    whole_percent("dem_votes", "total_votes").alias("dem_perc"))


def vote_by_hispanic_band(spark: SparkSession, root: str, office: str = "President", election_year: int = 2020,
                          vintage: int = 2020) -> DataFrame:
    """One contest's votes grouped by tenths of the Hispanic share of adults in each precinct's tract."""
    cur = current_contest(spark, root, office).where(F.col("election_year") == election_year)
    per = tally(cur, ["cntyvtd"])
    a = precinct_tract_assignment(spark, root, vintage)
    pick = a.groupBy("cntyvtd").agg(F.min_by("geoid", "fid").alias("geoid"))
    share = tract_hispanic_share(spark, root).where(F.col("census_year") == vintage).select(
        F.col("geo_id2").alias("geoid"), "hispanic_share")
    j = attach_attributes(per.join(pick, "cntyvtd", "left"), share, "geoid", ["hispanic_share"])
    band = F.when(F.col("hispanic_share").isNotNull(), F.least(F.floor(F.col("hispanic_share") * 10), F.lit(9)))
    g = j.withColumn("band", band.cast("int")).groupBy("band").agg(
        F.count("*").alias("precincts"), F.sum("total_votes").cast("long").alias("total_votes"),
        F.sum("rep_votes").cast("long").alias("rep_votes"), F.sum("dem_votes").cast("long").alias("dem_votes"))
    return g.withColumn("rep_share", ratio("rep_votes", "total_votes"))


def precinct_result_features_all_years(spark: SparkSession, root: str, office: str = "U.S. Rep 27") -> DataFrame:
    """Voting-district polygons carrying one contest's results, once for every year; polygons without results dropped."""
    v = read_table(spark, root, "vtd_shapes").select("fid", "cntyvtd", "geometry")
    return v.join(precinct_results(spark, root, office), "cntyvtd").select(
        "election_year", "fid", "cntyvtd", F.col("total_votes").alias("all_votes"), "rep_votes", "dem_votes", "rep_perc",
        "dem_perc", "geometry")


def precinct_result_features(spark: SparkSession, root: str, office: str = "U.S. Rep 27",
                             election_year: int = 2020) -> DataFrame:
    """The polygons and results of one year."""
    return precinct_result_features_all_years(spark, root, office).where(
        F.col("election_year") == election_year).drop("election_year")


# --------------------------------------------------------------------------- area overlays


def split_precincts(spark: SparkSession, root: str, plan: str = "CP2012E") -> DataFrame:
    """Voting districts whose area overlaps (with positive area) two or more districts of a plan."""
    from ..operators.overlay import overlap_areas

    v = read_table(spark, root, "vtd_shapes").select(F.col("fid").alias("vtd_fid"), "cntyvtd", "geometry")
    d = districts(spark, root).where(F.col("plan") == plan)
    ov = overlap_areas(v.select("vtd_fid", "geometry"), d.select("district_fid", "geometry"), ["vtd_fid"],
                       ["district_fid"]).where(F.col("overlap") > 0)
    ov = ov.join(d.select("district_fid", "district"), "district_fid")
    g = ov.groupBy("vtd_fid").agg(F.array_sort(F.collect_set("district")).alias("districts"))
    g = g.where(F.size("districts") >= 2)
    return g.join(v.select("vtd_fid", "cntyvtd"), "vtd_fid").select(
        F.col("vtd_fid").alias("fid"), "cntyvtd", F.size("districts").cast("int").alias("n_districts"), "districts")


def _district_areas(d: DataFrame) -> DataFrame:
    return d.select("district_fid", "district", feature_measures().area.alias("_area"))


def plan_district_overlap(spark: SparkSession, root: str, old_plan: str = "CP2006D",
                          new_plan: str = "CP2012E") -> DataFrame:
    """Shared area of every (old district, new district) pair, with each side's share of its own area."""
    from ..operators.overlay import overlap_areas

    d = districts(spark, root)
    old = d.where(F.col("plan") == old_plan).withColumnRenamed("district_fid", "old_fid")
    new = d.where(F.col("plan") == new_plan).withColumnRenamed("district_fid", "new_fid")
    ov = overlap_areas(old.select("old_fid", "geometry"), new.select("new_fid", "geometry"), ["old_fid"], ["new_fid"])
    ov = ov.join(old.select("old_fid", F.col("district").alias("old_district")), "old_fid").join(
        new.select("new_fid", F.col("district").alias("new_district")), "new_fid")
    g = ov.groupBy("old_district", "new_district").agg(F.sum("overlap").alias("overlap_m2")).where(
        F.col("overlap_m2") > 0)
    old_area = _district_areas(old.withColumnRenamed("old_fid", "district_fid")).groupBy("district").agg(
        F.sum("_area").alias("_old")).withColumnRenamed("district", "old_district")
    new_area = _district_areas(new.withColumnRenamed("new_fid", "district_fid")).groupBy("district").agg(
        F.sum("_area").alias("_new")).withColumnRenamed("district", "new_district")
    g = g.join(old_area, "old_district").join(new_area, "new_district")
    return g.select("old_district", "new_district", "overlap_m2", ratio("overlap_m2", "_old").alias("old_share"),
                    ratio("overlap_m2", "_new").alias("new_share"))


def tract_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Area weights from 2010 tracts to 2020 tracts, planar in EPSG:3081."""
    from ..operators.overlay import overlap_areas

    t = tracts(spark, root, metres=True).select("tract_fid", "vintage", "geoid", "geometry")
    old = t.where(F.col("vintage") == 2010).select(F.col("tract_fid").alias("fid_2010"),
                                                   F.col("geoid").alias("geoid_2010"), "geometry")
    new = t.where(F.col("vintage") == 2020).select(F.col("tract_fid").alias("fid_2020"),
                                                   F.col("geoid").alias("geoid_2020"), "geometry")
    ov = overlap_areas(old.select("fid_2010", "geometry"), new.select("fid_2020", "geometry"), ["fid_2010"],
                       ["fid_2020"]).where(F.col("overlap") > 0)
    area = old.select("fid_2010", feature_measures().area.alias("_a"))
    j = ov.join(old.select("fid_2010", "geoid_2010"), "fid_2010").join(new.select("fid_2020", "geoid_2020"),
                                                                         "fid_2020").join(area, "fid_2010")
    return j.select("fid_2010", "geoid_2010", "fid_2020", "geoid_2020", F.col("overlap").alias("overlap_m2"),
                    ratio("overlap", "_a").alias("weight"))


def tract_adults_apportioned(spark: SparkSession, root: str) -> DataFrame:
    """2010 adult counts carried onto 2020 tract boundaries by area weights."""
    cw = tract_crosswalk(spark, root)
    adults = age_rows(spark, root).where(F.col("census_year") == 2010).select(
        F.col("geo_id2").alias("geoid_2010"), cell_sum(ADULT_CELLS).alias("adults")).where(
        F.col("adults").isNotNull()).groupBy("geoid_2010").agg(F.sum("adults").alias("adults"))
    w = cw.join(adults, "geoid_2010").groupBy("fid_2020").agg(F.sum(F.col("weight") * F.col("adults")).alias("a"))
    new = tracts(spark, root).where(F.col("vintage") == 2020).select(F.col("tract_fid").alias("fid_2020"), "geoid")
    out = new.join(w, "fid_2020", "left")
    return out.select(F.col("fid_2020").alias("fid"), "geoid",
                      F.coalesce(F.col("a"), F.lit(0.0)).cast("double").alias("adults_2010"))
