"""Typed scans of the input tables.

Every table is read with an explicit schema, so nothing is inferred and a
precinct key such as ``3550092A`` can never turn into a number.  Geometry is a
plain nested array: parts, then rings, then closed rings of vertices.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

AGE_CELLS = [f"d{i:03d}" for i in range(1, 50)]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "vote_returns": _struct([
        ("election_year", T.IntegerType()),
        ("report_ts", T.TimestampNTZType()),
        ("county", T.StringType()),
        ("fips", T.StringType()),
        ("vtd", T.StringType()),
        ("cntyvtd", T.StringType()),
        ("office", T.StringType()),
        ("candidate", T.StringType()),
        ("party", T.StringType()),
        ("incumbent", T.StringType()),
        ("votes", T.LongType()),
    ]),
    "vtd_shapes": _struct([
        ("fid", T.LongType()),
        ("cntyvtd", T.StringType()),
        ("cnty", T.StringType()),
        ("vtd", T.StringType()),
        ("county_name", T.StringType()),
        ("vap_estimate", T.LongType()),
        ("crs", T.StringType()),
        ("geometry", GEOMETRY),
    ]),
    "tract_shapes": _struct([
        ("fid", T.LongType()),
        ("vintage", T.IntegerType()),
        ("statefp", T.StringType()),
        ("countyfp", T.StringType()),
        ("tractce", T.StringType()),
        ("geoid", T.StringType()),
        ("name", T.StringType()),
        ("namelsad", T.StringType()),
        ("mtfcc", T.StringType()),
        ("funcstat", T.StringType()),
        ("aland", T.LongType()),
        ("awater", T.LongType()),
        ("intptlat", T.StringType()),
        ("intptlon", T.StringType()),
        ("crs", T.StringType()),
        ("geometry", GEOMETRY),
    ]),
    "tract_ages": _struct(
        [("geo_id", T.StringType()), ("geo_id2", T.StringType()), ("geo_display_label", T.StringType()),
         ("census_year", T.IntegerType())] + [(c, T.LongType()) for c in AGE_CELLS]
    ),
    "acs_extract": _struct([
        ("survey", T.StringType()),
        ("geo_id", T.StringType()),
        ("geo_id2", T.StringType()),
        ("geo_display_label", T.StringType()),
        ("hd01_vd01", T.StringType()),
        ("hd02_vd01", T.StringType()),
        ("hd01_vd02", T.StringType()),
        ("hd02_vd02", T.StringType()),
        ("hd01_vd03", T.StringType()),
        ("hd02_vd03", T.StringType()),
    ]),
    "district_plans": _struct([
        ("plan", T.StringType()),
        ("plan_year", T.IntegerType()),
        ("fid", T.LongType()),
        ("district", T.StringType()),
        ("plan_modified", T.StringType()),
        ("shape_area", T.DoubleType()),
        ("shape_len", T.DoubleType()),
        ("color", T.IntegerType()),
        ("crs", T.StringType()),
        ("geometry", GEOMETRY),
    ]),
    "county_shapes": _struct([
        ("fid", T.LongType()),
        ("fips", T.StringType()),
        ("cntykey", T.LongType()),
        ("fename", T.StringType()),
        ("color", T.IntegerType()),
        ("shape_area", T.DoubleType()),
        ("shape_len", T.DoubleType()),
        ("crs", T.StringType()),
        ("geometry", GEOMETRY),
    ]),
    "channel_shapes": _struct([
        ("fid", T.LongType()),
        ("kind", T.StringType()),
        ("crs", T.StringType()),
        ("geometry", GEOMETRY),
    ]),
    "shapefile_sets": _struct(
        [("set_id", T.LongType()), ("name", T.StringType())]
        + [(c, T.BinaryType()) for c in ("shp", "shx", "dbf", "prj", "cpg")]
    ),
    "county_population": _struct([("line", T.StringType())]),
    "census_dictionary": _struct([
        ("table_id", T.StringType()),
        ("code", T.StringType()),
        ("label", T.StringType()),
    ]),
}
SCHEMAS["tract_ages_hispanic"] = SCHEMAS["tract_ages"]

POLYGON_LAYERS = ["vtd_shapes", "tract_shapes", "district_plans", "county_shapes"]


def table_path(root: str, name: str) -> str:
    """Location of a table under a data folder: a ``name.parquet`` file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; filters and projections push down to Parquet."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
