"""Tables with different columns stacked into one, and the attribute tables of shapefile sets."""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotgrid.operators.stacking import as_type, stack
from ballotgrid.plans import layers
from ballotgrid.sources.tables import SCHEMAS, table_path

from .conftest import data_dir


def test_vintages_with_other_names_and_columns(spark):
    first = spark.createDataFrame([("61001000100", "7", 1.5)], "GEOID10 string, District string, extra double")
    second = spark.createDataFrame([("61001000200", 8, "Ñ"), (None, None, " ")], "GEOID string, district int, label string")
    columns = T.StructType([T.StructField("geoid", T.StringType()), T.StructField("district", T.IntegerType()),
                            T.StructField("label", T.StringType())])
    got = stack({2010: first, 2012: second}, columns, {"geoid": ["geoid10"]})
    assert got.columns == ["vintage", "geoid", "district", "label"]
    assert sorted(map(tuple, got.collect()), key=str) == [
        (2010, "61001000100", 7, None), (2012, "61001000200", 8, "Ñ"), (2012, None, None, " ")]


@pytest.mark.parametrize("text, number", [
    ("007", 7), (" 7 ", 7), ("7.0", 7), ("7.5", None), ("", None), (None, None), ("seven", None), ("7D", None), ("-3", -3), ("1e3", 1000),
    ("99999999999", None), ("***", None)])
def test_text_as_a_number(spark, text, number):
    row = spark.range(1).select(F.lit(text).cast("string").alias("t")).select(as_type(F.col("t"), T.IntegerType())).first()
    assert row[0] == number


def table(fields: list[tuple[str, str, int]], rows: list[tuple], deleted: int | None = None, encoding: str = "latin-1") -> bytes:
    """A made-up attribute table: header, field descriptions and fixed-width rows."""
    width = 1 + sum(w for _, _, w in fields)
    out = struct.pack("<BBBBIHH20x", 3, 1, 1, 1, len(rows), 33 + 32 * len(fields), width)
    for name, kind, w in fields:
        out += struct.pack("<11sc4xBB14x", name.encode(), kind.encode(), w, 0)
    out += b"\r"
    for k, row in enumerate(rows):
        out += (b"*" if k == deleted else b" ") + b"".join(v.encode(encoding).ljust(w) for v, (_, _, w) in zip(row, fields))
    return out


def test_attribute_tables_of_all_sets(spark, tmp_path):
    one = table([("District", "C", 5), ("COLOR", "N", 4), ("FeName", "C", 8)], [("007", "3", "PEÑA"), ("x", "", " "), ("9", "1", "gone")], deleted=1)
    two = table([("DISTRICT", "N", 5), ("Shape_Area", "N", 9), ("other", "C", 3)], [("12", "1.5e3", "a"), ("12", "1.5e3", "a")])
    three = table([("FENAME", "C", 8)], [("PEÑA",)], encoding="utf-8")
    rows = [(1, "a", b"", b"", one, None, None), (2, "b", b"", b"", two, None, None), (3, "c", b"", b"", three, None, b"UTF-8"),
            (4, "d", b"", b"", None, None, None)]
    spark.createDataFrame(rows, SCHEMAS["shapefile_sets"]).write.parquet(table_path(str(tmp_path), "shapefile_sets"))
    got = layers.attribute_stack(spark, str(tmp_path)).select("set_id", "record", "district", "color", "fename", "shape_area").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 7, 3, "PEÑA", None), (1, 3, 9, 1, "gone", None), (2, 1, 12, None, None, 1500.0),
                                       (2, 2, 12, None, None, 1500.0), (3, 1, None, None, "PEÑA", None)]


def test_given_sets_have_numbers_in_all_number_columns(spark):
    got = layers.attribute_stack(spark, data_dir("sf0.01"))
    assert got.groupBy("set_id", "record").count().where("count > 1").isEmpty()
    known = got.agg(*(F.count(c).alias(c) for c in got.columns)).first().asDict()
    assert all(known.values()), known
