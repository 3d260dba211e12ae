"""Stack tables that name and type their columns differently into one typed table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def as_type(text: Column, kind: T.DataType) -> Column:
    """A text as a value of another type, null where it cannot be read as one.

    Blanks around it do not count, and nothing but blanks is null.  Whole
    numbers may be written with leading zeros or as ``7.0``.
    """
    text = F.nullif(F.btrim(text.cast("string")), F.lit(""))
    if isinstance(kind, T.StringType):
        return text
    if not isinstance(kind, T.NumericType):
        return text.try_cast(kind)
    number = F.when(text.rlike(_NUMBER), text)
    if isinstance(kind, (T.DoubleType, T.FloatType, T.DecimalType)):
        return number.try_cast(kind)
    exact = number.try_cast("decimal(38,9)")
    return F.when(exact == F.floor(exact), exact).try_cast(kind)


def stack(tables: Mapping[object, DataFrame], columns: T.StructType, names: Mapping[str, Sequence[str]] | None = None,
          key: str = "vintage") -> DataFrame:
    """All rows of the tables with the given columns, and the key of their table in the column ``key``.

    A column is taken from the table's column of that name, or else from the
    first of its other ``names`` that the table has; case does not matter.  It is
    null where a table has none of them, and other columns are left out.
    """
    def aligned(name: object, table: DataFrame) -> DataFrame:
        held = {c.lower(): c for c in reversed(table.columns)}
        chosen = [F.lit(name).alias(key)]
        for field in columns:
            found = next((held[n.lower()] for n in (field.name, *(names or {}).get(field.name, ())) if n.lower() in held), None)
            if found is None:
                value = F.lit(None).cast(field.dataType)
            elif table.schema[found].dataType == field.dataType:
                value = table[f"`{found}`"]
            else:
                value = as_type(table[f"`{found}`"], field.dataType)
            chosen.append(value.alias(field.name))
        return table.select(*chosen)

    return reduce(DataFrame.unionByName, (aligned(name, table) for name, table in tables.items()))
