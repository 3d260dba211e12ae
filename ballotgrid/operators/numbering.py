"""Number rows in order without bringing a whole group into one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def numbered(rows: DataFrame, groups: list[str], order: list[str], name: str = "place", total: str = "total") -> DataFrame:
    """``rows`` with two more columns: each row's number within its group, from 0, and the size of the group.

    Rows are sorted by range over all tasks, counted for each task and group,
    and numbered from the count of the tasks before.  Nulls form a group and
    come first in the order.  Rows equal in ``order`` get numbers in any order
    and may lie in different tasks, so a value that most rows share is split.
    Pass narrow rows: they are stored twice.
    """
    keys = [*groups, *order, "_tie"]
    # Stored first, because finding the ranges reads the rows once more.
    stored = cut_lineage(rows.withColumn("_tie", F.monotonically_increasing_id()))
    placed = cut_lineage(stored.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie").withColumn(
        "_at", F.monotonically_increasing_id()))
    # The upper bits of the id are the task's number, and tasks follow the order.
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    counts = placed.groupBy("_task", *groups).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    group = Window.partitionBy(*(groups or [F.lit(0)]))
    before = F.sum("_n").over(group.orderBy("_task")) - F.col("_n")
    offsets = counts.select("_task", *(F.col(g).alias(f"_{g}") for g in groups),
                            (before - F.col("_first")).alias("_shift"), F.sum("_n").over(group).alias(total))
    offsets = offsets.withColumnRenamed("_task", "_of_task")
    same = reduce(lambda a, b: a & b, (F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups), F.col("_task") == F.col("_of_task"))
    return placed.join(offsets, same).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias(name), total)
