"""Jobs that store their result and return it.

Every job takes ``(spark, root, out)``. ``out`` is the folder to write to; without one, a new folder under the shared
checkpoint folder is used. Running a job again with the same ``out`` replaces only the years, plans or contests that it
writes.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.upsert import CurrentResultsTable
from ..session import cut_lineage, ensure_checkpoint_dir
from ..sources import census as census_sources
from ..sources.tables import POLYGON_LAYERS, read_table
from . import borders, census, elections, layers, returns_load


def target(spark: SparkSession, out: str | None, name: str) -> str:
    return out or os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def read_back(like: DataFrame, path: str) -> DataFrame:
    """A stored table with the columns and types of ``like``."""
    return like.sparkSession.read.schema(like.schema).parquet(path).select(*like.columns)


def stored_once(df: DataFrame) -> DataFrame:
    """The same rows from a new Parquet folder under the shared checkpoint folder, far smaller than a checkpoint."""
    path = target(df.sparkSession, None, "stored")
    df.write.parquet(path)
    return read_back(df, path)


def write_parts(df: DataFrame, out: str, *by: str) -> None:
    """Parquet partitioned by the given columns; only the partitions in ``df`` are replaced."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(out)


def yearly_files(df: DataFrame, year: str, out: str) -> DataFrame:
    """One headered CSV file per year under ``out/year=...``, holding all columns in order, the year included."""
    df = cut_lineage(df)
    (df.withColumn("year", F.col(year)).repartition("year").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year").csv(out, header=True, escape='"'))
    return df


def precinct_results(spark: SparkSession, root: str, out: str | None = None, office: str = "U.S. Rep 27") -> DataFrame:
    """Party votes and percents of one contest per precinct, one file per election year."""
    return yearly_files(elections.precinct_results(spark, root, office), "election_year", target(spark, out, "shares"))


def contest_rows(spark: SparkSession, root: str, out: str | None = None, office: str = "U.S. Rep 27") -> DataFrame:
    """All raw rows of one contest, one file per election year."""
    return yearly_files(elections.contest_rows(spark, root, office), "election_year", target(spark, out, "contest"))


def tract_hispanic_share(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Adults and Hispanic shares per tract, one file per census year."""
    return yearly_files(census.tract_hispanic_share(spark, root), "census_year", target(spark, out, "hispanic"))


def all_contest_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Precinct results of every contest, stored by election year and office."""
    # The parts are not read back, as a partition cannot tell an empty office from a missing one.
    results = stored_once(elections.all_contest_results(spark, root))
    # A fixed number of tasks: each contest is a file of its own, and small results would all be written by one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_parts(results.repartition(tasks, "election_year", "office"), target(spark, out, "contests"), "election_year", "office")
    return results


def write_counts(spark: SparkSession, counts: dict[str, int], out: str) -> None:
    """One JSON line of named counts under ``out/counts``."""
    row = spark.range(1).select(*[F.lit(n).cast("long").alias(name) for name, n in counts.items()])
    row.write.mode("overwrite").json(os.path.join(out, "counts"))


def with_rejected(rows: DataFrame, rejected: DataFrame, out: str) -> DataFrame:
    """Stores ``rows``, the ``rejected`` ones, and the number of both as one row of ``counts``."""
    counts = {}
    for name, df in (("rows", rows), ("rejected", rejected)):
        seen = Observation()
        df.observe(seen, F.count(F.lit(1)).alias(name)).write.mode("overwrite").parquet(os.path.join(out, name))
        counts[name] = seen.get[name]
    write_counts(rows.sparkSession, counts, out)
    return read_back(rows, os.path.join(out, "rows"))


def acs_extract_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed survey rows; label and malformed rows are stored apart and counted."""
    return with_rejected(census_sources.acs_extract_load(spark, root), census_sources.acs_rejected(spark, root),
                         target(spark, out, "survey"))


def population_estimates_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed county estimates; lines that fail to parse are stored apart and counted."""
    return with_rejected(census_sources.population_estimates_load(spark, root),
                         census_sources.population_rejected(spark, root), target(spark, out, "estimates"))


def returns_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid returns by election year, with invalid rows and their reasons stored apart and all counted."""
    out = target(spark, out, "returns")
    write_counts(spark, returns_load.publish_returns(spark, root, out), out)
    return read_back(returns_load.returns_ingest(spark, root), os.path.join(out, "returns"))


def returns_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merges all returns into the keyed current-results table and returns its rows."""
    table = CurrentResultsTable(spark, target(spark, out, "current-results"))
    table.merge(read_table(spark, root, "vote_returns"))
    return table.current()


def plan_stack(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All congressional plans in one table stored by plan."""
    plans, out = layers.plan_stack(spark, root), target(spark, out, "plans")
    layers.write_plan_stack(plans, out)
    return read_back(plans, out)


def layer_bbox_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every layer stored by vintage with a box per feature."""
    out = target(spark, out, "boxes")
    layers.write_bbox_index(spark, root, out)
    index = layers.layer_bbox_index(spark, root)
    stored = [read_back(index.drop("layer"), os.path.join(out, name)).withColumn("layer", F.lit(name))
              for name in POLYGON_LAYERS]
    result = stored[0]
    for layer in stored[1:]:
        result = result.unionByName(layer)
    return result.select(*index.columns)


def geometry_validate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Problems of polygon features; the layers are stored without the features that have any."""
    out = target(spark, out, "layers")
    borders.publish_validated_layers(spark, root, out)
    return spark.read.parquet(os.path.join(out, "quarantine"))
