"""Structured Streaming over arriving return files.

County reports arrive as Parquet files.  Each micro-batch is merged into the
keyed current-results table (see ``operators.upsert``); the merge is
idempotent, so a batch replayed after a failure or a restart changes nothing,
and the stream's checkpoint makes sure no file is skipped.  Late corrections
are applied whenever they arrive: an older report never replaces a newer one
because the merge keeps the latest ``report_ts`` per result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators.returns import filter_contest, tally, with_percents
from ..operators.upsert import CurrentResultsTable
from ..session import ensure_checkpoint_dir
from ..sources.tables import SCHEMAS, table_path

SHARE_COLUMNS = ["election_year", "cntyvtd", "total_votes", "rep_votes", "dem_votes", "rep_perc", "dem_perc"]


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def returns_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw returns read as a stream with the declared schema, oldest files first.

    ``source`` is a folder that files land in, or a single Parquet file (then its
    folder is watched for that file name)."""
    reader = spark.readStream.schema(SCHEMAS["vote_returns"]).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if not _is_dir(spark, source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def _work_dir(spark: SparkSession, work: str | None, name: str) -> str:
    return work or os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def run_current_results_stream(spark: SparkSession, source: str, work: str, tally_office: str | None = None,
                               files_per_trigger: int | None = None) -> None:
    """Runs the stream until every available file is processed.

    ``work`` holds the stream checkpoint, the keyed table and, when
    ``tally_office`` is given, a per-year tally table of that contest.  Calling
    it again with the same ``work`` resumes where the last run stopped.
    """
    table = CurrentResultsTable(spark, os.path.join(work, "current"))
    tallies = os.path.join(work, "tallies")

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)
        if tally_office is not None:
            years = [r[0] for r in batch.select("election_year").distinct().collect()]
            if years:
                # The rows of the table, not its one row per result: tied rows may name different parties.
                cur = filter_contest(table.state(years), tally_office)
                out = with_percents(tally(cur, ["election_year", "cntyvtd"])).select(*SHARE_COLUMNS)
                (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("election_year").parquet(tallies))

    query = (returns_stream(spark, source, files_per_trigger).writeStream
             .foreachBatch(apply)
             .option("checkpointLocation", os.path.join(work, "checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def returns_stream_current(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Final current-results table after streaming every return file through the keyed merge."""
    work = _work_dir(spark, work, "returns-stream-current")
    run_current_results_stream(spark, table_path(root, "vote_returns"), work)
    return CurrentResultsTable(spark, os.path.join(work, "current")).current()


def returns_stream_tally(spark: SparkSession, root: str, office: str = "U.S. Rep 27",
                         work: str | None = None) -> DataFrame:
    """Final per-precinct tally of one contest after streaming every return file."""
    work = _work_dir(spark, work, "returns-stream-tally")
    run_current_results_stream(spark, table_path(root, "vote_returns"), work, tally_office=office)
    path = os.path.join(work, "tallies")
    schema = "cntyvtd string, total_votes bigint, rep_votes bigint, dem_votes bigint, rep_perc bigint, " \
             "dem_perc bigint, election_year int"
    return spark.read.schema(schema).parquet(path).select(*SHARE_COLUMNS)
