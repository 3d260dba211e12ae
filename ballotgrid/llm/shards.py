"""Put documents into shards of near equal size through a fixed number of virtual slots.

A record's hash picks one of thousands of slots for good.  Bytes are summed per
slot, and a small versioned table says which shard holds each slot.  Rebalancing
edits that table: slots stay where they are unless their shard is too full, so
few records move.  All of it is DataFrame functions, and what is handled in one
place is never larger than the number of slots.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import table_path

SLOTS = 4096
#: Equal records written out at a time.
COPIES = 10_000


def with_slots(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot); a size is the UTF-8 bytes of the text and 16 for the record.

    A null text has no bytes.  The hash covers id, size and checksum, and the
    number of the copy among equal records, so that these spread out too.
    """
    text = F.coalesce("text", F.lit(""))
    records = documents.select(F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"))
    # Equal records are counted and written out again, in blocks, so that no array grows with their number.
    last = F.count("*") - 1
    blocks = records.groupBy(*records.columns).agg(last.alias("last")).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("last") / COPIES), F.lit(1).cast("long"))).alias("block"))
    first = F.col("block") * COPIES
    copies = blocks.select(*records.columns, F.explode(F.sequence(first, F.least("last", first + COPIES - 1))).alias("copy"))
    return copies.withColumn("virtual_slot", F.pmod(F.xxhash64(*copies.columns), F.lit(slots)).cast("int")).drop("copy")


def slot_totals(records: DataFrame) -> DataFrame:
    """(virtual_slot, bytes, n): at most one row for each slot."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))


def _place(slots: Column, loads: Column) -> Column:
    """Give each slot (bytes, virtual_slot), largest first, to the shard that is then least full."""
    start = F.struct(F.array_sort(loads).alias("loads"),
                     F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"))

    def step(state: Column, slot: Column) -> Column:
        least = state["loads"][0]
        grown = F.struct((least["bytes"] + slot["bytes"]).alias("bytes"), least["shard"].alias("shard"))
        return F.struct(
            F.array_sort(F.concat(F.slice(state["loads"], 2, F.size(state["loads"])), F.array(grown))).alias("loads"),
            F.concat(state["placed"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"),
                                                       least["shard"].alias("shard")))).alias("placed"))

    return F.aggregate(F.reverse(F.array_sort(slots)), start, step)["placed"]


def edit_slot_map(totals: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """(virtual_slot, shard): a map for these totals that moves few slots of the previous one.

    A shard keeps its slots, smallest first, up to an even share of all bytes;
    the others, new slots and slots of shards that no longer exist go, largest
    first, to whichever shard is least full.  No totals give an empty map.
    """
    if previous is None:
        held = totals.withColumn("shard", F.lit(None).cast("int"))
    else:
        held = totals.join(F.broadcast(previous.select("virtual_slot", "shard")), "virtual_slot", "left").withColumn(
            "shard", F.when(F.col("shard") < shards, F.col("shard")))
    share = F.sum("bytes").over(Window.partitionBy(F.lit(0))) / shards
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bytes", "virtual_slot"))
    held = held.withColumn("stays", F.col("shard").isNotNull() & (filled <= share))
    kept = held.groupBy("shard").agg(F.sum(F.when(F.col("stays"), F.col("bytes")).otherwise(0)).alias("bytes"))
    loads = held.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard")).join(
        F.broadcast(kept), "shard", "left").agg(F.collect_list(F.struct(
            F.coalesce("bytes", F.lit(0).cast("long")).alias("bytes"), "shard")).alias("loads"))
    moving = held.where(~F.col("stays")).agg(F.collect_list(F.struct("bytes", "virtual_slot")).alias("slots"))
    # Both sides are aggregates without a key: one row each.
    placed = moving.join(loads, F.lit(True)).select(F.inline(_place(F.col("slots"), F.col("loads"))))
    return held.where("stays").select("virtual_slot", "shard").unionByName(placed)


def write_slot_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Store a map as one version beside the earlier ones; a version that exists is an error."""
    slot_map.coalesce(1).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={version}")


def read_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One stored version of the map."""
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path.rstrip('/')}/version={version}")


def assign_shards(records: DataFrame, totals: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Every record with its shard and its place in the shard, gapless from 0.

    Records are numbered within their virtual slot, after the records of the
    shard's earlier slots, so no task needs the rows of a whole shard.
    """
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("n")
    offsets = totals.join(F.broadcast(slot_map), "virtual_slot").select("virtual_slot", "shard", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")) - 1
    # One row for each virtual slot, so the broadcast has a fixed bound.
    return records.withColumn("within", within).join(F.broadcast(offsets), "virtual_slot").withColumn(
        "slot", F.col("before") + F.col("within")).drop("before", "within")


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """The shard of every document, from the first version of a slot map in the shared checkpoint folder."""
    records = with_slots(spark.read.parquet(table_path(root, "documents")))
    folder = f"{ensure_checkpoint_dir(spark)}/slots-{uuid.uuid4().hex}"
    slot_totals(records).coalesce(1).write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    write_slot_map(edit_slot_map(totals, shards), f"{folder}/map", version=1)
    placed = assign_shards(records, totals, read_slot_map(spark, f"{folder}/map", version=1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
