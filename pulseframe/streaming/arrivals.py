"""Keeping every delivered message once, without reading stored messages again.

The offsets that have come in are remembered as ranges.  A topic partition is
normally read without gaps, so few ranges cover any number of messages.  Only topic,
partition and offset are compared; message texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.messages import MESSAGE_KEY
from ..tables import cut_lineage
from .store import PART, Store, names_of, part_of

BLOCK_OFFSETS = 1 << 16
RANGES = "topic string, partition int, block bigint, first bigint, last bigint"
BLOCK = ["topic", "partition", "block"]


def _part():
    return part_of(F.crc32(F.encode("topic", "UTF-8")), "partition", "block")


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges of offsets (``RANGES``) that overlap or touch."""
    order = Window.partitionBy(*BLOCK).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int")
    numbered = ranges.withColumn("apart", apart).withColumn("n", F.sum("apart").over(order))
    return numbered.groupBy(*BLOCK, "n").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("n")


def add_messages(store: Store, batch: DataFrame) -> None:
    """Append the messages of a stored ``batch`` that have not come before to the table ``messages``."""
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    block = F.floor(F.col("offset") / F.lit(BLOCK_OFFSETS)).alias("block")
    keys = cut_lineage(batch.select(*MESSAGE_KEY, block, place.alias("place")))
    if keys.isEmpty():
        return
    touched = names_of(keys.select(_part()))
    known = store.read("applied", RANGES, touched)
    repeated = keys.groupBy(*MESSAGE_KEY).agg(F.count("*").alias("n"), F.min("place").alias("kept")).where("n > 1")
    again = keys.join(repeated, list(MESSAGE_KEY)).where("place != kept").select("place")
    before = keys.join(known, BLOCK).where("offset between first and last").select("place")
    # Few messages are copies, so Spark can send their places to the texts.
    copies = cut_lineage(again.union(before).distinct())
    fresh = batch.select("*", place.alias("place")).join(copies, "place", "left_anti").drop("place")
    now = keys.select(*BLOCK, F.col("offset").alias("first"), F.col("offset").alias("last"))
    store.commit(
        as_dealt=["messages"],
        messages=fresh.withColumn(PART, F.lit(str(store.version + 1))),
        applied=merged_ranges(known.unionByName(now)).select("*", _part()))
