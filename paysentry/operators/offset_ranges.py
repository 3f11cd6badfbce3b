"""Message positions kept as ranges of consecutive offsets.

A partition read without gaps takes one row, however many messages it has had.
Positions are (topic, msg_partition, msg_offset); ranges are (topic,
msg_partition, first, last), both ends included. A null topic counts as an empty
name. Positions without a partition or an offset belong to no range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "msg_partition"]
BLOCK_BITS = 16  # positions are sorted and looked up within blocks of 2^16 offsets


def _topic() -> Column:
    return F.coalesce("topic", F.lit("")).alias("topic")


def _block(offset: str) -> Column:
    return F.shiftright(offset, BLOCK_BITS)


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Make one range of those that overlap or follow each other."""
    in_order = Window.partitionBy(*PARTITION).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("_starts", F.coalesce((F.col("first") > reached + 1).cast("int"), F.lit(1)))
    numbered = starts.withColumn("_number", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*PARTITION, "_number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_number")


def ranges_of(positions: DataFrame) -> DataFrame:
    """The ranges that hold exactly these positions."""
    known = (positions.where("msg_partition IS NOT NULL AND msg_offset IS NOT NULL")
             .select(_topic(), "msg_partition", "msg_offset").distinct().withColumn("_block", _block("msg_offset")))
    row = F.row_number().over(Window.partitionBy(*PARTITION, "_block").orderBy("msg_offset"))
    runs = known.withColumn("_run", F.col("msg_offset") - row).groupBy(*PARTITION, "_block", "_run").agg(
        F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last"))
    return merge_ranges(runs.drop("_block", "_run"))


def outside_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages whose position lies in none of the ranges.

    Ranges are first cut down to the blocks of offsets that the messages touch,
    so that a message meets only the ranges of its own block.
    """
    touched = messages.select(_topic(), "msg_partition", _block("msg_offset").alias("block")).distinct()
    near = touched.join(ranges, PARTITION).where(F.col("block").between(_block("first"), _block("last"))).alias("near")
    message = messages.alias("message")
    return message.join(
        near,
        (F.coalesce("message.topic", F.lit("")) == F.col("near.topic"))
        & (F.col("message.msg_partition") == F.col("near.msg_partition"))
        & (_block("message.msg_offset") == F.col("near.block"))
        & F.col("message.msg_offset").between(F.col("near.first"), F.col("near.last")),
        "left_anti")
