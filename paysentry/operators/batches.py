"""Micro-batches, arrival order and sliding contexts of the scoring stream.

The scoring stream's offset log (one row per micro-batch and topic partition
with a [start_offset, end_offset) range) says which messages each micro-batch
read. Arrival order is (batch_id, msg_partition, msg_offset). The detector's
context for batch b is the last max(n, size of b) messages in that order among
batches up to b, b included.

Nothing here sorts all messages in one task:

* messages find their batch with a range join that is bucketed on blocks of
  offsets (`OFFSET_BLOCK`), so each join key holds a bounded number of rows;
* arrival ranks are bases from small count tables (per batch, per partition
  and block) plus a row number within one block;
* a context is its own batch plus, when the batch is smaller than n, the
  newest messages of earlier batches; only the last n messages of each batch
  can ever belong to a later context, so only they are joined to the (small)
  table of later batches they can reach.

The one window without a partition key runs over the per-batch summary (one
row per micro-batch), never over messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.session import materialize

# Offsets per block in the bucketed range join and in rank bases.
OFFSET_BLOCK = 4096
# Default context size of the detector (latest arrivals kept).
DEFAULT_CONTEXT_ROWS = 1000


def _block(col: str = "msg_offset") -> F.Column:
    return F.floor(F.col(col) / F.lit(OFFSET_BLOCK))


def planned_ranges(commits: DataFrame) -> DataFrame:
    """Offset-log rows that planned at least one offset, with a `committed` flag."""
    return (commits.where(F.col("end_offset") > F.col("start_offset"))
                   .select("batch_id", "topic", "msg_partition", "start_offset", "end_offset",
                           F.col("commit_ts").isNotNull().alias("committed")))


def assign_batches(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Attach batch_id and committed to each message lying in a planned range.

    `messages` must hold one row per position. Each planned range is expanded
    to the offset blocks it covers and joined on (topic, partition, block),
    then the exact bounds are checked.
    """
    ranges = planned_ranges(commits).withColumn(
        "_block", F.explode(F.sequence(_block("start_offset"),
                                       F.floor((F.col("end_offset") - 1) / F.lit(OFFSET_BLOCK)))))
    msgs = messages.withColumn("_block", _block())
    joined = msgs.join(ranges, on=["topic", "msg_partition", "_block"], how="inner").where(
        (F.col("msg_offset") >= F.col("start_offset")) & (F.col("msg_offset") < F.col("end_offset")))
    return joined.drop("_block", "start_offset", "end_offset")


def with_arrival_rank(df: DataFrame, rank_col: str = "arrival_rank") -> DataFrame:
    """Number messages from 1 in arrival order (batch_id, msg_partition, msg_offset).

    rank = (messages in earlier batches) + (messages of the batch in earlier
    partitions or blocks) + (row number within the block). The first two come
    from count tables of one row per batch and per (batch, partition, block).
    """
    df = materialize(df.withColumn("_block", _block()))
    keys = ["batch_id", "msg_partition", "_block"]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    per_batch = counts.groupBy("batch_id").agg(F.sum("_n").alias("_bn"))
    before_batch = F.sum("_bn").over(
        Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1))
    per_batch = per_batch.select("batch_id", F.coalesce(before_batch, F.lit(0)).alias("_base_b"))
    before_block = F.sum("_n").over(
        Window.partitionBy("batch_id").orderBy("msg_partition", "_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    bases = (counts.select(*keys, F.coalesce(before_block, F.lit(0)).alias("_base_pb"))
                   .join(per_batch, on="batch_id")
                   .select(*keys, (F.col("_base_b") + F.col("_base_pb")).alias("_base")))
    in_block = F.row_number().over(Window.partitionBy(*keys).orderBy("msg_offset"))
    ranked = df.join(bases, on=keys).withColumn(rank_col, (F.col("_base") + in_block).cast("bigint"))
    return materialize(ranked.drop("_block", "_base"))


def batch_summary(ranked: DataFrame, rank_col: str = "arrival_rank") -> DataFrame:
    """One row per non-empty batch: size and the rank of its last message (`end_rank`)."""
    return ranked.groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_rows"),
                                          F.max(rank_col).alias("end_rank"))


def sliding_membership(ranked: DataFrame, n: int = DEFAULT_CONTEXT_ROWS,
                       rank_col: str = "arrival_rank", of: DataFrame | None = None) -> DataFrame:
    """Rows (context_batch_id, message columns..., in_batch) of every batch's context.

    With `of` (batch_id), only the contexts of these batches are built.

    `ranked` holds the messages of the batches that count (one row each) with
    batch_id and an arrival rank over exactly those messages. The context of
    batch b is the last max(n, size of b) messages up to b: all of b, plus the
    messages of earlier batches whose rank is above end_rank(b) - n.
    """
    summary = batch_summary(ranked, rank_col)
    wanted = summary if of is None else summary.join(of, "batch_id", "left_semi")
    own = ranked if of is None else ranked.join(of, "batch_id", "left_semi")
    own = own.withColumn("context_batch_id", F.col("batch_id")).withColumn("in_batch", F.lit(True))

    # Only the newest n messages of a batch can belong to a later context.
    tails = (ranked.join(summary.select("batch_id", "end_rank"), on="batch_id")
                   .where(F.col(rank_col) > F.col("end_rank") - F.lit(n)).drop("end_rank"))
    # Pairs (earlier batch c, later batch b) where b is smaller than n and the
    # start of b's context reaches back into c: end_rank(b) - n < end_rank(c)
    # <= end_rank(b) - size(b). That window is shorter than n, so end_rank(c)
    # falls in one of two rank buckets of width n; joining on the bucket keeps
    # every join key small.
    later = wanted.where(F.col("batch_rows") < F.lit(n)).select(
        F.col("batch_id").alias("context_batch_id"), F.col("end_rank").alias("_ctx_end"),
        F.col("batch_rows").alias("_ctx_rows"))
    later = later.withColumn("_bucket", F.explode(F.array(
        F.floor((F.col("_ctx_end") - F.col("_ctx_rows")) / F.lit(n)),
        F.floor((F.col("_ctx_end") - F.col("_ctx_rows")) / F.lit(n)) - 1)))
    earlier = summary.select("batch_id", F.col("end_rank").alias("_end_c"),
                             F.floor(F.col("end_rank") / F.lit(n)).alias("_bucket"))
    pairs = (earlier.join(later, on="_bucket")
                    .where((F.col("context_batch_id") > F.col("batch_id"))
                           & (F.col("_ctx_end") - F.lit(n) < F.col("_end_c")))
                    .select("batch_id", "context_batch_id", "_ctx_end"))
    reached = (tails.join(pairs, on="batch_id")
                    .where(F.col(rank_col) > F.col("_ctx_end") - F.lit(n))
                    .drop("_ctx_end").withColumn("in_batch", F.lit(False)))
    return own.unionByName(reached)
