"""The scoring stream: refit the detector on every micro-batch's sliding context.

For each non-empty micro-batch b the detector's context is the last
max(n, size of b) messages in arrival order (batch, msg_partition, msg_offset),
b included. A forest is fitted on the context and only b's messages get their
verdicts, which are written to the audit table's partition batch_id = b.

State lives in files, not in the Spark driver's memory:

* the context after batch b (its last n messages) is written as a snapshot. Two
  are kept: batch b reads the newest one before b and replaces the other, so a
  replayed batch sees exactly the context it saw the first time, and no batch
  reads more than two snapshots;
* a landed copy of a topic may hold a message twice, however late. What has been
  scored is remembered as ranges of offsets, in two snapshots like the context's,
  so that this memory grows with the gaps between offsets, not with the messages;
* the audit sink replaces partition b on every write, so a replay leaves one
  copy of b's rows (exactly once per batch_id);
* offsets are in the query's checkpoint, so a restart continues after the last
  committed batch and replays the batch that was planned but not committed.

An empty micro-batch writes nothing and leaves the context unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from paysentry.functions.payload import PAYMENT_FIELDS, with_parsed_payload
from paysentry.operators.batches import DEFAULT_CONTEXT_ROWS
from paysentry.operators.offset_ranges import merge_ranges, outside_ranges, ranges_of
from paysentry.plans.detector import score_context
from paysentry.session import materialize, scratch_scope
from paysentry.sources.audit_sink import write_batch, write_partitions

# Columns kept in a context snapshot: identity, arrival order and model inputs.
SNAPSHOT_COLUMNS = ["batch_id", "msg_partition", "msg_offset", "amount", "currency_pair"]
# Columns of the scored rows written to the audit sink.
VERDICT_COLUMNS = ["msg_partition", "msg_offset", *PAYMENT_FIELDS, "prediction_ml", "batch_id", "written_at"]


def _arrival_desc():
    return [F.col("batch_id").desc(), F.col("msg_partition").desc(), F.col("msg_offset").desc()]


class ContextBatchScorer:
    """foreachBatch function that scores a micro-batch in its sliding context.

    With `landed`, messages that an earlier batch held are left out.
    """

    def __init__(self, sink_path: str, state_path: str, n: int = DEFAULT_CONTEXT_ROWS, landed: bool = False):
        self.sink_path = sink_path
        self.state_path = state_path
        self.seen_path = f"{state_path.rstrip('/')}_seen" if landed else None
        self.n = n
        # This run's own work folder: batches of the run reuse it, other runs never touch it.
        self.work_path = f"{state_path.rstrip('/')}_work/{uuid.uuid4().hex[:12]}"

    def snapshot_before(self, spark: SparkSession, path: str, batch_id: int) -> tuple[DataFrame | None, int]:
        """The newest snapshot in `path` written before `batch_id` (None for the first batch), and the slot that is free."""
        try:
            earlier = spark.read.parquet(path).where(F.col("snap_batch") < F.lit(batch_id))
        except AnalysisException:
            return None, 0
        newest = earlier.agg(F.max(F.struct("snap_batch", "slot")).alias("m")).first()["m"]
        if newest is None:
            return None, 0
        return earlier.where(F.col("slot") == newest["slot"]).drop("snap_batch", "slot"), 1 - newest["slot"]

    def write_snapshot(self, rows: DataFrame, path: str, batch_id: int, slot: int) -> None:
        write_partitions(rows.withColumns({"snap_batch": F.lit(batch_id).cast("bigint"), "slot": F.lit(slot)}), path, ["slot"])

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        # Intermediate tables of a batch replace those of the previous batch.
        with scratch_scope(self.work_path):
            self.score_batch(batch_df, batch_id)

    def score_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        seen, seen_slot = self.snapshot_before(spark, self.seen_path, batch_id) if self.seen_path else (None, 0)
        if self.seen_path:
            batch_df = batch_df.dropDuplicates(["topic", "msg_partition", "msg_offset"])
        if seen is not None:
            batch_df = outside_ranges(batch_df, seen)
        batch = with_parsed_payload(batch_df).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        batch = materialize(batch.select("topic", "msg_partition", "msg_offset", "batch_id", *PAYMENT_FIELDS))
        size = batch.count()
        if not size:
            return
        members = batch.select(*SNAPSHOT_COLUMNS).withColumn("in_batch", F.lit(True))
        prev, slot = self.snapshot_before(spark, self.state_path, batch_id)
        if prev is not None and size < self.n:
            older = prev.orderBy(*_arrival_desc()).limit(self.n - size)
            members = members.unionByName(older.withColumn("in_batch", F.lit(False)))
        predicted = score_context(members, ["in_batch"])
        verdicts = predicted.where(F.col("in_batch")).select("msg_partition", "msg_offset", "prediction_ml")
        scored = batch.join(verdicts, on=["msg_partition", "msg_offset"]).withColumn("written_at", F.current_timestamp())
        write_batch(scored.select(*VERDICT_COLUMNS), self.sink_path)
        self.write_snapshot(members.select(*SNAPSHOT_COLUMNS).orderBy(*_arrival_desc()).limit(self.n),
                            self.state_path, batch_id, slot)
        if self.seen_path:
            ranges = ranges_of(batch)
            self.write_snapshot(ranges if seen is None else merge_ranges(ranges.unionByName(seen)), self.seen_path, batch_id, seen_slot)


def score_stream(stream: DataFrame, sink_path: str, state_path: str, checkpoint: str,
                 n: int = DEFAULT_CONTEXT_ROWS, available_now: bool = False, landed: bool = True) -> StreamingQuery:
    """Start the scoring stream over a topic stream.

    A landed copy may hold a message twice, so the offsets already scored are kept
    beside the context. Kafka delivers each position once: pass landed=False, and
    they aren't kept.
    """
    writer = (stream.writeStream
              .foreachBatch(ContextBatchScorer(sink_path, state_path, n, landed))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
