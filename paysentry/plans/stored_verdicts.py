"""Jobs over the verdicts that the scoring stream has stored: repair after a stop, and comparison with fresh ones.

`stream_verdicts` holds what each run of the stream wrote for each micro-batch.
Rows with the same batch_id and run_id are one write, rows may be stored twice,
and a write may have been cut off. Of a batch's writes the latest counts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.operators import batches as B
from paysentry.operators import messages as M
from paysentry.plans.detector import CTX, committed_messages, score_contexts
from paysentry.plans.stream_log import require_clean_log, restart_plan
from paysentry.session import materialize, scratch_path
from paysentry.sources import tables as T
from paysentry.sources.audit_sink import write_partitions

IN_BATCH = [*M.POSITION, "batch_id"]
# Offsets of a batch that share a file of the completed table, so that no task writes a huge batch alone.
OFFSETS_PER_FILE = 1 << 22


def stored_writes(verdicts: DataFrame) -> DataFrame:
    """Each write's verdict for each message, once: position, batch_id, run_id, stored (null if none was given)."""
    return verdicts.groupBy(*IN_BATCH, "run_id").agg(F.min("prediction_ml").alias("stored"))


def latest_runs(verdicts: DataFrame) -> DataFrame:
    """Rows (batch_id, run_id): the latest write of each batch that has one."""
    return verdicts.groupBy("batch_id").agg(F.max("run_id").alias("run_id"))


def latest_write(verdicts: DataFrame) -> DataFrame:
    """The verdicts of each batch's latest write, once each."""
    return stored_writes(verdicts.join(latest_runs(verdicts), ["batch_id", "run_id"], "left_semi"))


# ---------------------------------------------------------------- repair after a stop

def expected_messages(positions: DataFrame, commits: DataFrame) -> DataFrame:
    """The messages that a complete verdict table holds, once each: position, batch_id, committed.

    These are the messages of committed batches, of the batch that a restart
    replays, and of the batch that it forms from all later messages.
    """
    done = B.assign_batches(positions, commits).where("committed").select(*IN_BATCH, "committed")
    again = restart_plan(positions, commits).select(*IN_BATCH, F.lit(False).alias("committed"))
    return done.unionByName(again)


def completed_verdicts(messages: DataFrame, commits: DataFrame, verdicts: DataFrame,
                       n: int = B.DEFAULT_CONTEXT_ROWS) -> DataFrame:
    """One verdict for each expected message: position, batch_id, prediction_ml, rescored.

    A valid stored verdict stays. All others are computed in their batch's
    sliding context, and only the payloads of these contexts are parsed.
    """
    expected = B.with_arrival_rank(expected_messages(M.unique_positions(messages.select(*M.POSITION)), commits))
    # A verdict counts under the batch that holds its message, and only if that batch was committed.
    valid = latest_write(verdicts).drop("run_id").withColumn("committed", F.lit(True))
    known = materialize(expected.join(valid, [*IN_BATCH, "committed"], "left"))
    lacking = materialize(known.where("stored is null").select("batch_id").distinct())
    members = B.sliding_membership(known.select(*IN_BATCH, "arrival_rank"), n, of=lacking)
    read = messages.join(members.select(*M.POSITION).distinct(), M.POSITION, "left_semi")
    inputs = M.parsed_messages(read, ["amount", "currency_pair"])
    scored = score_contexts(members.join(inputs, M.POSITION), ["topic", "batch_id"])
    fresh = scored.where("in_batch").select(*IN_BATCH, F.col("prediction_ml").alias("fresh"))
    return (known.join(fresh, IN_BATCH, "left")
            .select(*IN_BATCH, F.coalesce("stored", "fresh").alias("prediction_ml"), F.col("stored").isNull().alias("rescored")))


def write_completed(completed: DataFrame, path: str) -> None:
    """Write the verdicts to a table partitioned by batch_id; each batch replaces what the table held of it as a whole."""
    dealt = completed.select("msg_partition", "msg_offset", "batch_id", "prediction_ml", "rescored").repartition(
        "batch_id", F.floor(F.col("msg_offset") / OFFSETS_PER_FILE))
    write_partitions(dealt, path, ["batch_id"])


def complete_stopped_stream(spark: SparkSession, base_dir: str, n: int = B.DEFAULT_CONTEXT_ROWS,
                            target: str | None = None) -> DataFrame:
    """Complete the stored verdicts after the stream has stopped, write them to `target`, and return that table.

    Every message of a committed batch and all that a restart would read has
    one verdict afterwards; rescored marks those that were lost, cut off, null
    or never written. Refuses to run when the offset log's ranges are inconsistent.
    """
    commits = T.stream_commits(spark, base_dir)
    require_clean_log(commits)
    completed = completed_verdicts(T.payment_messages(spark, base_dir), commits, T.stream_verdicts(spark, base_dir), n)
    path = target or scratch_path(spark, os.path.join("completed-verdicts", uuid.uuid4().hex))
    write_completed(completed, path)
    return spark.read.parquet(path).select("msg_partition", "msg_offset", F.col("batch_id").cast("bigint").alias("batch_id"),
                                           "prediction_ml", "rescored")


# ---------------------------------------------------------------- stored against fresh verdicts

def fresh_verdicts(spark: SparkSession, base_dir: str, n: int = B.DEFAULT_CONTEXT_ROWS) -> DataFrame:
    """A new verdict for every committed message, in its batch's sliding context: position, batch_id, fresh."""
    ranked = committed_messages(spark, base_dir, ["amount", "currency_pair"])
    scored = score_contexts(B.sliding_membership(ranked, n), ["topic", "batch_id"])
    return materialize(scored.where("in_batch").select(*IN_BATCH, F.col("prediction_ml").alias("fresh")))


def _agreement(pairs: DataFrame, by: list[str]) -> DataFrame:
    """Counts of both sides' flags among the compared messages, and the share of equal verdicts."""
    both, stored, fresh = F.col("stored").isNotNull(), F.col("stored") == -1, F.col("fresh") == -1
    counts = pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(both).alias("compared"), F.count_if(stored).alias("stored_flagged"),
        F.count_if(both & fresh).alias("fresh_flagged"), F.count_if(stored & fresh).alias("both_flagged"),
        F.count_if(F.col("stored") == F.col("fresh")).alias("_equal"))
    return counts.withColumn("agreement", F.try_divide(F.col("_equal").cast("double"), F.col("compared").cast("double"))).drop("_equal")


AGREEMENT = ["messages", "compared", "stored_flagged", "fresh_flagged", "both_flagged", "agreement"]


def compare_by_batch(fresh: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row for each batch of `fresh`: how far its latest stored write agrees; run_id is null if it has none."""
    pairs = fresh.join(latest_write(verdicts).drop("run_id"), IN_BATCH, "left")
    return _agreement(pairs, ["batch_id"]).join(latest_runs(verdicts), "batch_id", "left").select("batch_id", "run_id", *AGREEMENT)


def compare_by_run(fresh: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row for each batch and run that wrote it, so that a restart that changed verdicts shows.

    messages counts those of the batch that the run stored.
    """
    pairs = fresh.join(stored_writes(verdicts), IN_BATCH)
    return _agreement(pairs, ["batch_id", "run_id"]).select("batch_id", "run_id", *AGREEMENT)


def stream_vs_history_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each committed batch's stored verdicts against a fresh scoring of the same messages."""
    return compare_by_batch(fresh_verdicts(spark, base_dir), T.stream_verdicts(spark, base_dir))


def verdict_agreement_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same figures for every write of a batch, the replaced ones included."""
    return compare_by_run(fresh_verdicts(spark, base_dir), T.stream_verdicts(spark, base_dir))
