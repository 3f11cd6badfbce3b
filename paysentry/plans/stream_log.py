"""Jobs over the scoring stream's offset log and the topic: batches, lag, restart plan.

The offset log (`stream_commits`) has one row per micro-batch and topic
partition with the [start_offset, end_offset) range the batch read and its
commit time (null when the batch was planned but never committed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.operators import batches as B
from paysentry.operators import messages as M
from paysentry.sources import tables as T


def unique_positions(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    """One row per message position (no payload parsing), with optional extra columns."""
    cols = M.POSITION + (extra or [])
    return M.unique_positions(T.payment_messages(spark, base_dir).select(*cols))


def messages_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message inside a planned range, with its batch, commit flag and arrival rank."""
    assigned = B.assign_batches(unique_positions(spark, base_dir), T.stream_commits(spark, base_dir))
    ranked = B.with_arrival_rank(assigned)
    return ranked.select("batch_id", "msg_partition", "msg_offset", "committed", "arrival_rank")


def batch_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per planned batch: messages present, offsets planned, and whether it was skipped or committed."""
    commits = T.stream_commits(spark, base_dir)
    per_batch = commits.groupBy("batch_id").agg(
        F.sum(F.col("end_offset") - F.col("start_offset")).alias("planned_offsets"),
        F.bool_or(F.col("commit_ts").isNotNull()).alias("committed"))
    assigned = B.assign_batches(unique_positions(spark, base_dir), commits)
    counts = assigned.groupBy("batch_id").agg(F.count(F.lit(1)).alias("messages"))
    out = per_batch.join(counts, on="batch_id", how="left").withColumn(
        "messages", F.coalesce(F.col("messages"), F.lit(0)).cast("bigint"))
    return out.select("batch_id", "messages", "planned_offsets",
                      (F.col("messages") == 0).alias("skipped"), "committed")


def commit_log_findings(commits: DataFrame) -> DataFrame:
    """Problems in an offset log; a clean log gives no rows.

    reversed_range (end < start), gap / overlap (start differs from the
    previous batch's end in the partition), missing_batch (no row for a batch
    id between 0 and the log's highest), commit_after_uncommitted (a committed
    row right after an uncommitted one in the partition). The log holds one
    row per batch and partition, so the per-partition windows are small.
    """
    part = Window.partitionBy("topic", "msg_partition").orderBy("batch_id")
    log = (commits.withColumn("_prev_end", F.lag("end_offset").over(part))
                  .withColumn("_prev_open", F.lag(F.col("commit_ts").isNull()).over(part)))
    cols = ["topic", "msg_partition", "batch_id"]

    def finding(cond: F.Column, name: str) -> DataFrame:
        return log.where(cond).select(*cols, F.lit(name).alias("problem"), "start_offset", "end_offset")

    reversed_ = finding(F.col("end_offset") < F.col("start_offset"), "reversed_range")
    gap = finding(F.col("start_offset") > F.col("_prev_end"), "gap")
    overlap = finding(F.col("start_offset") < F.col("_prev_end"), "overlap")
    late_commit = finding(F.col("commit_ts").isNotNull() & F.coalesce(F.col("_prev_open"), F.lit(False)),
                          "commit_after_uncommitted")
    # Missing batches come from holes between a partition's consecutive batch
    # ids (and before its first or after its last, up to the log's highest id),
    # so the work grows with the findings, not with partitions x batches.
    top = commits.agg(F.max("batch_id").alias("_top"))
    ids = commits.select("topic", "msg_partition", "batch_id").distinct()
    ids = ids.withColumn("_prev", F.lag("batch_id").over(part))
    holes = ids.select("topic", "msg_partition",
                       F.coalesce(F.col("_prev") + 1, F.lit(0).cast("bigint")).alias("_from"),
                       (F.col("batch_id") - 1).alias("_to"))
    last = ids.groupBy("topic", "msg_partition").agg(F.max("batch_id").alias("_last")).crossJoin(
        F.broadcast(top)).select("topic", "msg_partition", (F.col("_last") + 1).alias("_from"),
                                 F.col("_top").alias("_to"))
    holes = holes.unionByName(last).where(F.col("_to") >= F.col("_from"))
    missing = holes.select("topic", "msg_partition",
                           F.explode(F.sequence(F.col("_from"), F.col("_to"))).alias("batch_id"),
                           F.lit("missing_batch").alias("problem"),
                           F.lit(None).cast("bigint").alias("start_offset"),
                           F.lit(None).cast("bigint").alias("end_offset"))
    return reversed_.unionByName(gap).unionByName(overlap).unionByName(late_commit).unionByName(missing)


def commit_log_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings of the offset-log validation."""
    return commit_log_findings(T.stream_commits(spark, base_dir))


class OffsetLogError(RuntimeError):
    """The offset log has gaps, overlaps or missing batches; scoring must not start."""


# Findings that make the batch of a message ambiguous or lose messages. A commit
# after an uncommitted batch does not: uncommitted rows are simply not scored.
FATAL_FINDINGS = ("reversed_range", "gap", "overlap", "missing_batch")


def require_clean_log(commits: DataFrame, fatal: tuple[str, ...] = FATAL_FINDINGS) -> None:
    """Raise before any scoring when the offset log has fatal findings (one small query on the log)."""
    bad = commit_log_findings(commits).where(F.col("problem").isin(*fatal)).limit(5).collect()
    if bad:
        raise OffsetLogError(f"offset log has {len(bad)}+ findings, first: {bad[0].asDict()}")


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: log end, committed position, messages not yet committed and the oldest of them."""
    commits = T.stream_commits(spark, base_dir)
    committed = (commits.where(F.col("commit_ts").isNotNull())
                        .groupBy("topic", "msg_partition")
                        .agg(F.max_by("end_offset", "batch_id").alias("committed_offset")))
    msgs = unique_positions(spark, base_dir, ["broker_ts"]).join(
        committed, on=["topic", "msg_partition"], how="left")
    pending = F.col("committed_offset").isNull() | (F.col("msg_offset") >= F.col("committed_offset"))
    out = msgs.groupBy("topic", "msg_partition").agg(
        (F.max("msg_offset") + 1).alias("log_end_offset"),
        F.first("committed_offset").alias("committed_offset"),
        F.count_if(pending).alias("lag_messages"),
        F.min(F.when(pending, F.col("broker_ts"))).alias("oldest_pending_ts"))
    return out.select("topic", "msg_partition", "log_end_offset", "committed_offset",
                      "lag_messages", "oldest_pending_ts")


def restart_plan(positions: DataFrame, commits: DataFrame) -> DataFrame:
    """What a restarted stream reads: the uncommitted last batch again, then one new batch.

    The highest planned batch L is replayed with its recorded ranges when it
    has no commit; every message at or beyond L's end offset in its partition
    forms batch L + 1. Messages below committed ends are never read again.
    """
    top = commits.agg(F.max("batch_id").alias("_last"))
    last = commits.join(F.broadcast(top), F.col("batch_id") == F.col("_last")).select(
        "topic", "msg_partition", "start_offset", "end_offset",
        F.col("commit_ts").isNull().alias("_open"), "_last")
    joined = positions.join(last, on=["topic", "msg_partition"])
    replay = joined.where(F.col("_open") & (F.col("msg_offset") >= F.col("start_offset"))
                          & (F.col("msg_offset") < F.col("end_offset")))
    fresh = joined.where(F.col("msg_offset") >= F.col("end_offset"))
    return (replay.select(F.col("_last").alias("batch_id"), *M.POSITION, F.lit(True).alias("replayed"))
                  .unionByName(fresh.select((F.col("_last") + 1).alias("batch_id"), *M.POSITION,
                                            F.lit(False).alias("replayed"))))


def resume_after_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """The messages a restarted scoring stream processes, by batch, replays marked."""
    commits = T.stream_commits(spark, base_dir)
    return restart_plan(unique_positions(spark, base_dir), commits).drop("topic")


# ---------------------------------------------------------------- DuckDB statements of the jobs
_POSITIONS = "pos AS (SELECT DISTINCT topic, msg_partition, msg_offset FROM payment_messages)"
_IN_RANGE = """m AS (
  SELECT c.batch_id, p.msg_partition, p.msg_offset, c.commit_ts IS NOT NULL AS committed
  FROM pos p JOIN stream_commits c ON p.topic = c.topic AND p.msg_partition = c.msg_partition
   AND p.msg_offset >= c.start_offset AND p.msg_offset < c.end_offset)"""

MESSAGES_BY_BATCH_SQL = f"""WITH {_POSITIONS}, {_IN_RANGE}
SELECT batch_id, msg_partition, msg_offset, committed,
       row_number() OVER (ORDER BY batch_id, msg_partition, msg_offset) AS arrival_rank FROM m"""

BATCH_ROW_COUNTS_SQL = f"""WITH {_POSITIONS}, {_IN_RANGE},
cnt AS (SELECT batch_id, count(*) AS messages FROM m GROUP BY 1),
b AS (SELECT batch_id, CAST(sum(end_offset - start_offset) AS BIGINT) AS planned_offsets,
             bool_or(commit_ts IS NOT NULL) AS committed FROM stream_commits GROUP BY 1)
SELECT b.batch_id, coalesce(cnt.messages, 0) AS messages, planned_offsets,
       coalesce(cnt.messages, 0) = 0 AS skipped, committed
FROM b LEFT JOIN cnt USING (batch_id)"""

CONSUMER_LAG_SQL = """WITH pos AS (
  SELECT DISTINCT topic, msg_partition, msg_offset, timezone('UTC', broker_ts) AS broker_ts FROM payment_messages),
co AS (SELECT topic, msg_partition, arg_max(end_offset, batch_id) AS committed_offset
       FROM stream_commits WHERE commit_ts IS NOT NULL GROUP BY ALL)
SELECT p.topic, p.msg_partition, max(p.msg_offset) + 1 AS log_end_offset, any_value(co.committed_offset) AS committed_offset,
       count(*) FILTER (WHERE co.committed_offset IS NULL OR p.msg_offset >= co.committed_offset) AS lag_messages,
       min(p.broker_ts) FILTER (WHERE co.committed_offset IS NULL OR p.msg_offset >= co.committed_offset)
         AS oldest_pending_ts
FROM pos p LEFT JOIN co ON p.topic = co.topic AND p.msg_partition = co.msg_partition GROUP BY p.topic, p.msg_partition"""

RESUME_AFTER_STOP_SQL = f"""WITH {_POSITIONS},
l AS (SELECT * FROM stream_commits WHERE batch_id = (SELECT max(batch_id) FROM stream_commits))
SELECT l.batch_id, p.msg_partition, p.msg_offset, true AS replayed
FROM pos p JOIN l ON p.topic = l.topic AND p.msg_partition = l.msg_partition
WHERE l.commit_ts IS NULL AND p.msg_offset >= l.start_offset AND p.msg_offset < l.end_offset
UNION ALL
SELECT l.batch_id + 1, p.msg_partition, p.msg_offset, false
FROM pos p JOIN l ON p.topic = l.topic AND p.msg_partition = l.msg_partition
WHERE p.msg_offset >= l.end_offset"""

COMMIT_LOG_GAPS_SQL = """WITH w AS (
  SELECT *, lag(end_offset) OVER (PARTITION BY topic, msg_partition ORDER BY batch_id) AS prev_end,
            lag(commit_ts IS NULL) OVER (PARTITION BY topic, msg_partition ORDER BY batch_id) AS prev_open
  FROM stream_commits),
expected AS (
  SELECT p.topic, p.msg_partition, unnest(range(0, t.top + 1)) AS batch_id
  FROM (SELECT DISTINCT topic, msg_partition FROM stream_commits) p,
       (SELECT max(batch_id) AS top FROM stream_commits) t)
SELECT topic, msg_partition, batch_id, 'reversed_range' AS problem, start_offset, end_offset FROM w WHERE end_offset < start_offset
UNION ALL SELECT topic, msg_partition, batch_id, 'gap', start_offset, end_offset FROM w WHERE start_offset > prev_end
UNION ALL SELECT topic, msg_partition, batch_id, 'overlap', start_offset, end_offset FROM w WHERE start_offset < prev_end
UNION ALL SELECT topic, msg_partition, batch_id, 'commit_after_uncommitted', start_offset, end_offset FROM w
  WHERE commit_ts IS NOT NULL AND prev_open
UNION ALL SELECT e.topic, e.msg_partition, e.batch_id, 'missing_batch', NULL, NULL FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM stream_commits c WHERE c.topic = e.topic AND c.msg_partition = e.msg_partition
                    AND c.batch_id = e.batch_id)"""
