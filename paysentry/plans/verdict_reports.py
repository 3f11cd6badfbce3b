"""Reports on the scoring stream's own verdicts: why it flagged a payment, and how long payments waited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.functions.formats import clean_amount
from paysentry.operators import batches as B
from paysentry.operators import messages as M
from paysentry.operators.quantiles import exact_percentiles
from paysentry.plans.detector import CTX, SLIDING_CONTEXT_MEMBERSHIP_SQL, committed_messages
from paysentry.plans.stored_verdicts import IN_BATCH, latest_write
from paysentry.plans.topic_reports import PARSED_CTE
from paysentry.session import materialize
from paysentry.sources import tables as T

SHOWN = ["transaction_id", "sender_id", "receiver_id", "amount", "currency_pair"]


# ---------------------------------------------------------------- why a payment was flagged

def amounts_below(members: DataFrame) -> DataFrame:
    """For each context and different amount `_x`: `_same` members have it, `_below` a smaller one.

    Amounts are counted in steps of their logarithm, and the counts of lower
    steps are added, so that no task sorts the amounts of a huge batch.
    """
    counts = members.groupBy(CTX, "_x").agg(F.count(F.lit(1)).alias("_same")).withColumn(
        "_step", F.floor(F.signum("_x") * F.log1p(F.abs("_x")) * 64))
    lower = Window.partitionBy(CTX).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    steps = counts.groupBy(CTX, "_step").agg(F.sum("_same").alias("_n")).select(
        CTX, "_step", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_steps_below"))
    in_step = Window.partitionBy(CTX, "_step").orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_same").over(in_step), F.lit(0))
    return (counts.withColumn("_below", below).join(steps, [CTX, "_step"])
            .select(CTX, "_x", "_same", (F.col("_below") + F.col("_steps_below")).alias("_below")))


def place_in_context(alerts: DataFrame, messages: DataFrame, n: int = B.DEFAULT_CONTEXT_ROWS) -> DataFrame:
    """The alerts (position, batch_id) with their payment and its place among the amounts and pairs of their context.

    `messages` are the committed ones with batch_id, arrival_rank and the fields
    of `SHOWN`. A missing amount counts as 0, as it does in the detector.
    """
    alerts = materialize(alerts)
    members = B.sliding_membership(messages.select(*IN_BATCH, "arrival_rank", "amount", "currency_pair"), n,
                                   of=alerts.select("batch_id").distinct())
    x = F.coalesce(clean_amount(F.col("amount")), F.lit(0.0)) + F.lit(0.0)  # one kind of zero
    members = materialize(members.select(CTX, x.alias("_x"), "currency_pair"))
    sizes = members.groupBy(CTX).agg(F.count(F.lit(1)).alias("context_rows"))
    pairs = members.groupBy(CTX, F.col("currency_pair").alias("_pair")).agg(F.count(F.lit(1)).alias("same_pair"))
    shown = messages.join(alerts, IN_BATCH, "left_semi").select(*IN_BATCH, *SHOWN, F.col("batch_id").alias(CTX), x.alias("_x"))
    placed = shown.join(sizes, CTX).join(amounts_below(members), [CTX, "_x"]).join(
        pairs.withColumnRenamed(CTX, "_ctx"), (F.col(CTX) == F.col("_ctx")) & F.col("currency_pair").eqNullSafe(F.col("_pair")))
    return placed.select("batch_id", "msg_partition", "msg_offset", *SHOWN, "context_rows",
                         (F.col("context_rows") - F.col("_below") - F.col("_same")).alias("higher_amounts"),
                         F.col("_below").alias("lower_amounts"), "same_pair")


def explain_alerts(spark: SparkSession, base_dir: str, n: int = B.DEFAULT_CONTEXT_ROWS) -> DataFrame:
    """Each payment that the stream flagged, and where it stood in the context that it was judged in."""
    alerts = latest_write(T.stream_verdicts(spark, base_dir)).where("stored = -1").select(*IN_BATCH)
    return place_in_context(alerts, committed_messages(spark, base_dir, SHOWN), n)


_LATEST_VERDICTS = """latest AS (
  SELECT DISTINCT topic, msg_partition, msg_offset, batch_id, prediction_ml FROM stream_verdicts
  JOIN (SELECT batch_id, max(run_id) AS run_id FROM stream_verdicts GROUP BY 1) USING (batch_id, run_id))"""

EXPLAIN_ALERTS_SQL = f"""WITH {PARSED_CTE}, {_LATEST_VERDICTS}, ctx AS ({SLIDING_CONTEXT_MEMBERSHIP_SQL}),
members AS (
  SELECT c.context_batch_id, c.in_batch, p.*, coalesce(CASE WHEN isnan(p.amount) THEN 0 ELSE p.amount END, 0) AS x
  FROM ctx c JOIN uparsed p USING (msg_partition, msg_offset))
SELECT l.batch_id, a.msg_partition, a.msg_offset, a.transaction_id, a.sender_id, a.receiver_id, a.amount, a.currency_pair,
       count(*) AS context_rows, count(*) FILTER (WHERE m.x > a.x) AS higher_amounts, count(*) FILTER (WHERE m.x < a.x) AS lower_amounts,
       count(*) FILTER (WHERE m.currency_pair IS NOT DISTINCT FROM a.currency_pair) AS same_pair
FROM latest l
JOIN members a ON a.in_batch AND a.context_batch_id = l.batch_id AND a.msg_partition = l.msg_partition AND a.msg_offset = l.msg_offset
JOIN members m ON m.context_batch_id = l.batch_id
WHERE l.prediction_ml = -1 GROUP BY ALL"""


# ---------------------------------------------------------------- how long payments waited

def judged_delays(messages: DataFrame, commits: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Messages with a verdict in their committed batch: position, broker_ts, delay_s from the broker to the commit.

    `messages` holds one row for each position.
    """
    times = commits.select("topic", "msg_partition", "batch_id", "commit_ts")
    given = latest_write(verdicts).where("stored IS NOT NULL").select(*IN_BATCH)
    held = B.assign_batches(messages, commits).where("committed").join(given, IN_BATCH, "left_semi")
    waited = F.unix_micros("commit_ts") - F.unix_micros("broker_ts")
    return held.join(times, ["topic", "msg_partition", "batch_id"]).select(*M.POSITION, "broker_ts", (waited / 1e6).alias("delay_s"))


def verdict_delay_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages, judged messages and percentiles of their delay for each UTC date of arrival."""
    messages = materialize(M.unique_positions(T.payment_messages(spark, base_dir).select(*M.POSITION, "broker_ts")))
    date = F.to_date("broker_ts").alias("broker_date")
    judged = materialize(judged_delays(messages, T.stream_commits(spark, base_dir), T.stream_verdicts(spark, base_dir))
                         .select(date, "delay_s"))
    spread = exact_percentiles(judged, ["broker_date"], "delay_s", [0.5, 0.95, 1.0], ["p50_s", "p95_s", "max_s"], "judged")
    return (messages.groupBy(date).agg(F.count(F.lit(1)).alias("messages")).join(spread, "broker_date", "left")
            .select("broker_date", "messages", F.coalesce("judged", F.lit(0)).alias("judged"), "p50_s", "p95_s", "max_s"))


VERDICT_DELAY_BY_DAY_SQL = f"""WITH {_LATEST_VERDICTS},
pos AS (SELECT DISTINCT topic, msg_partition, msg_offset, broker_ts FROM payment_messages),
delays AS (
  SELECT p.broker_ts, CASE WHEN l.prediction_ml IS NOT NULL THEN (epoch_us(c.commit_ts) - epoch_us(p.broker_ts)) / 1e6 END AS delay_s
  FROM pos p LEFT JOIN stream_commits c ON p.topic = c.topic AND p.msg_partition = c.msg_partition AND p.msg_offset >= c.start_offset
    AND p.msg_offset < c.end_offset AND c.commit_ts IS NOT NULL
  LEFT JOIN latest l ON l.topic = p.topic AND l.msg_partition = p.msg_partition AND l.msg_offset = p.msg_offset AND l.batch_id = c.batch_id)
SELECT CAST(timezone('UTC', broker_ts) AS DATE) AS broker_date, count(*) AS messages, count(delay_s) AS judged,
       quantile_cont(delay_s, 0.5) AS p50_s, quantile_cont(delay_s, 0.95) AS p95_s, max(delay_s) AS max_s
FROM delays GROUP BY 1"""
