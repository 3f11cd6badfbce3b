"""Huge amounts that reach one receiver as several ordinary payments within a day.

A payment enters its sender's running total when it is made and leaves it a day
later. With both changes as rows, the total at any time is a plain running sum,
whose cost doesn't grow with the number of payments in a day. The sums run within
hours, and the hours' totals are carried forward, so that a pair of companies
with a third of all payments isn't summed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.functions.formats import cents
from paysentry.functions.payload import with_parsed_payload
from paysentry.operators import messages as M
from paysentry.plans.topic_reports import PARSED_CTE
from paysentry.session import materialize
from paysentry.sources import tables as T

HUGE_AMOUNT = 500_000
SPAN_HOURS = 24
_HOUR = 3_600_000_000  # microseconds
PAIR = ["sender_id", "receiver_id"]


def ordinary_payments(messages: DataFrame, huge: int = HUGE_AMOUNT) -> DataFrame:
    """Payments above 0 and below `huge` with both companies and a time: PAIR, at (microseconds), amount_cents.

    Messages with byte-identical values are one payment.
    """
    parsed = M.with_event_time(with_parsed_payload(messages)).select(
        F.unhex(F.sha2("value", 256)).alias("_value"), *PAIR, F.unix_micros("event_ts").alias("at"), "amount")
    # Conditions follow the removal of copies: before it, each would parse the payloads again.
    once = parsed.dropDuplicates(["_value"]).where((F.col("amount") > 0) & (F.col("amount") < huge)).dropna(subset=[*PAIR, "at"])
    return once.select(*PAIR, "at", (cents(F.col("amount")) * 100).cast("bigint").alias("amount_cents"))


def huge_totals(payments: DataFrame, huge: int = HUGE_AMOUNT, hours: int = SPAN_HOURS) -> DataFrame:
    """Pairs of companies whose running total over `hours` reaches `huge`: when first, by what, and the greatest total."""
    changes = payments.select(*PAIR, F.explode(F.array(
        F.struct("at", F.lit(1).alias("n"), "amount_cents"),
        F.struct((F.col("at") + hours * _HOUR).alias("at"), F.lit(-1).alias("n"), (-F.col("amount_cents")).alias("amount_cents")))).alias("c"))
    moments = materialize(changes.groupBy(*PAIR, "c.at").agg(F.sum("c.n").alias("n"), F.sum("c.amount_cents").alias("total"))
                          .withColumn("_hour", F.floor(F.col("at") / _HOUR)))
    earlier = Window.partitionBy(*PAIR).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy(*PAIR, "_hour").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).select(
        *PAIR, "_hour", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in ("n", "total")))
    so_far = Window.partitionBy(*PAIR, "_hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.select(*PAIR, "_hour", "at", *(F.sum(c).over(so_far).alias(c) for c in ("n", "total"))).join(
        carried, [*PAIR, "_hour"]).select(*PAIR, "at", (F.col("n") + F.col("_n")).alias("n"), (F.col("total") + F.col("_total")).alias("total"))
    # A total only rises when a payment is made, so the first and the greatest ones are at payments.
    reached = running.where(F.col("total") >= huge * 100).groupBy(*PAIR).agg(
        F.min(F.struct("at", "n", "total")).alias("first"), F.max("total").alias("peak"))

    def money(total: str) -> F.Column:
        return (F.col(total).cast("decimal(20,0)") / 100).cast("decimal(22,2)")

    return reached.select(*PAIR, F.timestamp_micros("first.at").alias("reached_ts"), F.col("first.n").alias("payments"),
                          money("first.total").alias("volume"), money("peak").alias("peak_volume"))


def split_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Senders and receivers between whom ordinary payments add up to a huge amount within 24 hours."""
    return huge_totals(ordinary_payments(T.payment_messages(spark, base_dir)))


SPLIT_PAYMENTS_SQL = f"""WITH {PARSED_CTE}, once AS (
  SELECT DISTINCT value, sender_id, receiver_id, event_ts, round(CAST(amount AS DECIMAL(38,10)), 2) AS paid FROM timed
  WHERE sender_id IS NOT NULL AND receiver_id IS NOT NULL AND event_ts IS NOT NULL AND amount > 0 AND amount < 500000),
running AS (
  SELECT sender_id, receiver_id, event_ts, count(*) OVER day AS payments, sum(paid) OVER day AS volume FROM once
  WINDOW day AS (PARTITION BY sender_id, receiver_id ORDER BY event_ts RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW))
SELECT sender_id, receiver_id, min(event_ts) AS reached_ts, arg_min(payments, event_ts) AS payments,
       CAST(arg_min(volume, event_ts) AS DECIMAL(22,2)) AS volume, CAST(max(volume) AS DECIMAL(22,2)) AS peak_volume
FROM running WHERE volume >= 500000 GROUP BY 1, 2"""
