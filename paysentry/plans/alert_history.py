"""What investigators see beside a flagged payment: its sender's record up to that moment.

Each figure is a running aggregate over the sender's strictly earlier payments.
A busy sender's payments don't meet in one task: they are split into hours.
Within an hour a window counts what came before, and the totals of earlier hours,
a small table, are carried forward and added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.operators import audit as A
from paysentry.plans.audit_reports import AUDIT_CTE
from paysentry.session import materialize
from paysentry.sources import tables as T

ALERT = ["event_ts", "transaction_id", "sender_id", "receiver_id", "amount", "currency_pair", "batch_id"]
COUNTS = ["earlier_payments", "earlier_flagged", "earlier_to_receiver", "earlier_on_pair"]
EVIDENCE = [*COUNTS, "max_earlier_amount", "last_earlier_ts"]


def _figures(keys: list[str]) -> dict[str, tuple[Column, str]]:
    """The figures counted for a set of keys: an aggregate of rows, and the SQL aggregate that joins its parts."""
    one = F.count(F.lit(1))
    if keys == ["sender_id"]:
        return {"earlier_payments": (one, "sum"), "earlier_flagged": (F.count_if(A.is_flagged()), "sum"),
                "max_earlier_amount": (F.max("amount"), "max"), "last_earlier_ts": (F.max("event_ts"), "max")}
    return {"earlier_to_receiver" if "receiver_id" in keys else "earlier_on_pair": (one, "sum")}


def with_earlier_record(audit: DataFrame) -> DataFrame:
    """The flagged rows of a loaded audit table with the figures of `EVIDENCE`.

    Payments of the same instant don't count as earlier. Null equals nothing: an
    alert without sender or time has no record, one without receiver or pair
    none with it.
    """
    audit = audit.select(*ALERT, "prediction_ml")
    known = F.col("sender_id").isNotNull() & F.col("event_ts").isNotNull()
    rows = materialize(audit.where(known).withColumns({"_hour": F.date_trunc("hour", "event_ts"), "_at": F.unix_micros("event_ts")}))
    alerts, carried = rows, []
    for keys in (["sender_id"], ["sender_id", "receiver_id"], ["sender_id", "currency_pair"]):
        figures = _figures(keys)
        earlier_in_hour = Window.partitionBy("_hour", *keys).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
        alerts = alerts.withColumns({f"_{name}": figure.over(earlier_in_hour) for name, (figure, _) in figures.items()})
        hours = rows.groupBy(*keys, "_hour").agg(*(figure.alias(name) for name, (figure, _) in figures.items()))
        earlier_hours = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
        carried.append((keys, hours.select(*keys, "_hour", *(getattr(F, join)(name).over(earlier_hours).alias(name)
                                                             for name, (_, join) in figures.items()))))
    alerts = alerts.where(A.is_flagged())
    for keys, totals in carried:
        alerts = alerts.join(totals, [*keys, "_hour"], "left")
    for name in COUNTS:
        key = {"earlier_to_receiver": "receiver_id", "earlier_on_pair": "currency_pair"}.get(name, "sender_id")
        total = F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0))
        alerts = alerts.withColumn(name, F.when(F.col(key).isNotNull(), total).otherwise(0).cast("bigint"))
    alerts = alerts.withColumns({name: F.greatest(name, f"_{name}") for name in EVIDENCE[len(COUNTS):]})
    unknown = A.flagged(audit).where(~known).select(
        *ALERT, *(F.lit(0).cast("bigint").alias(name) for name in COUNTS),
        F.lit(None).cast("double").alias("max_earlier_amount"), F.lit(None).cast("timestamp").alias("last_earlier_ts"))
    return alerts.select(*ALERT, *EVIDENCE).unionByName(unknown)


def alert_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each flagged payment of the audit table (latest writes only) with its sender's earlier record."""
    return with_earlier_record(A.load_audit(A.latest_writes(T.scored_payments(spark, base_dir))))


ALERT_EVIDENCE_SQL = f"""WITH {AUDIT_CTE}, latest AS (
  SELECT a.*, row_number() OVER () AS id FROM audit a
  JOIN (SELECT batch_id, max(written_at) AS written_at FROM audit GROUP BY 1) USING (batch_id, written_at))
SELECT a.event_ts, a.transaction_id, a.sender_id, a.receiver_id, a.amount, a.currency_pair, a.batch_id,
       count(h.id) AS earlier_payments, count(h.id) FILTER (WHERE h.prediction_ml = -1) AS earlier_flagged,
       count(h.id) FILTER (WHERE h.receiver_id = a.receiver_id) AS earlier_to_receiver,
       count(h.id) FILTER (WHERE h.currency_pair = a.currency_pair) AS earlier_on_pair,
       max(h.amount) AS max_earlier_amount, max(h.event_ts) AS last_earlier_ts
FROM latest a LEFT JOIN latest h ON h.sender_id = a.sender_id AND h.event_ts < a.event_ts
WHERE a.prediction_ml = -1
GROUP BY a.id, a.event_ts, a.transaction_id, a.sender_id, a.receiver_id, a.amount, a.currency_pair, a.batch_id"""
