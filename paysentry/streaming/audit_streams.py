"""Streams over the audit table: running headline figures and the alert feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysentry.functions.formats import cents
from paysentry.operators import audit as A


def running_pair_figures(audit_stream: DataFrame) -> DataFrame:
    """Running per-pair totals (null pair its own group); the state store keeps them across batches."""
    loaded = A.load_audit(audit_stream)
    return loaded.groupBy("currency_pair").agg(
        F.count(F.lit(1)).alias("total_tx"),
        F.sum(cents(F.col("amount"))).alias("volume"),
        F.count_if(A.is_flagged()).alias("flagged_tx"))


def start_running_kpis(audit_stream: DataFrame, sink_path: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Maintain the per-pair totals; after each batch the complete table replaces the sink."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink_path)

    writer = (running_pair_figures(audit_stream).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def kpis_from_pair_totals(per_pair: DataFrame, limit: float = A.DEFAULT_ALARM_LIMIT) -> DataFrame:
    """Headline rows from per-pair totals: one 'all' row plus one row per pair."""
    cols = ["total_tx", "total_volume", "flagged_tx"]
    per_pair = per_pair.select("currency_pair", "total_tx",
                               F.coalesce(F.col("volume"), F.lit(0)).cast("decimal(20,2)").alias("total_volume"),
                               "flagged_tx")
    all_row = per_pair.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in cols]).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("currency_pair"), *cols)
    pairs = per_pair.select(F.lit("pair").alias("scope"), "currency_pair", *cols)
    out = all_row.unionByName(pairs).withColumn("total_volume", F.col("total_volume").cast("decimal(20,2)"))
    out = A.with_rate_and_alarm(out, limit)
    return out.select("scope", "currency_pair", "total_tx", "total_volume", "flagged_tx",
                      "fraud_rate_pct", "alarm")


def alert_rows(audit_stream: DataFrame) -> DataFrame:
    """Flagged rows with the alert columns."""
    loaded = A.flagged(A.load_audit(audit_stream))
    return loaded.select("event_ts", "transaction_id", "sender_id", "amount", "currency_pair",
                         "merchant_category", "batch_id")


def start_alert_feed(audit_stream: DataFrame, sink_path: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Append every newly flagged row to a Parquet sink (exactly once through the checkpoint)."""
    writer = (alert_rows(audit_stream).writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
