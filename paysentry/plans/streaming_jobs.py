"""Streaming jobs run to the end of their input, returning what their sinks hold.

Each job reads a landed table as a stream, runs with an available-now trigger so it stops when the input is
consumed, and returns its sink as a DataFrame. Sinks and checkpoints live in a
fresh folder of the checkpoint area per run. Against a live topic the same
functions in `paysentry.streaming` run with the default trigger instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paysentry.functions.payload import PAYMENT_FIELDS
from paysentry.operators import audit as A
from paysentry.plans.audit_reports import AUDIT_CTE, dashboard_figures, newest_alerts
from paysentry.plans.topic_reports import read_topic_payloads
from paysentry.session import scratch_path
from paysentry.sources import tables as T
from paysentry.streaming import audit_streams as AS
from paysentry.streaming.scoring import score_stream


def _run(spark: SparkSession, job: str) -> str:
    return scratch_path(spark, f"{job}-{uuid.uuid4().hex[:12]}")


# Files of a landed table that a scoring micro-batch reads at most.
FILES_PER_BATCH = 100


def _table_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table as a stream, whether it is one file or a folder of part files."""
    table, path = T.read_table(spark, base_dir, name), T.table_path(base_dir, name)
    reader = spark.readStream.schema(table.schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if any(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        return reader.option("pathGlobFilter", f"{name}.parquet").load(base_dir)
    return reader.load(path)


def read_topic_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic read as a stream from the start: position, broker time and payload text."""
    run = _run(spark, "topic-stream")
    stream = _table_stream(spark, base_dir, T.PAYMENT_MESSAGES)
    out = read_topic_payloads(stream)
    query = (out.writeStream.format("parquet").option("path", f"{run}/sink")
                .option("checkpointLocation", f"{run}/checkpoint")
                .trigger(availableNow=True).start())
    query.awaitTermination()
    # Copies are dropped from what has arrived, so the stream needs no memory of positions.
    return (spark.read.parquet(f"{run}/sink").dropDuplicates(["topic", "msg_partition", "msg_offset"])
                 .select("topic", "msg_partition", "msg_offset", "broker_ts", "json_payload"))


def score_topic(spark: SparkSession, base_dir: str, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Score the topic as a stream into the audit table in `folder`, and return that table.

    The folder holds the stream's checkpoint and context too. Called again with
    the same folder, after a stop or when more has landed, the stream goes on
    where it was: no message is lost or scored into the table twice.
    """
    stream = _table_stream(spark, base_dir, T.PAYMENT_MESSAGES, files_per_batch)
    query = score_stream(stream, f"{folder}/audit", f"{folder}/context", f"{folder}/checkpoint", available_now=True)
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/audit")


def stream_score_payments(spark: SparkSession, base_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Score the topic as a stream: every micro-batch in its sliding context, appended once per batch."""
    audit = score_topic(spark, base_dir, _run(spark, "score-stream"), files_per_batch)
    return audit.select("msg_partition", "msg_offset", *PAYMENT_FIELDS, "prediction_ml")


def topic_to_dashboard(spark: SparkSession, base_dir: str, folder: str | None = None,
                       files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The whole service: score the topic as a stream, then report on the audit table that the stream wrote.

    Returns the dashboard's figures for all payments and for each currency pair.
    The 20 latest alerts are written beside the audit table, as `latest_alerts`.
    """
    folder = folder or _run(spark, "service")
    audit = A.load_audit(score_topic(spark, base_dir, folder, files_per_batch))
    newest_alerts(audit).write.mode("overwrite").parquet(f"{folder}/latest_alerts")
    return dashboard_figures(audit)


def stream_running_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures kept up to date as audit rows stream in (all, and per exact pair)."""
    run = _run(spark, "running-kpis")
    query = AS.start_running_kpis(_table_stream(spark, base_dir, T.SCORED_PAYMENTS), f"{run}/sink",
                                  f"{run}/checkpoint", available_now=True)
    query.awaitTermination()
    return AS.kpis_from_pair_totals(spark.read.parquet(f"{run}/sink"))


def stream_alert_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flagged audit row streamed to an alert sink."""
    run = _run(spark, "alert-feed")
    query = AS.start_alert_feed(_table_stream(spark, base_dir, T.SCORED_PAYMENTS), f"{run}/sink",
                                f"{run}/checkpoint", available_now=True)
    query.awaitTermination()
    return spark.read.parquet(f"{run}/sink").select("event_ts", "transaction_id", "sender_id", "amount",
                                                    "currency_pair", "merchant_category", "batch_id")



# ---------------------------------------------------------------- DuckDB statements of the final results
READ_TOPIC_STREAM_SQL = """SELECT DISTINCT topic, msg_partition, msg_offset, timezone('UTC', broker_ts) AS broker_ts,
       CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS json_payload
FROM payment_messages"""

STREAM_RUNNING_KPIS_SQL = f"""WITH {AUDIT_CTE}, g AS (
  SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS currency_pair, count(*) AS total_tx,
         CAST(coalesce(sum(round(CAST(amount AS DECIMAL(38,10)), 2)), 0) AS DECIMAL(20,2)) AS total_volume,
         count(*) FILTER (WHERE prediction_ml = -1) AS flagged_tx FROM audit
  UNION ALL
  SELECT 'pair', currency_pair, count(*),
         CAST(coalesce(sum(round(CAST(amount AS DECIMAL(38,10)), 2)), 0) AS DECIMAL(20,2)),
         count(*) FILTER (WHERE prediction_ml = -1) FROM audit GROUP BY currency_pair)
SELECT scope, currency_pair, total_tx, total_volume, flagged_tx,
       CAST(flagged_tx AS DOUBLE) / NULLIF(total_tx, 0) * 100 AS fraud_rate_pct,
       coalesce(CAST(flagged_tx AS DOUBLE) / NULLIF(total_tx, 0) * 100 > 10, false) AS alarm FROM g"""

STREAM_ALERT_FEED_SQL = f"""WITH {AUDIT_CTE}
SELECT event_ts, transaction_id, sender_id, amount, currency_pair, merchant_category, batch_id
FROM audit WHERE prediction_ml = -1"""
