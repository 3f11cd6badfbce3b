"""The scoring stream equals the table form of the detector, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from paysentry.functions.payload import PAYMENT_FIELDS, with_parsed_payload
from paysentry.operators import batches as B
from paysentry.plans import audit_reports, streaming_jobs
from paysentry.plans.detector import score_contexts
from paysentry.sources.kafka import MESSAGE_SCHEMA, landed_topic_stream
from paysentry.streaming.scoring import score_stream

N = 30


def _batch_file(spark, folder, batch, start_offset, size, seed):
    """Write one file of topic messages; the payments are made up for the test."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(size):
        payload = {"transaction_id": f"tx-{batch}-{i}", "sender_id": "CMP-10001", "receiver_id": "CMP-20002",
                   "amount": float(round(rng.lognormal(9, 1), 2)),
                   "currency_pair": str(rng.choice(["EUR/USD", "GBP/USD", "USD/NGN"])),
                   "merchant_category": "Logistics", "timestamp": "2026-03-02T00:00:00+00:00",
                   "is_synthetic_fraud": False}
        value = json.dumps(payload).encode() if i % 11 else b"not json"  # some unreadable payloads
        rows.append(("fx", i % 2, start_offset + i, dt.datetime(2026, 3, 2, batch, 0, i % 60), None, value))
    rows.append(rows[0])  # a landing copy of the first message
    pdf = pd.DataFrame(rows, columns=[f.name for f in MESSAGE_SCHEMA.fields])
    spark.createDataFrame(pdf, MESSAGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"part-{batch}"))
    time.sleep(1.1)  # distinct modification times keep the file order


def _table_form(spark, folder, batches):
    frames = [spark.read.parquet(os.path.join(folder, f"part-{b}", "*.parquet")).withColumn(
        "batch_id", F.lit(b).cast("bigint")) for b in batches]
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    df = with_parsed_payload(df.dropDuplicates(["topic", "msg_partition", "msg_offset"]))
    ranked = B.with_arrival_rank(df.select("batch_id", "msg_partition", "msg_offset", *PAYMENT_FIELDS))
    members = B.sliding_membership(ranked, N)
    pred = score_contexts(members, ["batch_id", *PAYMENT_FIELDS]).where("in_batch")
    return {(r["msg_partition"], r["msg_offset"]): r["prediction_ml"] for r in pred.collect()}


def test_stream_equals_table_across_restart(spark, tmp_dir):
    topic = os.path.join(tmp_dir, "topic")
    sink, state, ckpt = (os.path.join(tmp_dir, x) for x in ("audit", "context", "checkpoint"))
    _batch_file(spark, topic, 0, 100, 20, 1)
    _batch_file(spark, topic, 1, 120, 25, 2)

    def run():
        stream = landed_topic_stream(spark, os.path.join(topic, "*"), max_files_per_trigger=1)
        q = score_stream(stream, sink, state, ckpt, n=N, available_now=True)
        q.awaitTermination()

    run()
    first = spark.read.parquet(sink).count()
    assert first == 45
    _batch_file(spark, topic, 2, 145, 40, 3)
    run()  # restart from the checkpoint: only the new file is read
    out = spark.read.parquet(sink).toPandas()
    assert len(out) == 85 and not out.duplicated(["msg_partition", "msg_offset"]).any()
    assert out["prediction_ml"].notna().all()
    # Epoch ids may skip numbers (a no-data epoch advances the watermark); files map to three batches.
    assert out.groupby("batch_id").size().sort_index().tolist() == [20, 25, 40]
    want = _table_form(spark, topic, [0, 1, 2])
    got = {(r.msg_partition, r.msg_offset): r.prediction_ml for r in out.itertuples()}
    assert got == want


def test_running_kpis_survive_a_restart(spark, tmp_dir, data_root):
    from paysentry.operators import audit as A
    from paysentry.streaming import audit_streams as AS
    scored = spark.read.parquet(os.path.join(data_root, "odd", "scored_payments.parquet"))
    parts = scored.randomSplit([0.5, 0.5], seed=3)
    folder = os.path.join(tmp_dir, "audit")
    sink, ckpt = os.path.join(tmp_dir, "kpis"), os.path.join(tmp_dir, "kpis-ckpt")

    def run():
        stream = spark.readStream.schema(scored.schema).parquet(os.path.join(folder, "*"))
        AS.start_running_kpis(stream, sink, ckpt, available_now=True).awaitTermination()

    parts[0].write.parquet(os.path.join(folder, "part-a"))
    run()
    time.sleep(1.1)
    parts[1].write.parquet(os.path.join(folder, "part-b"))
    run()  # restart: the state store carries the first part's totals
    got = {(r["scope"], r["currency_pair"]): tuple(r)[2:] for r in
           AS.kpis_from_pair_totals(spark.read.parquet(sink)).collect()}
    loaded = A.load_audit(scored)
    want_all = A.kpis(loaded).first()
    assert got[("all", None)] == tuple(want_all)
    per_pair = {r["currency_pair"]: tuple(r)[1:] for r in A.kpis(loaded, by=["currency_pair"]).collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "pair"} == per_pair


def test_alert_feed_resumes_without_loss_or_repeats(spark, tmp_dir, data_root):
    from paysentry.streaming import audit_streams as AS
    scored = spark.read.parquet(os.path.join(data_root, "odd", "scored_payments.parquet"))
    parts = scored.randomSplit([0.5, 0.5], seed=5)
    folder = os.path.join(tmp_dir, "audit")
    sink, ckpt = os.path.join(tmp_dir, "alerts"), os.path.join(tmp_dir, "alerts-ckpt")

    def run():
        stream = spark.readStream.schema(scored.schema).parquet(os.path.join(folder, "*"))
        AS.start_alert_feed(stream, sink, ckpt, available_now=True).awaitTermination()

    parts[0].write.parquet(os.path.join(folder, "part-a"))
    run()
    time.sleep(1.1)
    parts[1].write.parquet(os.path.join(folder, "part-b"))
    run()
    got = sorted(map(tuple, spark.read.parquet(sink).select("transaction_id", "batch_id").collect()), key=str)
    want = sorted(map(tuple, scored.where("prediction_ml = -1").select("transaction_id", "batch_id").collect()),
                  key=str)
    assert got == want


def test_late_messages_are_scored_once_and_feed_the_reports(spark, tmp_dir):
    """Files arrive out of time order by days, with copies of earlier messages; the sink is a full audit table."""
    topic, rows = os.path.join(tmp_dir, "topic"), []
    for batch, day in enumerate([20, 27, 2]):  # payments made up for the test
        value = json.dumps({"transaction_id": f"tx-{batch}", "amount": 100.0 + batch, "currency_pair": "EUR/USD"}).encode()
        rows = rows[:2] + [("fx", 0, 10 * batch + i, dt.datetime(2026, 3, day), None, value) for i in range(10)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(topic, f"part-{batch}"))
        time.sleep(1.1)
    sink = os.path.join(tmp_dir, "scored_payments.parquet")
    stream = landed_topic_stream(spark, os.path.join(topic, "*"), max_files_per_trigger=1)
    score_stream(stream, sink, os.path.join(tmp_dir, "context"), os.path.join(tmp_dir, "ckpt"), n=N, available_now=True).awaitTermination()
    assert sorted(r["msg_offset"] for r in spark.read.parquet(sink).collect()) == list(range(30))
    seen = spark.read.parquet(os.path.join(tmp_dir, "context_seen"))
    newest = seen.orderBy(F.desc("snap_batch")).select("topic", "msg_partition", "first", "last").first()
    assert tuple(newest) == ("fx", 0, 0, 29) and seen.count() == 2
    assert audit_reports.kpi_totals(spark, tmp_dir).first()["total_tx"] == 30
    assert audit_reports.merge_scored_batches(spark, tmp_dir).count() == 30


def test_streams_read_tables_of_several_files(spark, sf0001, tmp_dir):
    for name in ("payment_messages", "scored_payments"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_dir}/{name}.parquet")
    for job in (streaming_jobs.read_topic_stream, streaming_jobs.stream_alert_feed, streaming_jobs.stream_running_kpis):
        one, several = (sorted(map(repr, job(spark, folder).collect())) for folder in (sf0001, tmp_dir))
        assert one and one == several


def test_a_large_batch_is_scored_by_many_tasks(spark, sf0001, tmp_dir, monkeypatch):
    from paysentry.operators import features as FE
    from paysentry.streaming.scoring import ContextBatchScorer
    plans, write = [], FE.materialize

    def watched(table):
        if "z_pair" in table.columns:
            plans.append(table._jdf.queryExecution().executedPlan().toString())
        return write(table)

    monkeypatch.setattr(FE, "materialize", watched)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        ContextBatchScorer(f"{tmp_dir}/audit", f"{tmp_dir}/context")(spark.read.parquet(f"{sf0001}/payment_messages.parquet"), 0)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(plans) == 1 and "hashpartitioning(context_batch_id" not in plans[0]  # one key would gather all rows
