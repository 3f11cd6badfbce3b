"""JDBC round trip of the audit table on an in-memory Derby database, and messages on their way to a topic."""

from __future__ import annotations

import datetime as dt

from paysentry.operators.audit import latest_writes
from paysentry.plans import audit_reports
from paysentry.sources import kafka
from paysentry.sources.jdbc import jdbc_append, jdbc_scan

DDL = ("transaction_id string, amount double, currency_pair string, prediction_ml bigint, "
       "batch_id bigint, written_at timestamp")


def test_append_then_scan_and_merge_replays(spark):
    url = "jdbc:derby:memory:paysentry_audit;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    t1, t2 = dt.datetime(2026, 3, 2, 1), dt.datetime(2026, 3, 2, 2)
    # Audit rows made up for the test: batch 0 written twice with different verdicts.
    first = spark.createDataFrame([("a", 10.0, "EUR/USD", 1, 0, t1), ("b", 20.0, None, -1, 0, t1),
                                   ("c", None, "GBP/USD", 1, 1, t1)], DDL)
    replay = spark.createDataFrame([("a", 10.0, "EUR/USD", -1, 0, t2), ("b", 20.0, None, -1, 0, t2)], DDL)
    jdbc_append(first, url, "AUDIT_ROWS", props)
    jdbc_append(replay, url, "AUDIT_ROWS", props)
    back = jdbc_scan(spark, url, "AUDIT_ROWS", props, partition_column="BATCH_ID", lower=0, upper=2,
                     num_partitions=2)
    assert back.count() == 5
    merged = latest_writes(back.toDF(*[c.lower() for c in back.columns]))
    got = sorted((r["transaction_id"], r["prediction_ml"]) for r in merged.collect())
    assert got == [("a", -1), ("b", -1), ("c", 1)]


def test_published_messages_reach_the_sink(spark, sf0001, monkeypatch):
    """The frame that the Kafka sink would get; no broker is needed."""
    sent = []
    monkeypatch.setattr(audit_reports, "publish", lambda df, servers, topic, key_col: sent.append((servers, topic, kafka._outgoing(df, key_col, "value"))))
    for job in (audit_reports.publish_transactions, audit_reports.republish_alerts):
        expected = sorted((m["msg_key"] or b"", m["value"].encode()) for m in job(spark, sf0001).collect())
        assert not sent and expected
        job(spark, sf0001, servers="broker:9092", topic="out")
        servers, topic, frame = sent.pop()
        assert (servers, topic, frame.dtypes) == ("broker:9092", "out", [("key", "binary"), ("value", "binary")])
        assert sorted((m["key"] or b"", m["value"]) for m in frame.collect()) == expected
