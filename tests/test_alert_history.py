"""Alert evidence against a self join, and hourly outliers at their exact limit."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pyarrow.parquet as pq
import pytest

from paysentry.plans import alert_history as H
from paysentry.plans import topic_reports as R

from oracle import compare, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_evidence_matches_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    ok, msg = compare(H.alert_evidence(spark, base), duck(base), H.ALERT_EVIDENCE_SQL)
    assert ok, msg


def test_evidence_of_a_busy_sender_with_payments_at_the_same_instant(spark, tmp_dir):
    draw = random.Random(6)  # made-up payments
    start, written = dt.datetime(2026, 2, 2), dt.datetime(2026, 3, 1)
    rows = []
    for k in range(900):
        at = start + dt.timedelta(minutes=draw.choice([draw.randint(0, 4000), 61, 60, 59]))
        sender = "busy" if k % 3 == 0 else draw.choice([None, "a", "b", "c"])
        rows.append((f"t{k % 700}", sender, draw.choice([None, "x", "y"]), draw.choice([None, float("nan"), 5.0, float(k)]), draw.choice([None, "EUR/USD", "eur/usd"]),
                     "c", draw.choice([at.strftime("%Y-%m-%dT%H:%M:%S+00:00")] * 9 + ["no date"]), False, draw.choice([-1, 1, None]), k % 5, written))
    columns = "transaction_id string, sender_id string, receiver_id string, amount double, currency_pair string, merchant_category string, timestamp string, is_synthetic_fraud boolean, prediction_ml long, batch_id long, written_at timestamp"
    pq.write_table(spark.createDataFrame(rows + rows[:20], columns).toArrow(), os.path.join(tmp_dir, "scored_payments.parquet"))
    ok, msg = compare(H.alert_evidence(spark, tmp_dir), duck(tmp_dir), H.ALERT_EVIDENCE_SQL)
    assert ok, msg


def test_velocity_exactly_at_the_limit_is_no_outlier(spark, tmp_dir):
    """One hour that differs from n - 1 equal ones lies sqrt(n - 1) deviations above the mean: exactly 3 for n = 10."""
    values = []
    for sender, hours in (("ten", 10), ("eleven", 11), ("even", 30)):
        for hour in range(hours):
            for k in range(1 if hour or sender == "even" else 7):
                values.append(json.dumps({"sender_id": sender, "timestamp": f"2026-03-{1 + hour // 24:02d}T{hour % 24:02d}:10:{k:02d}+00:00"}))
    rows = [("t", 0, k, bytearray(v.encode())) for k, v in enumerate(values + values[:3])]
    spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset long, value binary").write.parquet(
        os.path.join(tmp_dir, "payment_messages.parquet"))
    found = R.sender_velocity_outliers(spark, tmp_dir).collect()
    assert [(r["sender_id"], r["payments"], r["active_hours"]) for r in found] == [("eleven", 7, 11)]
    assert found[0]["z_payments"] == pytest.approx(10 ** 0.5)
