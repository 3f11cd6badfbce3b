"""Split payments and the fields of payloads, on tables and on made-up messages."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from paysentry.plans import payload_drift as D
from paysentry.plans import split_payments as P

from oracle import compare, duck


@pytest.fixture()
def topic(spark, tmp_dir):
    def write(values):
        rows = [("t", 0, k, dt.datetime(2026, 3, 1) + dt.timedelta(seconds=k), None if v is None else bytearray(v.encode())) for k, v in enumerate(values)]
        columns = "topic string, msg_partition int, msg_offset long, broker_ts timestamp, value binary"
        df = spark.createDataFrame(rows + rows[:9], columns).withColumn("msg_key", F.lit(None).cast("binary"))
        df.coalesce(1).write.parquet(os.path.join(tmp_dir, "payment_messages.parquet"))
        con = duck(os.path.join(tmp_dir, "none"))
        con.execute(f"CREATE VIEW payment_messages AS SELECT * FROM read_parquet('{tmp_dir}/payment_messages.parquet/*.parquet')")
        return tmp_dir, con
    return write


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    for job, sql in ((P.split_payments, P.SPLIT_PAYMENTS_SQL), (D.payload_schema_drift, D.PAYLOAD_SCHEMA_DRIFT_SQL)):
        ok, msg = compare(job(spark, base), duck(base), sql)
        assert ok, msg


def test_split_payments_at_the_edges_of_a_day(spark, topic):
    draw = random.Random(8)  # made-up payments
    start = dt.datetime(2026, 3, 1, 23, 59, 59)
    values = []

    def pay(sender, receiver, amount, at):
        values.append(json.dumps({"transaction_id": str(len(values)), "sender_id": sender, "receiver_id": receiver, "amount": amount,
                                  "timestamp": at.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")}))

    day, tick = dt.timedelta(days=1), dt.timedelta(microseconds=1)
    for name, gap in (("a day apart", day), ("just within", day - tick), ("same instant", 0 * day)):
        pay(name, "r", 250_000.0, start)
        pay(name, "r", 250_000.0, start + gap)
    pay("rounded up", "r", 499_999.995, start)
    pay("huge", "r", 500_000.0, start)
    values.append(values[0])  # sent again
    for _ in range(3000):  # a busy pair, and some others
        pay("busy" if draw.random() < 0.5 else draw.choice([None, "a", "b"]), draw.choice(["x", "x", "y"]), draw.choice([0.0, -5.0, 0.004, float("nan"), 40_000.5, 9_000.25]),
            start + draw.randint(0, 9 * 86_400) * dt.timedelta(seconds=1))
    base, con = topic(values)
    found = P.split_payments(spark, base)
    ok, msg = compare(found, con, P.SPLIT_PAYMENTS_SQL)
    assert ok, msg
    senders = {r["sender_id"]: r["payments"] for r in found.where("receiver_id = 'r'").collect()}
    assert senders == {"just within": 2, "same instant": 2, "rounded up": 1}


def test_split_payments_parse_each_payload_once(spark, sf0001):
    plan = P.ordinary_payments(spark.read.parquet(f"{sf0001}/payment_messages.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]


def test_kinds_of_fields(spark, topic):
    base, _ = topic(['{"amount":NaN,"\\u0073ender_id":7,"new":[1]}', '{"amount":1e400,"new":{"a":"]"},"new":[2],"new":{}}', '{"amount":"1","Amount":true,"sender_id":null}',
                     None, "[1]", '{"amount":1} x', "{}"])
    rows = {(r["field_name"], r["json_kind"]): (r["messages"], r["declared"], r["accepted"]) for r in D.payload_schema_drift(spark, base).collect()}
    known = {k: v for k, v in rows.items() if k[0] in ("amount", "Amount", "sender_id", "new")}
    assert known == {("amount", "number"): (2, True, True), ("amount", "string"): (1, True, False), ("amount", "missing"): (1, True, False),
                     ("Amount", "boolean"): (1, False, False), ("sender_id", "number"): (1, True, False), ("sender_id", "null"): (1, True, False),
                     ("sender_id", "missing"): (2, True, False), ("new", "array"): (2, False, False), ("new", "object"): (1, False, False)}
    assert rows["timestamp", "missing"] == (4, True, False)
