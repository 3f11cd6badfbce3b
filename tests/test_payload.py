"""Payload parsing, quarantine reasons, event times and the JSON encoder."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from paysentry.functions.payload import PAYMENT_FIELDS, PAYMENT_SCHEMA, encode_payload, payload_problem, with_parsed_payload
from paysentry.functions.times import parse_event_time
from paysentry.operators.messages import quarantine

GOOD = {"transaction_id": "t-1", "sender_id": "CMP-10001", "receiver_id": "CMP-20002", "amount": 1250.5,
        "currency_pair": "EUR/USD", "merchant_category": "Logistics",
        "timestamp": "2026-03-02T00:17:03.739933+00:00", "is_synthetic_fraud": False}


def _messages(spark, values):
    rows = [("fx-payments.v1", 0, i + 1, dt.datetime(2026, 3, 2, 0, 0, i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset bigint, broker_ts timestamp, "
                                       "msg_key binary, value binary")


def _parse(spark, values):
    df = with_parsed_payload(_messages(spark, values))
    return [r.asDict() for r in df.orderBy("msg_offset").collect()]


def test_fields_take_values_only_of_their_declared_kind(spark):
    payloads = [
        json.dumps(GOOD).encode(),
        b'{"transaction_id": 7, "amount": "12.5", "is_synthetic_fraud": "true", "sender_id": true}',
        b'{"amount": 12, "currency_pair": {"a": 1}, "extra": [1, 2], "merchant_category": null}',
        b'{"amount": NaN, "transaction_id": "x"}',
        b'{}',
    ]
    rows = _parse(spark, payloads)
    assert {k: rows[0][k] for k in PAYMENT_FIELDS} == GOOD
    assert rows[0]["payload_ok"]
    # Numbers and booleans in text fields, quoted numbers and booleans: all null.
    assert rows[1]["transaction_id"] is None and rows[1]["sender_id"] is None
    assert rows[1]["amount"] is None and rows[1]["is_synthetic_fraud"] is None
    assert rows[1]["payload_ok"]
    assert rows[2]["amount"] == 12.0 and rows[2]["currency_pair"] is None
    assert math.isnan(rows[3]["amount"]) and rows[3]["transaction_id"] == "x"
    assert rows[4]["payload_ok"] and all(rows[4][k] is None for k in PAYMENT_FIELDS)


def test_unreadable_values_give_null_fields_and_keep_the_row(spark):
    # Deliberately broken payloads, made up for this test.
    payloads = [None, b"", b"\xffA", b'{"transaction_id": "a",', b"nope", b'[{"transaction_id": "a"}]',
                b"null", b"123", b'{"transaction_id": "x\xff"}']
    rows = _parse(spark, payloads)
    assert len(rows) == len(payloads)
    for r in rows:
        assert not r["payload_ok"]
        assert all(r[k] is None for k in PAYMENT_FIELDS)


def test_quarantine_reasons(spark):
    payloads = [None, b"\xffA", b"", b'{"a":', b"[1, 2]", b"null", json.dumps(GOOD).encode(), b"{}"]
    df = quarantine(_messages(spark, payloads))
    got = {r["msg_offset"]: (r["reason"], r["value_bytes"]) for r in df.collect()}
    assert got == {1: ("null_value", None), 2: ("not_utf8", 2), 3: ("not_json", 0), 4: ("not_json", 5),
                   5: ("not_object", 6), 6: ("not_object", 4)}


def test_event_time_forms(spark):
    texts = ["2026-03-02T00:17:03.739933+00:00", "2026-03-02T00:17:03+00:00", "2026-03-02T00:17:03.5Z",
             "2026-03-02T02:17:03+02:00", "2026-02-30T00:00:00Z", "2026-03-02T00:17:03",
             "2026-03-02 00:17:03+00:00", "not a date", None, "2026-03-02T00:17:03.1234567Z"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r["ts"] for r in df.select("i", parse_event_time(F.col("t")).alias("ts")).orderBy("i").collect()]
    assert got[0] == dt.datetime(2026, 3, 2, 0, 17, 3, 739933)
    assert got[1] == dt.datetime(2026, 3, 2, 0, 17, 3)
    assert got[2] == dt.datetime(2026, 3, 2, 0, 17, 3, 500000)
    assert got[3] == dt.datetime(2026, 3, 2, 0, 17, 3)
    assert got[4:] == [None] * 6


def test_encoded_payload_parses_back_to_the_same_fields(spark):
    rows = [("t\"1", "CMP-1", None, float("nan"), "EUR/USD", "Café — line\nbreak", None, True),
            (None, None, None, None, None, None, None, None),
            ("t3", "CMP-3", "CMP-4", 1e20, " eur-usd ", "", "2026-03-02T00:00:00Z", False)]
    df = spark.createDataFrame(rows, PAYMENT_SCHEMA)
    enc = df.select(encode_payload().cast("binary").alias("value"))
    back = with_parsed_payload(enc.withColumn("msg_offset", F.lit(1))).select(*PAYMENT_FIELDS).collect()
    expected = [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows]
    assert sorted(map(tuple, back), key=str) == sorted(expected, key=str)
    text = enc.select(F.col("value").cast("string")).first()[0]
    assert list(json.loads(text).keys()) == PAYMENT_FIELDS


def test_format_event_time_round_trips(spark):
    from paysentry.functions.times import format_event_time
    times = [dt.datetime(2026, 3, 2, 0, 17, 3, 739933), dt.datetime(2026, 3, 2, 0, 17, 3), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, ts timestamp")
    out = df.select("i", format_event_time(F.col("ts")).alias("s")).orderBy("i")
    got = [r["s"] for r in out.collect()]
    assert got == ["2026-03-02T00:17:03.739933+00:00", "2026-03-02T00:17:03+00:00", None]
    back = out.select(parse_event_time(F.col("s")).alias("t")).collect()
    assert [r["t"] for r in back] == times


def test_normalize_route_spellings(spark):
    from paysentry.functions.formats import normalize_route
    texts = ["eur/usd", " EUR/USD ", "EURUSD", "EUR-USD", "\tusd-ngn\n", "EUR/USD/X", "", None, "EURUS"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(normalize_route(F.col("t"))).collect()]
    assert got == ["EUR/USD", "EUR/USD", "EUR/USD", "EUR/USD", "USD/NGN", "EUR/USD/X", "", None, "EURUS"]


def test_only_whole_json_objects_are_payments(spark):
    # payloads made up for the test: (text, readable, amount, transaction_id, reason)
    nan, inf = float("nan"), float("inf")
    cases = [('{"transaction_id":"a","amount":1.5}', True, 1.5, "a", None), ('{"transaction_id":"a"} x', False, None, None, "not_json"),
             ('{"transaction_id":"a"}{"transaction_id":"b"}', False, None, None, "not_json"), ('{"transaction_id":"a"},{}', False, None, None, "not_json"),
             ('{"transaction_id":"a"}]', False, None, None, "not_json"), ("{'transaction_id':'a'}", False, None, None, "not_json"),
             ('{"transaction_id":"a","amount":"NaN"}', True, None, "a", None), ('{"transaction_id":"a","amount":"Infinity"}', True, None, "a", None),
             ('{"transaction_id":"a","amount":Infinity}', False, None, None, "not_json"), ('{"transaction_id":"a","amount":1e400}', True, inf, "a", None),
             ('{"transaction_id":"a","amount":NaN,"is_synthetic_fraud":"true"}', True, nan, "a", None), ("[1]", False, None, None, "not_object"),
             ('{"amount":1},{}] x', False, None, None, "not_json"), ('{"amount":1},{}],[{}', False, None, None, "not_json"),
             ('{"note":Infinity,"amount":5}', False, None, None, "not_json"), ('{"note":[-INF],"amount":5}', False, None, None, "not_json"),
             ('{"note":["]","Infinity"],"transaction_id":"NaN","amount": NaN }', True, nan, "NaN", None)]
    df = spark.createDataFrame([(k, c[0].encode()) for k, c in enumerate(cases)], "k int, value binary")
    rows = with_parsed_payload(df).withColumn("reason", payload_problem()).orderBy("k").collect()
    for row, (text, ok, amount, name, reason) in zip(rows, cases):
        assert (row["payload_ok"], repr(row["amount"]), row["transaction_id"], row["reason"]) == (ok, repr(amount), name, reason), text
