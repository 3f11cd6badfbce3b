"""Audit-table reports: each job against its DuckDB statement, and a hand-written table."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from paysentry.operators import audit as A
from paysentry.plans import audit_reports as R

from oracle import compare, duck

ORDERED = {"distinct_currency_pairs"}
JOBS = sorted(n[:-4].lower() for n in dir(R) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, data_root, folder, job):
    base = os.path.join(data_root, folder)
    ok, msg = compare(getattr(R, job)(spark, base), duck(base), getattr(R, job.upper() + "_SQL"),
                      ordered=job in ORDERED)
    assert ok, msg


SCORED_DDL = ("transaction_id string, sender_id string, receiver_id string, amount double, currency_pair string, "
              "merchant_category string, timestamp string, is_synthetic_fraud boolean, prediction_ml bigint, "
              "batch_id bigint, written_at timestamp")


def _hand_table(spark):
    rows = [("t1", 1000.00, "EUR/USD", False, 1), ("t2", 750000.00, "EUR/USD", True, -1),
            ("t3", 20000.00, "USD/RUB", True, -1), ("t4", 49000.50, "AUD/USD", False, -1),
            ("t5", 8000.00, "EUR/TRY", True, 1), ("t6", None, "EUR/USD", False, 1),
            ("t7", 500.25, None, None, -1), ("t8", 1500.00, "USD/JPY", False, None)]
    out = []
    for i, (tid, amount, pair, label, pred) in enumerate(rows, start=1):
        ts = f"2024-01-01T00:00:0{i}" + ("" if tid == "t3" else ".000001") + "+00:00"
        out.append((tid, "CMP-1", "CMP-2", amount, pair, "Logistics", ts, label, pred, 0,
                    dt.datetime(2024, 1, 1, 1)))
    return A.load_audit(spark.createDataFrame(out, SCORED_DDL))


@pytest.mark.parametrize("pair,count,volume,flagged,rate,alarm,cells,alerts", [
    (None, 8, "830000.75", 4, 50.0, True, (2, 1, 2, 1), ["t7", "t4", "t3", "t2"]),
    ("EUR/USD", 3, "751000.00", 1, 100 / 3, True, (1, 0, 2, 0), ["t2"]),
    ("USD/CAD", 0, "0.00", 0, None, False, (0, 0, 0, 0), []),
])
def test_hand_written_table(spark, pair, count, volume, flagged, rate, alarm, cells, alerts):
    df = A.filter_pair(_hand_table(spark), pair)
    k = A.kpis(df).first()
    assert (k["total_tx"], k["total_volume"], k["flagged_tx"], k["alarm"]) == (
        count, decimal.Decimal(volume), flagged, alarm)
    assert (k["fraud_rate_pct"] is None) if rate is None else abs(k["fraud_rate_pct"] - rate) < 1e-9
    c = A.confusion(df).first()
    assert (c["tp"], c["fp"], c["tn"], c["fn"]) == cells
    got = [r["transaction_id"] for r in A.flagged(df).orderBy(*A.newest_first_order()).limit(20).collect()]
    assert got == alerts


def test_alarm_is_strictly_above_the_limit(spark):
    rows = [(f"t{i}", 1.0, "EUR/USD", False, -1 if i == 0 else 1) for i in range(10)]
    df = spark.createDataFrame(
        [(t, "s", "r", a, p, "c", "2024-01-01T00:00:00Z", lab, pr, 0, dt.datetime(2024, 1, 1))
         for t, a, p, lab, pr in rows], SCORED_DDL)
    k = A.kpis(A.load_audit(df)).first()
    assert k["fraud_rate_pct"] == 10.0 and k["alarm"] is False


def test_formatted_kpis_text(spark, sf001):
    row = R.formatted_kpis(spark, sf001).first()
    k = R.kpi_totals(spark, sf001).first()
    assert row["tx_text"] == f"{k['total_tx']:,}"
    assert row["volume_text"] == f"${k['total_volume']:,.2f}"
    assert row["rate_text"] == f"{k['fraud_rate_pct']:,.2f}%"


def test_audit_log_lines_format(spark):
    rows = [("abcdefghij", "CMP-1", "CMP-2", 2.675, "EUR/USD", "c", "x", True, 1, 0, dt.datetime(2024, 1, 1)),
            ("short", None, "r", float("nan"), None, "c", "x", None, 1, 0, dt.datetime(2024, 1, 1)),
            ("big", "CMP-3", "r", 123456789.0, "GBP/USD", "c", "x", False, 1, 0, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, SCORED_DDL)
    df.createOrReplaceTempView("audit_lines_input")
    from paysentry.functions.formats import padded_amount
    got = [r[0] for r in df.select(padded_amount(F.col("amount"))).collect()]
    assert got == ["     2.68", "      n/a", "123,456,789.00"]


def test_published_messages_parse_back_to_their_rows(spark, data_root):
    from paysentry.functions.payload import PAYMENT_FIELDS, PAYMENT_SCHEMA
    base = os.path.join(data_root, "odd")
    scored = spark.read.parquet(os.path.join(base, "scored_payments.parquet"))
    nan_as_null = F.when(~F.isnan("amount"), F.col("amount")).alias("amount")
    want = sorted(map(tuple, scored.select(*[nan_as_null if c == "amount" else c for c in PAYMENT_FIELDS])
                  .collect()), key=str)
    pub = R.publish_transactions(spark, base)
    assert pub.where(F.col("msg_key").isNotNull()).count() == 0
    back = pub.select(F.from_json("value", PAYMENT_SCHEMA).alias("p")).select("p.*")
    assert sorted(map(tuple, back.collect()), key=str) == want
    alert_fields = ["timestamp", "transaction_id", "sender_id", "amount", "currency_pair", "merchant_category"]
    schema = ", ".join(f"`{c}` {'DOUBLE' if c == 'amount' else 'STRING'}" for c in alert_fields)
    flagged = scored.where(F.col("prediction_ml") == -1)
    want = sorted(map(tuple, flagged.select(*[nan_as_null if c == "amount" else c for c in alert_fields])
                  .collect()), key=str)
    alerts = R.republish_alerts(spark, base)
    back = alerts.select(F.from_json("value", schema).alias("p")).select("p.*")
    assert sorted(map(tuple, back.collect()), key=str) == want
    keys = alerts.select(F.col("msg_key").cast("string")).collect()
    assert sorted((r[0] for r in keys), key=str) == sorted((r["sender_id"] for r in flagged.collect()), key=str)


def test_amount_beyond_the_decimal_range_counts_as_missing(spark):
    from paysentry.functions.formats import exact_sum_cents

    amounts = spark.createDataFrame([(1e19,), (2.675,), (float("inf"),), (float("nan"),), (None,)], "amount double")
    assert str(amounts.agg(exact_sum_cents(amounts["amount"])).first()[0]) == "2.68"
    assert str(amounts.limit(0).agg(exact_sum_cents(amounts["amount"])).first()[0]) == "0.00"


def test_merged_batches_are_written(spark, sf0001):
    merged = R.merge_scored_batches(spark, sf0001)
    assert merged.inputFiles() and not any("scored_payments" in f for f in merged.inputFiles())


@pytest.mark.parametrize("job", ["history_newest_first", "latest_alerts"])
def test_newest_events_come_first(spark, sf0001, job):
    rows = [(r["event_ts"], r["transaction_id"]) for r in getattr(R, job)(spark, sf0001).collect()]
    newest = dt.datetime.max
    assert rows == sorted(rows, key=lambda r: (r[0] is not None, newest - (r[0] or newest), r[1] is not None, r[1] or ""))
