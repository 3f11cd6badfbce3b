"""Explained alerts, delays of verdicts, and the detector that learns from labels."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from paysentry.plans import label_model as L
from paysentry.plans import verdict_reports as V

from oracle import compare, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    for job, sql in ((V.explain_alerts, V.EXPLAIN_ALERTS_SQL), (V.verdict_delay_by_day, V.VERDICT_DELAY_BY_DAY_SQL)):
        ok, msg = compare(job(spark, base), duck(base), sql)
        assert ok, msg


def test_counts_of_lower_amounts(spark):
    draw = random.Random(4)
    values = [draw.choice([0.0, -2.5, 1e-12, 1e300, float("inf"), float("-inf"), 7.0, draw.random() * 10 ** draw.randint(0, 9)]) for _ in range(2000)]
    found = V.amounts_below(spark.createDataFrame([(1, v) for v in values], "context_batch_id long, _x double")).collect()
    assert len(found) == len(set(values))
    for r in found:
        assert (r["_same"], r["_below"]) == (values.count(r["_x"]), sum(v < r["_x"] for v in values))


def test_learned_detector(spark, sf001, tmp_dir):
    folder = os.path.join(tmp_dir, "model")
    rows = L.train_on_labels(spark, sf001, folder=folder).collect()
    for label, least, most in ((True, 0.9, 1.0), (False, 0.0, 0.01)):
        verdicts = [r["prediction_ml"] for r in rows if r["is_synthetic_fraud"] is label]
        assert least <= verdicts.count(-1) / len(verdicts) <= most
    assert all(0 <= r["fraud_score"] <= 1 for r in rows)
    assert max(r["fraud_score"] for r in rows if r["prediction_ml"] == 1) <= min(r["fraud_score"] for r in rows if r["prediction_ml"] == -1)
    confusion = spark.read.parquet(os.path.join(folder, "confusion")).groupBy("detector").agg(F.sum("messages")).collect()
    assert sorted(map(tuple, confusion)) == [("labels", len(rows)), ("stream", len(rows))]


def test_without_labels_of_both_kinds_all_is_normal(spark, sf001, tmp_dir):
    rows = L.train_on_labels(spark, sf001, split_ts="2000-01-01", folder=os.path.join(tmp_dir, "model"))
    assert rows.select("prediction_ml").distinct().collect() == [(1,)]
    ordinary = spark.createDataFrame([(5.0, "EUR/USD", False), (None, None, None)], "amount double, currency_pair string, is_synthetic_fraud boolean")
    assert not L.learn(ordinary, os.path.join(tmp_dir, "other"))
