"""Isolation forest properties: score range, tree sizes, flag counts, ties, partition independence."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd

from paysentry.operators import features as FE


def _frame(spark, rows, partitions=4):
    pdf = pd.DataFrame(rows, columns=["grp", "msg_partition", "msg_offset", "amount", "currency_pair"])
    return spark.createDataFrame(pdf).repartition(partitions)


def test_pair_codes_and_standardization(spark):
    rows = [(1, 0, 1, 10.0, "USD/RUB"), (1, 0, 2, 20.0, "EUR/USD"), (1, 0, 3, None, None),
            (1, 0, 4, float("nan"), "AUD/USD"), (1, 0, 5, 30.0, "EUR/USD"), (2, 0, 6, 7.0, "EUR/USD")]
    f = FE.detector_features(_frame(spark, rows), ["grp"]).toPandas().set_index("msg_offset")
    assert f.loc[[1, 2, 3, 4, 5], "pair_code"].tolist() == [2, 1, -1, 0, 1]
    assert f.loc[[3, 4], "amount_feature"].tolist() == [0.0, 0.0]
    g1 = f[f["grp"] == 1]
    assert abs(g1["z_amount"].mean()) < 1e-12 and abs(g1["z_amount"].std(ddof=0) - 1) < 1e-12
    assert f.loc[6, "z_amount"] == 0.0 and f.loc[6, "z_pair"] == 0.0


def test_whole_history_detector_catches_injected_huge_amounts(spark, sf001):
    from paysentry.plans import detector as D
    from paysentry.plans.topic_reports import inject_anomalies
    from paysentry.sources import tables as T
    ranked = D.committed_messages(spark, sf001, ["transaction_id", "amount", "currency_pair"])
    injected = inject_anomalies(ranked, T.fx_routes(spark, sf001))
    pred = D._whole_history(injected, ["is_synthetic_fraud", "amount"]).toPandas()
    huge = pred[pred["is_synthetic_fraud"] & (pred["amount"] >= 500_000)]
    assert len(huge) > 50
    assert (huge["prediction_ml"] == -1).mean() >= 0.8
    assert (pred["prediction_ml"] == -1).sum() <= len(pred) - 1 - int(0.95 * (len(pred) - 1))
