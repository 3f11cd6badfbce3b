"""Laws of the detector's jobs, whose random draws leave no fixed result."""

from __future__ import annotations

import math
import os
import re

import pytest

from paysentry.plans import audit_reports, detector as D, streaming_jobs as J
from paysentry.sources import tables as T


@pytest.fixture(scope="module")
def committed(spark, sf001):
    """{(partition, offset): batch} of all committed messages."""
    rows = D.committed_messages(spark, sf001, ["amount"]).select("msg_partition", "msg_offset", "batch_id").collect()
    return {(r[0], r[1]): r[2] for r in rows}


def positions(rows):
    found = {(r["msg_partition"], r["msg_offset"]) for r in rows}
    assert len(found) == len(rows)
    return found


def most_flags(n):
    return n - 1 - math.floor(0.95 * (n - 1))


def test_latest_context_jobs(spark, sf001, committed):
    newest = set(sorted(committed, key=lambda p: (committed[p], *p))[-1000:])
    scores = {(r["msg_partition"], r["msg_offset"]): r["score"] for r in D.anomaly_scores(spark, sf001).collect()}
    assert scores.keys() == newest and all(0 < s <= 1 for s in scores.values())
    nodes = D.fit_isolation_forest(spark, sf001).toPandas()
    assert nodes["tree"].nunique() == 100 and (nodes[nodes["node"] == 1]["size"] == 256).all()
    assert (nodes[nodes["feature"].isna()].groupby("tree")["size"].sum() == 256).all() and nodes["depth"].max() <= 8
    cut = D.context_score_threshold(spark, sf001).first()
    verdicts = D.predict_context_anomalies(spark, sf001).collect()
    assert positions(verdicts) == newest and cut["context_rows"] == 1000
    assert all((r["prediction_ml"] == -1) == (r["score"] > cut["threshold"]) for r in verdicts)
    assert sum(r["prediction_ml"] == -1 for r in verdicts) == cut["flagged_rows"] <= most_flags(1000)


def test_newest_batch_is_judged_as_in_the_whole_history(spark, sf001, committed):
    history = D.score_history_by_batch(spark, sf001).collect()
    assert positions(history) == committed.keys()
    assert all(r["batch_id"] == committed[r["msg_partition"], r["msg_offset"]] and r["prediction_ml"] in (-1, 1) for r in history)
    newest = {(r["msg_partition"], r["msg_offset"]): r["prediction_ml"] for r in history if r["batch_id"] == max(committed.values())}
    batch = D.score_batch_in_context(spark, sf001).collect()
    assert {(r["msg_partition"], r["msg_offset"]): r["prediction_ml"] for r in batch} == newest


def test_recent_messages_reach_back_over_missing_offsets(spark, sf001, committed, capsys):
    recent = D.recent_messages(spark, sf001, ["amount"], 1500)
    recent.explain("formatted")
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(msg_offset", capsys.readouterr().out)
    found = positions(recent.collect())
    assert len(found) >= 1500
    assert found == {p for p, b in committed.items() if b >= min(committed[q] for q in found)}
    assert positions(D.recent_messages(spark, sf001, ["amount"], 10 ** 9).collect()) == committed.keys()


def test_whole_history_and_pairs(spark, sf001, committed):
    rows = D.score_whole_history(spark, sf001).collect()
    assert positions(rows) == committed.keys()
    assert 0 < sum(r["prediction_ml"] == -1 for r in rows) <= most_flags(len(rows))
    by_pair = D.isolation_forest_by_pair(spark, sf001).toPandas()
    assert not by_pair.duplicated(["msg_partition", "msg_offset"]).any() and by_pair["currency_pair"].notna().all()
    for _, group in by_pair.groupby("currency_pair"):
        assert (group["prediction_ml"] == -1).sum() <= most_flags(len(group))
    report = D.evaluate_detector_on_injected(spark, sf001).first()
    assert report["tp"] + report["fn"] == report["injected"] and report["tp"] + report["fp"] + report["tn"] + report["fn"] == report["row_count"] == len(committed)
    assert report["recall_rate"] > 0.4


def test_backtest_of_settings(spark, sf001, committed):
    rows = {(r["context_size"], r["flag_pct"]): r for r in D.backtest_detector_settings(spark, sf001).collect()}
    assert rows.keys() == {(n, p) for n in (500, 1000, 2000) for p in (1, 5, 10)}
    for (n, p), r in rows.items():
        assert r["messages"] == len(committed) and r["tp"] + r["fn"] == r["labelled"]
        assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == sum(rows[500, 1][c] for c in ("tp", "fp", "tn", "fn"))
        if p > 1:
            less = rows[n, {5: 1, 10: 5}[p]]
            assert less["tp"] <= r["tp"] and less["fp"] <= r["fp"]
    history = D.score_history_by_batch(spark, sf001).where("prediction_ml = -1").select("is_synthetic_fraud").toPandas()["is_synthetic_fraud"]
    assert (rows[1000, 5]["tp"], rows[1000, 5]["fp"]) == (history.eq(True).sum(), history.eq(False).sum())


def test_service_reports_do_not_depend_on_how_the_stream_is_split(spark, sf001, tmp_dir):
    """The topic lands in three parts; the stream stops after two of them and goes on later."""
    topic = T.payment_messages(spark, sf001).selectExpr("*", "msg_offset % 3 as part").cache()
    path, folder = os.path.join(tmp_dir, "payment_messages.parquet"), os.path.join(tmp_dir, "service")
    for part in range(2):
        topic.where(f"part = {part}").drop("part").coalesce(1).write.mode("append").parquet(path)
    J.topic_to_dashboard(spark, tmp_dir, folder, files_per_batch=1)
    topic.where("part = 2").union(topic.where("part = 0").limit(50)).drop("part").coalesce(1).write.mode("append").parquet(path)
    split = {r["currency_pair"]: r for r in J.topic_to_dashboard(spark, tmp_dir, folder, files_per_batch=1).collect()}
    audit = spark.read.parquet(f"{folder}/audit")
    assert audit.select("batch_id").distinct().count() == 3
    assert audit.count() == audit.select("msg_partition", "msg_offset").distinct().count()
    assert spark.read.parquet(f"{folder}/context").select("snap_batch").distinct().count() == 2
    alerts = spark.read.parquet(f"{folder}/latest_alerts").collect()
    assert sorted(map(str, alerts)) == sorted(map(str, audit_reports.newest_alerts(D.A.load_audit(audit)).collect())) and len(alerts) == 20
    whole = {r["currency_pair"]: r for r in J.topic_to_dashboard(spark, sf001).collect()}
    assert split.keys() == whole.keys()
    for pair, r in whole.items():
        s = split[pair]
        assert (r["total_tx"], r["total_volume"], r["tp"] + r["fn"], r["fp"] + r["tn"]) == (s["total_tx"], s["total_volume"], s["tp"] + s["fn"], s["fp"] + s["tn"])
