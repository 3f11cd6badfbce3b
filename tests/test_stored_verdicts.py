"""Repair of the stored verdicts after a stop, and their comparison with fresh ones."""

from __future__ import annotations

import os

import pytest

from paysentry.operators import messages as M
from paysentry.plans import stored_verdicts as S
from paysentry.sources import tables as T

from oracle import duck

# The messages that a complete verdict table holds, each with the verdict that may stay.
KEPT_SQL = """WITH pos AS (SELECT DISTINCT topic, msg_partition, msg_offset FROM payment_messages),
top AS (SELECT * FROM stream_commits WHERE batch_id = (SELECT max(batch_id) FROM stream_commits)),
wanted AS (
  SELECT p.*, c.batch_id, true AS committed FROM pos p JOIN stream_commits c USING (topic, msg_partition)
  WHERE msg_offset >= start_offset AND msg_offset < end_offset AND commit_ts IS NOT NULL
  UNION ALL
  SELECT p.*, CASE WHEN msg_offset < end_offset THEN batch_id ELSE batch_id + 1 END, false FROM pos p JOIN top USING (topic, msg_partition)
  WHERE msg_offset >= end_offset OR (commit_ts IS NULL AND msg_offset >= start_offset)),
valid AS (
  SELECT DISTINCT topic, msg_partition, msg_offset, batch_id, prediction_ml, true AS committed FROM stream_verdicts
  WHERE (batch_id, run_id) IN (SELECT (batch_id, max(run_id)) FROM stream_verdicts GROUP BY batch_id) AND prediction_ml IS NOT NULL)
SELECT msg_partition, msg_offset, batch_id, prediction_ml
FROM wanted LEFT JOIN valid USING (topic, msg_partition, msg_offset, batch_id, committed)"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_message_has_one_verdict_and_valid_ones_stay(spark, data_root, tmp_dir, folder):
    base = os.path.join(data_root, folder)
    con = duck(base)
    kept = {tuple(r[:3]): r[3] for r in con.execute(KEPT_SQL).fetchall()}
    target = os.path.join(tmp_dir, "verdicts")
    rows = S.complete_stopped_stream(spark, base, target=target).collect()
    found = {(r["msg_partition"], r["msg_offset"], r["batch_id"]): r for r in rows}
    assert len(found) == len(rows) and found.keys() == kept.keys()
    assert any(v is None for v in kept.values())
    for key, verdict in kept.items():
        assert found[key]["rescored"] == (verdict is None)
        assert found[key]["prediction_ml"] in ((-1, 1) if verdict is None else (verdict,))


def test_repair_of_lost_and_cut_off_batches(spark, tmp_dir):
    """Made-up payments: batch 0 is whole, 1 lost, 2 cut off, 3 was never committed, and two messages came later."""
    value = '{"amount": %d, "currency_pair": "EUR/USD"}'
    messages = spark.createDataFrame([("t", 0, k, bytearray((value % k).encode())) for k in (*range(42), 5)],
                                     "topic string, msg_partition int, msg_offset long, value binary")
    commits = spark.createDataFrame([(b, "t", 0, 10 * b, 10 * b + 10, None if b == 3 else "2026-01-01") for b in range(4)],
                                    "batch_id long, topic string, msg_partition int, start_offset long, end_offset long, commit_ts string")
    stored = [(k, 0, 0, 1) for k in range(10)] + [(k, 0, 1, -1) for k in range(10)]  # written again by the next run
    stored += [(k, 2, 1, -1) for k in range(20, 25)] + [(25, 2, 1, None), (24, 2, 1, -1), (7, 2, 1, 1)] + [(30, 3, 1, -1)]
    verdicts = spark.createDataFrame([("t", 0, *r) for r in stored],
                                     "topic string, msg_partition int, msg_offset long, batch_id long, run_id long, prediction_ml long")
    completed = S.completed_verdicts(messages, commits, verdicts, n=15)
    path = os.path.join(tmp_dir, "verdicts")
    for _ in range(2):  # a repeated repair replaces its own batches
        S.write_completed(completed, path)
        rows = spark.read.parquet(path).orderBy("msg_offset").collect()
        assert [r["msg_offset"] for r in rows] == list(range(42))
        assert [r["batch_id"] for r in rows] == [k // 10 for k in range(42)]
        assert [r["msg_offset"] for r in rows if not r["rescored"]] == [*range(10), *range(20, 25)]
        assert all(r["prediction_ml"] == -1 for r in rows if not r["rescored"])
        assert all(r["prediction_ml"] in (-1, 1) for r in rows)


def test_comparison_of_stored_and_fresh_verdicts(spark):
    fresh = spark.createDataFrame([("t", 0, k, k // 4, -1 if k % 4 == 0 else 1) for k in range(12)],
                                  "topic string, msg_partition int, msg_offset long, batch_id long, fresh long")
    stored = [(0, 0, 0, 1), (1, 0, 0, 1), (0, 0, 1, -1), (1, 0, 1, -1), (1, 0, 1, -1), (2, 0, 1, None), (4, 1, 2, 1), (3, 1, 2, -1)]
    verdicts = spark.createDataFrame([("t", 0, *r) for r in stored],
                                     "topic string, msg_partition int, msg_offset long, batch_id long, run_id long, prediction_ml long")
    by_batch = sorted(map(tuple, S.compare_by_batch(fresh, verdicts).collect()))
    assert by_batch == [(0, 1, 4, 2, 2, 1, 1, 0.5), (1, 2, 4, 1, 0, 1, 0, 0.0), (2, None, 4, 0, 0, 0, 0, None)]
    by_run = sorted(map(tuple, S.compare_by_run(fresh, verdicts).collect()))
    assert by_run == [(0, 0, 2, 2, 0, 1, 0, 0.5), (0, 1, 3, 2, 2, 1, 1, 0.5), (1, 2, 1, 1, 0, 1, 0, 0.0)]


def test_comparison_on_tables(spark, sf001):
    rows = S.stream_vs_history_verdicts(spark, sf001).collect()
    messages = M.unique_positions(T.payment_messages(spark, sf001).select(*M.POSITION))
    committed = S.expected_messages(messages, T.stream_commits(spark, sf001)).where("committed").groupBy("batch_id").count()
    assert {r["batch_id"]: r["messages"] for r in rows} == {r["batch_id"]: r["count"] for r in committed.collect()}
    for r in rows:
        assert (r["run_id"] is None) == (r["compared"] == 0)
        if r["compared"]:
            assert r["agreement"] == pytest.approx((r["compared"] - r["stored_flagged"] - r["fresh_flagged"] + 2 * r["both_flagged"]) / r["compared"])
