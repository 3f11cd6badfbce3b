"""Topic jobs on the odd tables (nulls, copies, repeated keys) against pandas brute force."""

from __future__ import annotations

import json
import math
import os
from bisect import bisect_left, bisect_right

import pandas as pd
import pytest

from paysentry.plans import topic_reports as R
from paysentry.plans import stream_log as S


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def raw(odd):
    return pd.read_parquet(os.path.join(odd, "payment_messages.parquet"))


def _unique(raw):
    return raw.drop_duplicates(["topic", "msg_partition", "msg_offset"])


def _payload(v):
    if v is None:
        return None
    try:
        obj = json.loads(bytes(v).decode("utf-8"), parse_constant=lambda c: float(c))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def test_partition_offset_summary(spark, odd, raw):
    got = R.partition_offset_summary(spark, odd).toPandas().set_index("msg_partition").sort_index()
    u = _unique(raw).groupby("msg_partition")
    assert got["messages"].tolist() == u.size().tolist()
    assert got["min_offset"].tolist() == u["msg_offset"].min().tolist()
    assert got["landed_repeats"].tolist() == (raw.groupby("msg_partition").size() - u.size()).tolist()


def test_duplicate_ids_and_retries(spark, odd, raw):
    u = _unique(raw).copy()
    u["p"] = u["value"].map(_payload)
    u["tid"] = u["p"].map(lambda p: p.get("transaction_id") if p and isinstance(p.get("transaction_id"), str) else None)
    has = u[u["tid"].notna()]
    want = has.groupby("tid").agg(messages=("tid", "size"), payloads=("value", lambda s: len(set(map(bytes, s)))))
    want = want[want["messages"] >= 2]
    got = R.duplicate_transaction_ids(spark, odd).toPandas().set_index("transaction_id").sort_index()
    assert got.index.tolist() == sorted(want.index.tolist())
    assert got["messages"].tolist() == want.sort_index()["messages"].tolist()
    assert got["distinct_payloads"].tolist() == want.sort_index()["payloads"].tolist()
    retries = R.producer_retry_dedup(spark, odd).toPandas()
    assert retries["copies"].sum() == len(has)


def test_heavy_senders_are_exact(spark, odd, raw):
    u = _unique(raw).copy()
    u["sender"] = u["value"].map(_payload).map(
        lambda p: p.get("sender_id") if p and isinstance(p.get("sender_id"), str) else None)
    counts = u["sender"].dropna().value_counts()
    n = counts.sum()
    got = R.approx_heavy_senders(spark, odd).toPandas().set_index("sender_id")
    must = set(counts[counts >= 0.011 * n].index)
    never = set(counts[counts < 0.009 * n].index)
    assert must <= set(got.index) and not (never & set(got.index))
    for s, row in got.iterrows():
        assert abs(row["payments"] - counts[s]) <= 0.001 * n


def test_messages_by_batch_ranks_are_dense(spark, odd):
    df = S.messages_by_batch(spark, odd).toPandas().sort_values(["batch_id", "msg_partition", "msg_offset"])
    assert df["arrival_rank"].tolist() == list(range(1, len(df) + 1))


def test_inject_is_reproducible_and_about_five_percent(spark, odd):
    a = R.inject_labelled_anomalies(spark, odd).toPandas().sort_values(["msg_partition", "msg_offset"])
    b = R.inject_labelled_anomalies(spark, odd).toPandas().sort_values(["msg_partition", "msg_offset"])
    assert a.equals(b)
    share = a["is_synthetic_fraud"].mean()
    assert 0.03 < share < 0.07
    huge = a[a["is_synthetic_fraud"] & (a["amount"] >= 500000)]
    assert huge["amount"].max() <= 5_000_000


TOPIC_JOBS = sorted(n[:-4].lower() for n in dir(R) if n.endswith("_SQL") and not n.startswith("_"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", TOPIC_JOBS)
def test_job_matches_sql(spark, data_root, folder, job):
    from oracle import compare, duck
    base = os.path.join(data_root, folder)
    ok, msg = compare(getattr(R, job)(spark, base), duck(base), getattr(R, job.upper() + "_SQL"))
    assert ok, msg


def test_approx_distincts_within_five_percent(spark, sf001):
    from oracle import duck
    got = {r["broker_day"]: r for r in R.approx_distinct_counterparties_per_day(spark, sf001).collect()}
    exact = duck(sf001).execute(f"""WITH {R.PARSED_CTE}
        SELECT CAST(timezone('UTC', broker_ts) AS DATE) d, count(*), count(DISTINCT sender_id),
               count(DISTINCT receiver_id) FROM uparsed GROUP BY 1""").fetchall()
    assert len(exact) == len(got)
    for day, n, senders, receivers in exact:
        r = got[day]
        assert r["payments"] == n
        assert abs(r["senders"] - senders) <= 0.05 * senders
        assert abs(r["receivers"] - receivers) <= 0.05 * receivers


def test_approx_quantiles_within_one_percent_of_rank(spark, sf001):
    from oracle import duck
    got = {r["currency_pair"]: r for r in R.approx_amount_quantiles_by_pair(spark, sf001).collect()}
    rows = duck(sf001).execute(f"""WITH {R.PARSED_CTE}
        SELECT currency_pair, list(amount ORDER BY amount) FROM uparsed
        WHERE amount IS NOT NULL AND NOT isnan(amount) GROUP BY 1""").fetchall()
    for pair, values in rows:
        n = len(values)
        r = got[pair]
        assert r["payments"] == n
        for p, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = bisect_left(values, r[name])
            hi = bisect_right(values, r[name]) - 1
            # The value's ranks [lo, hi] must meet the band of ranks around p(n - 1)
            # (rounded outwards, since a small group has no element within 1% of n).
            target, slack = p * (n - 1), 0.01 * n
            assert lo <= math.ceil(target + slack) and hi >= math.floor(target - slack), (pair, name)



def test_injection_keeps_all_payments_without_high_risk_routes(spark, sf0001):
    from paysentry.sources import tables as T
    parsed = R._parsed(spark, sf0001, ["amount", "currency_pair"])
    routes = T.fx_routes(spark, sf0001).where("risk_tier = 'standard'")
    assert R.inject_anomalies(parsed, routes).count() == parsed.count()
