"""Cases of alerts against a search from company to company, with long chains and a hub."""

from __future__ import annotations

import os
import random

import pytest

from paysentry.plans import alert_cases as C

from oracle import compare, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cases_match_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    ok, msg = compare(C.alert_cases(spark, base), duck(base), C.ALERT_CASES_SQL)
    assert ok, msg


def _cases(pairs):
    around = {}
    for pair in pairs:
        for company in pair:
            if company is not None:
                around.setdefault(company, set()).update(other for other in pair if other is not None)
    found = {}
    for start in sorted(around):
        waiting = [] if start in found else [start]
        while waiting:
            company = waiting.pop()
            if company not in found:
                found[company] = start
                waiting.extend(around[company])
    return found


def test_chains_hubs_and_lone_companies(spark):
    draw = random.Random(3)  # made-up companies
    names = [f"c{k:03d}" for k in range(150)]
    draw.shuffle(names)
    pairs = list(zip(names, names[1:]))  # one chain through all of them
    pairs += [("hub", f"h{k}") for k in range(60)] + [(f"r{draw.randint(0, 80)}", f"r{draw.randint(0, 80)}") for _ in range(50)]
    pairs += [("alone", None), (None, "Alone"), ("self", "self"), ("", "é"), (None, "hub"), ("z\U0001F600", "z�")]
    alerts = spark.createDataFrame(draw.sample(pairs, len(pairs)) + pairs[:5], "sender_id string, receiver_id string").selectExpr(
        "*", "1.005D AS amount", "CAST(NULL AS timestamp) AS event_ts")
    companies = C.company_cases(alerts)
    expected = _cases(pairs)
    assert sorted(map(tuple, companies.collect())) == sorted(expected.items())
    totals = {r["case_id"]: r for r in C.case_totals(alerts, companies).collect()}
    assert totals.keys() == set(expected.values())
    assert sum(r["alerts"] for r in totals.values()) == len(pairs) + 5
    assert float(totals["h0"]["total_volume"]) == pytest.approx(61 * 1.01)
    assert (totals["self"]["alerts"], totals["self"]["companies"], totals["self"]["first_ts"]) == (1, 1, None)


def test_no_alerts_give_no_cases(spark):
    alerts = spark.createDataFrame([], "sender_id string, receiver_id string, amount double, event_ts timestamp")
    assert C.case_totals(alerts, C.company_cases(alerts)).count() == 0
