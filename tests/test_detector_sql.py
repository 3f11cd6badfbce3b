"""Offset-log and context jobs against their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from paysentry.plans import detector as D
from paysentry.plans import stream_log as S

from oracle import compare, duck

JOBS = [(mod, n[:-4].lower()) for mod in (S, D) for n in sorted(dir(mod))
        if n.endswith("_SQL") and not n.startswith("_") and hasattr(mod, n[:-4].lower())]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,job", JOBS, ids=[j for _, j in JOBS])
def test_job_matches_sql(spark, data_root, folder, mod, job):
    base = os.path.join(data_root, folder)
    ok, msg = compare(getattr(mod, job)(spark, base), duck(base), getattr(mod, job.upper() + "_SQL"))
    assert ok, msg


@pytest.mark.parametrize("job", ["land_parsed_payments", "read_topic_stream", "stream_running_kpis",
                                 "stream_alert_feed"])
def test_landing_and_stream_results_match_sql(spark, data_root, job):
    from paysentry.plans import landing, streaming_jobs
    mod = landing if job == "land_parsed_payments" else streaming_jobs
    base = os.path.join(data_root, "odd")
    ok, msg = compare(getattr(mod, job)(spark, base), duck(base), getattr(mod, job.upper() + "_SQL"))
    assert ok, msg


def test_landing_twice_into_one_target_keeps_the_rows(spark, data_root, tmp_dir):
    from paysentry.plans import landing
    base = os.path.join(data_root, "odd")
    target = os.path.join(tmp_dir, "landed")
    first = landing.land_parsed_payments(spark, base, target).count()
    again = landing.land_parsed_payments(spark, base, target)
    assert again.count() == first
    assert again.select("topic", "msg_partition", "msg_offset").distinct().count() == first
