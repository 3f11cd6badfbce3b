"""Batch assignment, arrival ranks, sliding contexts, log validation and restart plans,
checked against brute-force Python on small hand-built topics."""

from __future__ import annotations

import datetime as dt
import random


from paysentry.operators import batches as B
from paysentry.plans.stream_log import commit_log_findings, restart_plan

TOPIC = "fx-payments.v1"
COMMITS_DDL = ("batch_id bigint, topic string, msg_partition int, start_offset bigint, end_offset bigint, "
               "planned_ts timestamp, commit_ts timestamp")


def _log(ranges, uncommitted=()):
    """ranges: {batch: {partition: (start, end)}} -> offset-log rows."""
    t0 = dt.datetime(2026, 3, 2)
    rows = []
    for b, parts in ranges.items():
        for p, (s, e) in parts.items():
            commit = None if b in uncommitted else t0 + dt.timedelta(hours=b, seconds=5)
            rows.append((b, TOPIC, p, s, e, t0 + dt.timedelta(hours=b), commit))
    return rows


def _scenario(seed=7, partitions=3, sizes=(3, 0, 5, 2, 9, 1, 1, 0, 4)):
    """Messages with offset gaps spread over partitions, and a clean log covering them."""
    rnd = random.Random(seed)
    nxt = {p: 100 * (p + 1) for p in range(partitions)}
    ranges, messages = {}, []
    for b, size in enumerate(sizes):
        ranges[b] = {}
        counts = [0] * partitions
        for _ in range(size):
            counts[rnd.randrange(partitions)] += 1
        for p in range(partitions):
            start = nxt[p]
            offs = []
            o = start
            for _ in range(counts[p]):
                o += rnd.choice([0, 0, 1])  # skipped offsets
                offs.append(o)
                o += 1
            end = o if counts[p] else start
            ranges[b][p] = (start, end)
            nxt[p] = end
            messages += [(TOPIC, p, off) for off in offs]
    return ranges, messages


def _brute_contexts(messages_with_batch, n):
    order = sorted(messages_with_batch, key=lambda m: (m[0], m[1], m[2]))
    out = set()
    for b in sorted({m[0] for m in order}):
        upto = [m for m in order if m[0] <= b]
        size = sum(1 for m in order if m[0] == b)
        for m in upto[-max(n, size):]:
            out.add((b, m[1], m[2], m[0] == b))
    return out


def test_assignment_ranks_and_contexts_match_brute_force(spark):
    ranges, messages = _scenario()
    commits = spark.createDataFrame(_log(ranges), COMMITS_DDL)
    msgs = spark.createDataFrame(messages, "topic string, msg_partition int, msg_offset bigint")
    assigned = B.assign_batches(msgs, commits)
    got = {(r["batch_id"], r["msg_partition"], r["msg_offset"]) for r in assigned.collect()}
    expected = set()
    for b, parts in ranges.items():
        for (t, p, o) in messages:
            s, e = parts[p]
            if s <= o < e:
                expected.add((b, p, o))
    assert got == expected and len(got) == len(messages)

    ranked = B.with_arrival_rank(assigned)
    order = sorted(expected)
    want_rank = {m: i + 1 for i, m in enumerate(order)}
    for r in ranked.collect():
        assert r["arrival_rank"] == want_rank[(r["batch_id"], r["msg_partition"], r["msg_offset"])]

    for n in (1, 4, 7, 40):
        members = B.sliding_membership(ranked, n)
        got = {(r["context_batch_id"], r["msg_partition"], r["msg_offset"], r["in_batch"])
               for r in members.collect()}
        assert got == _brute_contexts(expected, n), n


def test_clean_log_has_no_findings_and_dirty_log_has_each_kind(spark):
    ranges, _ = _scenario()
    clean = spark.createDataFrame(_log(ranges), COMMITS_DDL)
    assert commit_log_findings(clean).count() == 0
    rows = _log(ranges, uncommitted={3})
    rows = [r for r in rows if not (r[0] == 5 and r[2] == 1)]            # batch 5 missing in partition 1
    rows = [(r[0], r[1], r[2], r[3] + (1 if (r[0], r[2]) == (2, 0) else 0), r[4], r[5], r[6]) for r in rows]
    rows = [(r[0], r[1], r[2], r[3], r[3] - 1 if (r[0], r[2]) == (6, 2) else r[4], r[5], r[6]) for r in rows]
    found = {(r["msg_partition"], r["batch_id"], r["problem"])
             for r in commit_log_findings(spark.createDataFrame(rows, COMMITS_DDL)).collect()}
    assert (0, 2, "gap") in found
    assert (1, 5, "missing_batch") in found
    assert (2, 6, "reversed_range") in found
    assert (0, 4, "commit_after_uncommitted") in found


def test_restart_replays_open_batch_then_reads_to_the_end(spark):
    ranges, messages = _scenario()
    last = max(ranges)
    commits = spark.createDataFrame(_log(ranges, uncommitted={last}), COMMITS_DDL)
    extra = [(TOPIC, p, ranges[last][p][1] + k) for p in range(3) for k in range(2)]
    msgs = spark.createDataFrame(messages + extra, "topic string, msg_partition int, msg_offset bigint")
    got = {(r["batch_id"], r["msg_partition"], r["msg_offset"], r["replayed"])
           for r in restart_plan(msgs, commits).collect()}
    want = {(last, p, o, True) for (_, p, o) in messages if ranges[last][p][0] <= o < ranges[last][p][1]}
    want |= {(last + 1, p, o, False) for (_, p, o) in extra}
    assert got == want
    committed = spark.createDataFrame(_log(ranges), COMMITS_DDL)
    got2 = {r["replayed"] for r in restart_plan(msgs, committed).collect()}
    assert got2 == {False}


def test_scoring_refuses_a_log_with_inconsistent_ranges(spark):
    import pytest

    from paysentry.plans.stream_log import OffsetLogError, require_clean_log
    ranges, _ = _scenario()
    clean = spark.createDataFrame(_log(ranges, uncommitted={3}), COMMITS_DDL)
    require_clean_log(clean)  # a commit after an uncommitted batch is reported, not fatal
    rows = [(r[0], r[1], r[2], r[3] + (1 if (r[0], r[2]) == (2, 0) else 0), r[4], r[5], r[6])
            for r in _log(ranges)]
    with pytest.raises(OffsetLogError):
        require_clean_log(spark.createDataFrame(rows, COMMITS_DDL))


def test_missing_batches_at_both_ends_and_inside(spark):
    ranges, _ = _scenario()
    top = max(ranges)
    rows = [r for r in _log(ranges)
            if not ((r[0] == 0 and r[2] == 2) or (r[0] == top and r[2] == 0) or (r[0] in (3, 4) and r[2] == 1))]
    found = {(r["msg_partition"], r["batch_id"]) for r in
             commit_log_findings(spark.createDataFrame(rows, COMMITS_DDL)).collect()
             if r["problem"] == "missing_batch"}
    assert found == {(2, 0), (0, top), (1, 3), (1, 4)}
