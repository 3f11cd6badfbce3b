"""Ranges of offsets against plain sets of positions."""

import random

from paysentry.operators.offset_ranges import BLOCK_BITS, merge_ranges, outside_ranges, ranges_of

POSITION = "topic string, msg_partition int, msg_offset long"


def expand(ranges):
    rows = ranges.collect()
    found = [(r["topic"], r["msg_partition"], k) for r in rows for k in range(r["first"], r["last"] + 1)]
    assert len(found) == len(set(found))  # no two ranges overlap
    assert not any((r["topic"], r["msg_partition"], r["last"] + 1) in set(found) for r in rows)  # none could be joined
    return set(found)


def test_ranges_equal_sets_of_positions(spark):
    draw, edge = random.Random(4), 1 << BLOCK_BITS

    def positions(n):
        return [(draw.choice(["a", "b", None]), draw.randint(0, 1), draw.choice([0, edge - 20, 5 * edge]) + draw.randint(0, 40)) for _ in range(n)]

    first, second = positions(200), positions(200)
    nowhere = [("a", None, 3), ("a", 0, None)]
    plain = [{(t or "", p, k) for t, p, k in rows} for rows in (first, second)]
    seen = ranges_of(spark.createDataFrame(first + nowhere, POSITION))
    assert expand(seen) == plain[0]
    both = merge_ranges(seen.unionByName(ranges_of(spark.createDataFrame(second, POSITION))))
    assert expand(both) == plain[0] | plain[1]
    new = outside_ranges(spark.createDataFrame(second + nowhere, POSITION), seen).collect()
    assert sorted(map(tuple, new), key=str) == sorted([r for r in second if (r[0] or "", *r[1:]) not in plain[0]] + nowhere, key=str)


def test_a_long_range_takes_one_row(spark):
    rows = spark.range(3 << BLOCK_BITS).selectExpr("'a' AS topic", "1 AS msg_partition", "id AS msg_offset")
    assert [tuple(r) for r in ranges_of(rows).collect()] == [("a", 1, 0, (3 << BLOCK_BITS) - 1)]
    assert ranges_of(rows.limit(0)).collect() == []
    assert outside_ranges(rows, ranges_of(rows)).count() == 0
    assert outside_ranges(rows, ranges_of(rows.limit(0))).count() == 3 << BLOCK_BITS
