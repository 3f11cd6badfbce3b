"""Placement laws: balance by weight, and movement only into or out of the changed shard."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paysentry.llm import sharding


def shards_of(spark, tree, rows=20_000):
    return [r[0] for r in spark.range(rows).select(sharding.place(F.col("id"), tree)["shard"]).collect()]


def test_rows_follow_weights(spark):
    tree = sharding.even_tree(10)
    tree[0][1][5] = 3.0
    counts = Counter(shards_of(spark, tree))
    assert set(counts) == set(range(10))
    for shard, n in counts.items():
        assert abs(n - 20_000 * (3 if shard == 5 else 1) / 12) < 250


def test_a_heavier_shard_only_pulls_rows_to_itself(spark):
    tree = sharding.even_tree(24)
    before = shards_of(spark, tree)
    tree[1][4][17] = 2.5
    moved = [(a, b) for a, b in zip(before, shards_of(spark, tree)) if a != b]
    assert moved and {b for _, b in moved} == {17}
    del tree[1][4][17]
    assert all(a == b for a, b in zip(before, shards_of(spark, tree)) if a != 17)


def test_a_row_is_in_the_rack_and_region_of_its_shard(spark):
    tree = sharding.even_tree(40)
    rows = spark.range(2000).select(F.col("id"), sharding.place(F.col("id"), tree, heaviest=1.0).alias("p")).select("id", "p.*").collect()
    assert {r["shard"] for r in rows} == set(range(40))
    assert all(r["shard"] in tree[r["region"]][r["rack"]] for r in rows)


def test_rows_stay_when_no_descent_takes_them(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ATTEMPTS", 1)
    before, after = (shards_of(spark, sharding.even_tree(n)) for n in (20, 21))
    assert {b for a, b in zip(before, after) if a != b} == {20}
    assert abs(after.count(20) - 20_000 / 21) < 150


def test_trees_that_do_not_fit_are_refused():
    for tree, heaviest in (({0: {0: {0: 2.0}}}, 1.0), ({0: {0: {0: 0.0}}}, 1.0), ({0: {0: {0: 1.0, 4: 1.0}}}, 1.0)):
        with pytest.raises(ValueError):
            sharding.place(None, tree, heaviest)


def test_null_keys_and_empty_tables(spark):
    keys = spark.createDataFrame([(None,), (None,), (5,)], "k long")
    placed = keys.select("k", sharding.place(F.col("k"), sharding.even_tree(3))["shard"].alias("shard"))
    assert len({r["shard"] for r in placed.collect() if r["k"] is None}) == 1
    assert sharding.with_slots(placed.limit(0), "k").collect() == []


def test_slots_have_no_gaps_even_with_repeated_and_null_keys(spark):
    keys = [None, None, -5, 3, 3, 3, 20_000, 40_000, 1 << 50]
    rows = sharding.with_slots(spark.createDataFrame([(k, 0) for k in keys], "k long, shard int"), "k").collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(keys)))
    ordered = [r["k"] for r in sorted(rows, key=lambda r: r["slot"])]
    assert ordered == keys


def test_every_document_is_placed_once(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    rows = sharding.document_shards(spark, sf001).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    slots = {}
    for r in rows:
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 16, zlib.crc32(raw))
        assert r["grown_shard"] in (r["shard"], 40)
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
