"""Trie nodes against a plain dictionary of all beginnings, and the radix tree's layouts."""

import random
import zlib
from hashlib import sha256

import pytest

from paysentry.llm import prefix_trie
from paysentry.llm.radix_tree import RadixTree


def expected(conversations):
    """conversations: {conv_id: [(role, text), ...]}"""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        below = children.get(path, [])
        leaves[path] = sum(leaves[p] for p in below) or 1
        saved[path] = own + sum(saved[p] for p in below)
        ends = sorted(c for c in members[path] if len(conversations[c]) == len(path))
        rows.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
                     leaves[path], saved[path], sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def ordered(turns):
    found = {}
    for c, n, role, text in turns:
        if c is not None:
            found.setdefault(c, []).append((n is not None, n or 0, role or "", text or ""))
    return {c: [(role, text) for *_, role, text in sorted(ts)] for c, ts in found.items()}


def rebuilt(conversations):
    result = {}
    for c, turns in conversations.items():
        h = zlib.crc32(str(c).encode()) % 6
        result[c] = conversations.get(c - c % 100, [])[:h] + turns[h:]
    return result


def test_layouts_grow_and_find_their_children():
    tree = RadixTree()
    keys = [bytes(7) + bytes([k]) + tail for k in random.Random(1).sample(range(256), 256) for tail in (b"", bytes(8), bytes(7) + b"\1")]
    for count, key in enumerate(keys):
        tree.insert(key, count)
    assert sorted(i for node, _ in tree.upwards() for i in node.ids) == list(range(len(keys)))
    for count, key in enumerate(keys):
        assert tree.insert(key, -1).ids == [count, -1]
        assert len(tree.along(key)) >= 3


@pytest.mark.parametrize("partitions", ["1", "7", "40"])
def test_made_up_conversations(spark, partitions, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 3)
    draw = random.Random(4)  # invented turns
    turns = [(c, n, draw.choice(["user", "assistant", None]), draw.choice(["", "a", "bb", "ççç", None])) for c in range(150) for n in range(draw.randint(1, 5))]
    turns += [(c, n, "user", "same") for c in range(200, 260) for n in range(3)]
    turns += [(300, None, "user", "no number"), (300, 0, "user", "x" * 30_000), (301, 0, None, None), (None, 0, "user", "nobody")]
    turns += [(302, n, "user", str(n)) for n in range(300)] + turns[:9]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as path", "2 as depth").repartition(3)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sequences = prefix_trie.turn_sequences(df)
        found = prefix_trie.prefix_nodes(sequences.selectExpr("conv_id", "turns.id as ids", "turns.n_chars as n_chars")).collect()
        assert prefix_trie.prefix_nodes(sequences.limit(0).selectExpr("conv_id", "turns.id as ids", "turns.n_chars as n_chars")).count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(map(tuple, found), key=str) == expected(ordered(turns))


def test_trie_of_conversations(spark, sf001):
    turns = [tuple(r) for r in spark.read.parquet(f"{sf001}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    found = prefix_trie.conversation_trie(spark, sf001)
    assert found.columns == prefix_trie.NODE_COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == expected(rebuilt(ordered(turns)))
