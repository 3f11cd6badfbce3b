"""Components against comparing all pairs, on tables and on made-up texts."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from paysentry.llm import ngram_join as nj, set_links
from paysentry.llm.components import components
from paysentry.llm.shingle_sets import shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text, width):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def roots(nodes, pairs):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def expected(docs, width, percent):
    sets = {k: plain_set(t, width) for k, t in docs}
    holders = {}
    for k, s in sets.items():
        for shingle in s:
            holders.setdefault(shingle, []).append(k)
    pairs = {p for ks in holders.values() for p in combinations(ks, 2)}
    linked = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    group = roots(sets, linked)
    return {k: (len(s), group[k]) for k, s in sets.items()}


def result(df):
    rows = df.collect()
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingles_of_odd_texts(width):
    texts = [None, "", " \n", "a", "A b", "a  b\tC", "a b c d e f", "a b a b a b a b", "É é ß", "x" * 5000, "word " * 3000, "", "the end"]
    sets = [set(s.tolist()) for s in shingle_sets(pa.array(["skipped", *texts]).slice(1), width)]
    plain = [plain_set(t, width) for t in texts]
    assert [len(s) for s in sets] == [len(s) for s in plain]
    for (a, x), (b, y) in combinations(list(zip(sets, plain)), 2):
        assert len(a & b) == len(x & y)


def test_components_equal_plain_ones(spark):
    draw = random.Random(1)
    edges = [(draw.randint(-500, 900), draw.randint(-500, 900)) for _ in range(700)] + [(k, k + 1) for k in range(2000, 2200)] + [(5000, k) for k in range(5001, 5300)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    assert found == roots(nodes, [e for e in edges if e[0] != e[1]])


def test_components_of_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    assert result(nj.near_copies(spark, sf001)) == expected(docs, 3, 90)


def test_made_up_copies(spark, monkeypatch):
    monkeypatch.setattr(set_links, "SLICE_SHINGLES", 3000)
    draw = random.Random(3)
    base = [f"w{draw.randint(0, 5000)}" for _ in range(120)]
    docs = [(-1, None), (0, ""), (1, "one"), (2, "One"), (3, "one two"), (4, " one\ntwo "), (5, "one two three")]
    for k in range(10, 160):  # a large group of near copies, some further away
        words = list(base)
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(120)] = f"x{draw.randint(0, 9)}"
        docs.append((k, " ".join(words)))
    docs += [(k, " ".join(base[:50] + [f"y{k}.{i}" for i in range(draw.randint(0, 90))])) for k in range(200, 260)]  # a shared passage
    docs += [(k, docs[20][1]) for k in range(300, 330)]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as cluster", "1 as slice").repartition(5)
    for width, percent in ((3, 90), (5, 80)):
        plain = expected(docs, width, percent)
        assert len({g for _, g in plain.values()}) > 20
        assert result(nj.link_documents(df, width, percent)) == plain
    kept = nj.keep_one_of_each(df)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == {g for _, g in plain.values()}
    assert nj.link_documents(df.limit(0), 3, 90).count() == 0


def test_near_copies_of_a_repeated_text_in_descending_order(spark):
    words = [f"w{k}" for k in range(200)]
    text, near = " ".join(words), " ".join(words[:-1])
    docs = [(9, text), (7, text), (5, near), (3, text)]
    df = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in nj.summaries(df, 3, 90).where("size(tokens) > 0").collect()} == {3, 5}
    assert result(nj.link_documents(df, 3, 90)) == expected(docs, 3, 90)


@pytest.mark.parametrize("percent", [40, 80, 90])
def test_linked_sets_have_a_part_in_common(percent):
    draw = np.random.default_rng(percent)
    for n in [*range(1, 34), 127, 128, 250]:
        a = np.unique(draw.integers(0, 1 << 63, n, np.uint64) * np.uint64(2))
        for lost in range(0, n * (100 - percent) // 100 + 1, 1 + n // 20):
            added = (n - lost) * 100 // percent - n
            if lost + added:
                b = np.unique(np.append(draw.permutation(a)[lost:], draw.integers(0, 1 << 63, added, np.uint64) * np.uint64(2)))
                assert len(np.intersect1d(nj.part_tokens(a, percent), nj.part_tokens(b, percent))), (n, lost, added)


def test_shared_passages_make_no_clusters(spark):
    draw = random.Random(8)
    passages = [[f"p{k}.{i}" for i in range(12)] for k in range(40)]
    docs = [(k, " ".join(w for j in range(8) for w in draw.choice(passages) + [f"w{k}.{j}"])) for k in range(300)]
    docs.append((300, docs[0][1] + " end"))
    sets = nj.summaries(spark.createDataFrame(docs, "doc_id long, text string"), 3, 90)
    found = nj.clusters(sets, set_links.equal_sets(sets)).collect()
    assert {0, 300} <= {r["doc_id"] for r in found} and len(found) < 10
