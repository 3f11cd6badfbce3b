"""Leaks against a brute-force comparison of all documents with all items."""

import functools
import re

from paysentry.llm import decontamination as d

WORD = re.compile(r"[\u0e00-\u0e7f\u3040-\u30ff\u4e00-\u9fff]|[^\W_\u0e00-\u0e7f\u3040-\u30ff\u4e00-\u9fff]+")


@functools.cache
def plain_shingles(text, width=5):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def plain_leaks(docs, items):
    found = set()
    for k, item in items:
        width = min(5, len(WORD.findall((item or "").lower())))
        wanted = plain_shingles(item, width) if width else set()
        found |= {(doc, k) for doc, text in docs if wanted and len(wanted & plain_shingles(text, width)) >= 0.8 * len(wanted) - 1e-9}
    return found


def found(df):
    return {(r["doc_id"], r["item_id"]) for r in df.collect()}


def test_same_leaks_as_brute_force_on_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    expected = plain_leaks(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert expected
    assert found(d.leaked_items(spark, sf001)) == expected
    left = d.drop_leaking_documents(docs, items)
    assert left.columns == docs.columns
    assert left.count() == docs.count() - len({doc for doc, _ in expected})


def test_odd_rows(spark):
    item = " ".join(f"w{i}" for i in range(40))
    changed = item.replace("w20 ", "other ")  # 31 of 36 shingles are left
    broken = " ".join(f"w{i}" + " x" * (i % 8 == 0) for i in range(40))
    docs = [(1, "start, " * 5000 + item.upper().replace(" ", ",  ") + " end" * 5000), (2, changed), (3, broken), (4, None),
            (5, ""), (6, "w1 w2 w3 w4"), (7, item + " " + item), (8, " ".join(f"w{i}" for i in range(30)))]
    items = [(1, item), (1, item), (2, item), (3, None), (4, ""), (5, "w1 w2 w3 w4"), (None, item), (6, "w5 w6 w7 w8 w9")]
    docs_df = spark.createDataFrame([(k, t, 0) for k, t in docs], "doc_id long, text string, n_item int")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_leaks(docs, items)
    assert {(1, None), (7, 1), (8, 6), (6, 5), (2, 5)} <= expected
    assert found(d.leaks(docs_df, items_df)) == expected
    assert found(d.leaks(docs_df, items_df.limit(0))) == set()
    assert found(d.leaks(docs_df.limit(0), items_df)) == set()


def test_short_repeated_and_unspaced_items(spark):
    """Items that stand word for word in a document are found, whatever their length, script and id."""
    items = [(1, "Who wrote Faust?"), (2, "春眠不觉晓处处闻啼鸟"), (3, "静夜思"), (None, "an item without any id at all"), (4, "the first text of this one id"),
             (4, "and a second text that has the same id"), (5, "Faust"), (6, "?!"), (7, "ใครเขียน")]
    docs = [(k, f"before {text}, after") for k, (_, text) in enumerate(items)] + [(100, "a clean text about nothing"), (101, "夜静思"), (102, None)]
    leaks = d.leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    expected = plain_leaks(docs, items)
    assert {(k, item) for k, (item, _) in enumerate(items) if item != 6} <= expected
    assert found(leaks) == expected
