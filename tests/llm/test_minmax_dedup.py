"""Near duplicates against comparing all pairs, on tables and on made-up texts."""

import random

import numpy as np
import pytest
from test_ngram_join import expected, result

from paysentry.llm import minmax_dedup as mm, set_links


def test_near_duplicates_of_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    found = mm.near_duplicates(spark, sf001)
    assert result(found) == expected(docs, 4, 80)
    assert found.where("kept != (doc_id = component_id)").count() == 0


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(5)
    shared, own = draw.integers(0, 1 << 63, (80, 400), np.uint64), draw.integers(0, 1 << 63, (160, 50), np.uint64)
    sets = [np.unique(np.append(shared[k // 2], own[k])) for k in range(160)] + [np.array([7], np.uint64)]
    values = mm.signatures(sets)
    equal = (values[0:160:2] == values[1:160:2]).mean(axis=0)
    assert abs(equal[:mm.PERMUTATIONS].mean() - 0.8) < 0.02 and abs(equal[mm.PERMUTATIONS:].mean() - 0.8) < 0.02
    assert (values[160, :mm.PERMUTATIONS] == values[160, mm.PERMUTATIONS:]).all()


@pytest.mark.parametrize("slice_shingles", [400, 3000, 1 << 20])
def test_made_up_copies(spark, monkeypatch, slice_shingles):
    monkeypatch.setattr(set_links, "SLICE_SHINGLES", slice_shingles)
    draw = random.Random(slice_shingles)
    base = [f"w{draw.randint(0, 5000)}" for _ in range(90)]
    docs = [(-1, None), (0, ""), (1, "one"), (2, "One"), (3, "one two"), (4, " one\ntwo "), (5, "one two three"), (6, "x" * 50_000)]
    for k in range(10, 130):  # near copies, and texts that are nearly so
        words = list(base)
        for _ in range(draw.randint(0, 5)):
            words[draw.randrange(90)] = f"x{draw.randint(0, 9)}"
        docs.append((k, " ".join(words)))
    docs += [(k, docs[20][1]) for k in range(300, 330)]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as cluster", "1 as bands", "2 as place").repartition(5)
    plain = expected(docs, 5, 80)
    assert len({g for _, g in plain.values()}) > 9
    assert result(mm.link_documents(df)) == plain
    assert mm.link_documents(df.limit(0)).count() == 0
