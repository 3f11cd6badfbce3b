"""Accuracy on documents held out, the Viterbi pass against trying all sequences, and mixed texts."""

import itertools

import numpy as np

from paysentry.llm import language_id as li


def test_accuracy_on_documents_held_out(spark, sf001):
    langs = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect())
    rows = li.document_languages(spark, sf001).collect()
    assert len(rows) == len(langs)
    held = [(r["lang_pred"], langs[r["doc_id"]]) for r in rows if r["held_out"] and langs[r["doc_id"]]]
    assert len(held) > 100
    assert sum(a == b for a, b in held) >= 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_best_sequences_equal_the_best_of_all():
    draw = np.random.default_rng(1)
    scores, lengths = draw.normal(0, 9, (30, 3)), np.array([4, 0, 6, 1, 5])
    words = draw.integers(0, 30, lengths.sum())
    found, start = li.best_sequences(scores, words, lengths), 0
    for n in lengths:
        own = scores[words[start:start + n]]

        def total(path):
            return sum(own[i, p] for i, p in enumerate(path)) - li.SWITCH_PENALTY * sum(a != b for a, b in zip(path, path[1:]))
        best = max(itertools.product(range(3), repeat=int(n)), key=total)
        assert tuple(found[start:start + n]) == best
        start += n


def test_every_language_is_learned_from_different_documents(spark, monkeypatch):
    monkeypatch.setattr(li, "TRAINING_DOCUMENTS", 50)
    rows = spark.range(20_000).selectExpr("if(id = 7, 'zzz', if(id % 3 = 0, 'aaa', concat('bbb ', id))) as text", "if(id = 7, 'rare', 'common') as lang")
    learned = []
    monkeypatch.setattr(li, "WordModel", learned.extend)
    li.learn(rows)
    counts = {(lang, what): n for lang, what, n in learned}
    assert counts["rare", "zzz"] == 1
    assert counts.get(("common", "aaa"), 0) <= 1
    assert 20 <= counts["common", "bbb"] <= 90


def test_spans_scripts_and_odd_texts(spark):
    # sentences made up for the test
    english, german = "the cat sat on the mat and then it went away to the house ", "der hund lief durch den wald und kam nicht nach hause "
    greek = "η γάτα κάθισε στο χαλί και έφυγε "
    training = spark.createDataFrame([(english * 9, "en"), (german * 9, "de"), (greek * 9, "el"), (None, "xx"), ("abc", None)], "text string, lang string")
    texts = [english * 3 + german * 2, greek, None, "", "12 34 --", english * 20_000, "γάτα", "½ ² Ⅷ"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as score", "1 as language")
    rows = {r["doc_id"]: r["language"] for r in li.identify(docs, li.learn(training)).collect()}
    assert [(s["lang"], s["first_word"], s["n_words"]) for s in rows[0]["spans"]] == [("en", 0, 42), ("de", 42, 22)]
    assert [rows[k]["lang_pred"] for k in range(8)] == ["en", "el", "und", "und", "und", "en", "el", "und"]
    kept = li.keep_known_languages(docs, training)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 5, 6]
    assert li.keep_known_languages(docs, training.limit(0)).count() == 0
