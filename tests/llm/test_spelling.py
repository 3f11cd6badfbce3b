"""Near words against comparing all pairs, and the vocabulary against a plain count."""

import random
import re
import zlib
from collections import Counter

from paysentry.llm import spelling


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if is_near(word, w)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        form = form if form and counts[form] >= 2 * n else None
        rows[word] = [form, None, n, len(near), form and counts[form]]
    for word in rows:
        root = word
        while rows[root][0]:
            root = rows[root][0]
        rows[word][1] = root
    return {word: tuple(row) for word, row in rows.items()}


def result(df):
    assert df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = df.collect()
    found = {r["word"]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_variants_equal_plain_ones(spark, monkeypatch):
    monkeypatch.setattr(spelling, "AT_ONCE", 50)
    draw, words = random.Random(2), {"ab", "abc", "aaaaa", "aaaaaa", "aaaaaaa", "z" * 3000, "z" * 2999, "𝔞𝔟𝔠𝔡𝔢", "𝔞𝔟𝔠𝔡", "ÿabcd"}
    for _ in range(250):  # made-up words, many of them one edit apart
        word = "".join(draw.choice("abñ") for _ in range(draw.randint(2, 9)))
        words |= {word, word[1:] + "a", word + "b", word[:2] + "é" + word[3:]}
    counts = {w: draw.choice([3, 3, 5, 6, 7, 12, 30]) for w in words if len(w) > 1}
    vocab = spark.createDataFrame(list(counts.items()), "word string, n long")
    plain = expected(counts)
    assert any(form and plain[form][0] for form, *_ in plain.values())  # a chain
    assert result(spelling.variants(vocab)) == plain
    assert spelling.variants(vocab.limit(0)).count() == 0


def plain_counts(docs):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def test_vocabulary_of_odd_texts(spark):
    texts = [None, "", "Straße STRASSE straße Ärger ärger ÄRGER", "Kelvin İstanbul Kelvin", "words Words wOrds one1two", "x" * 9000] * 40
    docs = list(enumerate(texts))
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as word", "2 as run")
    found = {r["word"]: r["n"] for r in spelling.vocabulary(spelling.document_words(df)).collect()}
    assert found == plain_counts(docs)


def test_spellings_of_documents(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert result(spelling.document_spellings(spark, sf0001)) == expected(plain_counts(docs))
