"""Encodings against the tiktoken library, exact round trips, and edits against encoding anew."""

import hashlib
import os
import random

import pytest
import tiktoken

from paysentry.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
SCRAPS = [" ", "  ", "\n", " \n", "\t", "\x1c", "\x85", " ", "\xa0", "the", "The's", "'ll", "x", "ß", "é", "é", "12345",
          "!!", "...", "日本語", "😀", "‍", "Ελλάς", "don't", "\r\n", "_", "<|endoftext|>", "aaaaaaaaaa"]


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe.Encoder(byte_bpe.read_ranks(RANKS))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def test_same_ids_as_library(encoder, library):
    draw = random.Random(5)
    texts = ["".join(draw.choices(SCRAPS, k=draw.randint(0, 12))) for _ in range(4000)] + [" " * 300, "ab" * 20_000]
    for text in texts:
        ids = encoder.encode(text).tolist()
        assert ids == library.encode_ordinary(text), repr(text)
        assert encoder.decode(ids) == text.encode()


def test_neighbours_against_merging(encoder):
    draw = random.Random(7)
    common = [t for t in encoder.ranks if len(t) < 4]
    for tokens in (common, list(encoder.ranks)):
        for _ in range(20_000):
            a, b = draw.choice(tokens), draw.choice(tokens)
            assert encoder._fits(encoder.ranks[a], encoder.ranks[b]) == (encoder.merged(a + b) == [a, b]), (a, b)
    assert all(encoder.merged(t) == [t] for t in draw.sample(list(encoder.ranks), 5000))


def test_appending_and_editing_equal_encoding_anew(encoder):
    draw = random.Random(6)
    data = "".join(draw.choices("thereisanotherword", k=400)).encode()
    last = encoder.last_tokens(data)
    for _ in range(200):
        start = draw.randint(0, len(data))
        stop = min(len(data), start + draw.randint(0, 5))
        data, last = encoder.replaced(data, last, start, stop, "".join(draw.choices("therions", k=draw.randint(0, 5))).encode())
        assert last == encoder.last_tokens(data)
    assert encoder.last_tokens(data + b"ing", list(last)) == encoder.last_tokens(data + b"ing")


def test_digests_of_documents(spark, sf0001, library):
    texts = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    rows = byte_bpe.document_tokens(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_null_empty_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (2, "a b", "z")], "doc_id long, text string, tokens string")
    rows = byte_bpe.encode(docs, RANKS).collect()
    assert [bytes(r["tokens"]["decoded"]) for r in rows] == [b"", b"", b"a b"]
    assert byte_bpe.token_digests(docs.limit(0), RANKS).count() == 0
