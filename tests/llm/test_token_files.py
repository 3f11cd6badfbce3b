"""Wavelet matrix against plain arrays; files against encoding with the library."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from paysentry.llm import token_files
from paysentry.llm.wavelet_matrix import WaveletMatrix

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


@pytest.mark.parametrize("length", [0, 1, 7, 8, 513, 5000])
def test_matrix_answers_like_an_array(length):
    values = np.random.default_rng(3).integers(0, 40, length).astype(np.uint16)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(values, 6).to_bytes())
    assert matrix.values().tolist() == values.tolist()
    draw = random.Random(4)
    for place in draw.sample(range(length), min(length, 50)):
        value = int(values[place])
        places = np.flatnonzero(values == value)
        k = int(np.searchsorted(places, place))
        assert (matrix[place], matrix.rank(value, place), matrix.select(value, k)) == (value, k, place)
    assert matrix.rank(41, length) == 0
    with pytest.raises(IndexError):
        matrix.select(41, 0)


def expected(texts):
    library, start, rows = Tokenizer.from_file(PATH), 0, []
    for doc_id, text in texts:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return rows


def test_files_of_documents(spark, sf0001):
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    assert sorted(map(tuple, token_files.document_token_files(spark, sf0001).collect())) == expected(texts)


def test_odd_texts(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 50)
    texts = [(1, None), (2, ""), (3, "  Don't\n\nSTOP  \tÉté Ёлка ΣΑΣ 12 ...!? <|endoftext|> "), (5, "é İx ﬁ"), (9, "a" * 3000), (10, "so it ends " * 99)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    files = token_files.write_files(docs, PATH, tmp_dir)
    assert files.count() > 2
    assert sorted(map(tuple, token_files.read_files(files, tmp_dir).collect())) == expected(texts)
    assert token_files.read_files(token_files.write_files(docs.limit(0), PATH, tmp_dir), tmp_dir).count() == 0
