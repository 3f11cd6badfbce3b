"""Write documents as files of token ids and read them back.

Documents are dealt out in ranges of doc_id and written in that order. A file
holds the ids of consecutive documents, each followed by the end id, as one
compressed wavelet matrix behind a table of the documents' ids and lengths. It
answers which token stands at a place, how often a token occurs and where,
without being expanded. A file closes once it has `FILE_TOKENS` ids; a longer
document has a file of its own.

Null text counts as empty and leaves the end id alone. Documents with equal or
null doc_id keep their rows; their order among each other is not fixed.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from paysentry.llm.shared_files import new_folder, reading, spread, writing
from paysentry.llm.wavelet_matrix import WaveletMatrix
from paysentry.session import materialize
from paysentry.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
WORD_END = "</w>"  # how the vocabulary marks a token that ends a word
FILE_TOKENS = 1 << 20
CACHED_WORDS = 1 << 20
FILES = "part int, number int, name string, n_tokens long"


def _simple_form(text: str) -> str:
    """The text with A-Z lower-cased and lines joined by spaces, as the tokenizer does first.

    Texts that may name special tokens stay as they are.
    """
    return text if "<|" in text else text.encode().lower().replace(b"\n", b" ").decode()


def _body(word: str) -> str:
    """A word without a final mark that the tokenizer always cuts off."""
    return word[:-1] if word[-1:] in (".", ",") and "a" <= word[-2:-1] <= "z" else word


class WordEncoder:
    """Encodes with a tokenizer that ignores case and for which white space only separates, so that words can be looked up."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.digits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.ends_word = np.zeros(1 << self.digits, bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        new = words.difference(self.known)
        plain = [w for w in new if w.isalpha()]
        if plain:
            # Only white space parts words of letters, so one text holds them all; each ends with a token that says so.
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
            ends = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)
            if len(ends) == len(plain):
                joined, starts = ids.tobytes(), [0, *ends.tolist()]
                self.known.update((w, joined[a:b]) for w, a, b in zip(plain, starts, starts[1:]))
                new.difference_update(plain)
        rest = list(new)
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        words = [_simple_form(t).split(" ") for t in texts]
        new = set().union(*words).difference(self.known)
        self._learn({_body(w) for w in new} | {".", ","})
        for word in new:
            body = _body(word)
            if body != word:
                self.known[word] = self.known[body] + self.known[word[-1]]
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, which runs many tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    return WordEncoder(path)


def _pack(doc_ids: list, ids: list[np.ndarray], digits: int) -> bytes:
    table = zlib.compress(json.dumps([doc_ids, [len(x) for x in ids]]).encode())
    return struct.pack("<Q", len(table)) + table + WaveletMatrix.of(np.concatenate(ids), digits).to_bytes()


def unpack(data: bytes) -> tuple[list, list[int], WaveletMatrix]:
    """The documents' ids, their numbers of tokens, and all tokens of a file."""
    size, = struct.unpack_from("<Q", data)
    doc_ids, lengths = json.loads(zlib.decompress(data[8:8 + size]))
    return doc_ids, lengths, WaveletMatrix.from_bytes(data[8 + size:])


def write_files(docs: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Write the documents' tokens to files in `folder`; a row (part, number, name, n_tokens) for each, in file order."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_path), TaskContext.get().partitionId()
        end = np.array([END_ID], "<u4").tobytes()
        made, doc_ids, ids, size = [], [], [], 0

        def close() -> None:
            name = f"{part:06d}-{len(made):06d}.tokens"
            with writing(folder, name) as out:
                out.write(_pack(doc_ids, ids, encoder.digits))
            made.append({"part": part, "number": len(made), "name": name, "n_tokens": size})

        for batch in batches:
            rows = batch.to_pydict()
            encoded = encoder.encode([t or "" for t in rows["text"]])
            for doc_id, found in zip(rows["doc_id"], encoded):
                tokens = np.frombuffer(found + end, "<u4")
                tokens = tokens.astype(np.uint16) if encoder.digits <= 16 else tokens
                if ids and size + len(tokens) > FILE_TOKENS:
                    close()
                    doc_ids, ids, size = [], [], 0
                doc_ids.append(doc_id)
                ids.append(tokens)
                size += len(tokens)
        if ids:
            close()
            yield pa.RecordBatch.from_pylist(made, pa.schema([("part", pa.int32()), ("number", pa.int32()),
                                                              ("name", pa.string()), ("n_tokens", pa.int64())]))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, FILES))


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """A row (doc_id, start, n_tokens, ids_crc32) per document; `start` counts the ids of all documents before it."""
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    before = parts.select("part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("before"))
    in_part = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("n_tokens")
    placed = files.withColumn("in_part", in_part).join(before, "part").select(
        "name", (F.col("before") + F.col("in_part")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with reading(folder, row["name"]) as file:
                    doc_ids, lengths, tokens = unpack(file.read())
                ends = np.cumsum(lengths)
                ids = tokens.values().astype("<u4", copy=False)
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths, pa.int64()),
                    pa.array([zlib.crc32(ids[e - n:e]) for e, n in zip(ends, lengths)], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return spread(placed).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all of `documents` as token files and list what they hold."""
    folder = new_folder(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return read_files(write_files(read_table(spark, base_dir, "documents"), tokenizer, folder), folder)
