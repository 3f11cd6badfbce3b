"""Byte-level BPE: texts to token ids and back, for rank files in tiktoken's format.

Merging pairs by rank has a useful property: among all tokens that a prefix of
some bytes could end with, exactly one is the last token of the prefix's own
encoding. `last_tokens` finds it for every prefix, from the shorter ones: a token
fits if merging leaves it and the token before it apart. Training gives every
token a higher rank than its parts, and `_fits` relies on that. Following the last
tokens back from the end gives the encoding. The work is linear in the length,
bytes can be appended without touching what is there, and after an edit only
the prefixes near it are computed again.

Null text encodes like empty text, to no ids.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from paysentry.llm.batches import add_struct
from paysentry.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# How texts are cut before merging; part of the vocabulary's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Limits to what an encoder remembers. Frequent words and prefixes are soon back after the others are forgotten.
CACHED_WORDS = 1 << 18
CACHED_PREFIXES = 1 << 18
CACHED_PAIRS = 1 << 19
WORD_BYTES = 100  # longer pieces have a list of last tokens of their own
NO_TOKEN = -1
NEVER = 1 << 62  # the rank of a merge that doesn't exist


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Lookup(dict):
    """Computes what it doesn't hold yet."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        found = self[key] = self.compute(key)
        return found


class Encoder:
    """Encodes and decodes with one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._apart: dict[tuple[int, int], bool] = {}
        self._edges: dict[int, dict[bytes, tuple[list[bytes], list[int]]]] = {0: {}, -1: {}}
        self._prefixes: dict[bytes, int] = {}
        self._cut = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self._spaced = Lookup(lambda word: self._cut_ids(" " + word))

    def merged(self, data: bytes, until: int = 1) -> list[bytes]:
        """The definition of BPE, for a few bytes: merge the pair of lowest rank until none or only `until` parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > until:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: bytes, side: int) -> tuple[list[bytes], list[int]]:
        """What stands at one side of a token (0: left, -1: right) while it is merged, from a byte to the whole.

        Beside each stands the rank of the merge that ends it. A token that merging never makes has no edge.
        """
        known = self._edges[side].get(token)
        if known is None:
            parts = self.merged(token, 2)
            if len(token) == 1:
                known = [token], [NEVER]
            elif len(parts) > 2 or not (inner := self._edge(parts[side], side))[0]:
                known = [], []
            else:
                known = [*inner[0], token], [*inner[1][:-1], self.ranks[token], NEVER]
            self._edges[side][token] = known
        return known

    def _fits(self, before: int, token: int) -> bool:
        """Whether `token` can follow `before` in an encoding (NO_TOKEN: stand first).

        The two stay apart if what stands at their border always merges with
        its own side first. Of equal ranks, the merge further left comes first.
        """
        known = self._apart.get((before, token))
        if known is None:
            right, right_ends = self._edge(self.tokens[token], 0)
            known = bool(right)
            if known and before != NO_TOKEN:
                left, left_ends = self._edge(self.tokens[before], -1)
                i = j = 0
                while True:
                    across, ends_left, ends_right = self.ranks.get(left[i] + right[j], NEVER), left_ends[i], right_ends[j]
                    if across < ends_left and across <= ends_right:
                        known = False
                        break
                    if ends_left == ends_right == NEVER:
                        break
                    if ends_left <= ends_right:
                        i += 1
                    else:
                        j += 1
            self._apart[before, token] = known
        return known

    def last_tokens(self, data: bytes, last: list[int] | None = None) -> list[int]:
        """The last token of every prefix's encoding; `last` holds those already known and is extended in place."""
        last = [] if last is None else last
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = self.ranks.get(data[start:end])
                if token is not None and self._fits(last[start - 1] if start else NO_TOKEN, token):
                    last.append(token)
                    break
        return last

    def replaced(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """The bytes with data[start:stop] replaced by `new`, and their last tokens.

        Computing stops once as many last tokens as the longest token has bytes
        agree with those before the edit: all later ones then agree too.
        """
        edited = data[:start] + new + data[stop:]
        shift, fresh, agreeing = len(edited) - len(data), last[:start], 0
        while len(fresh) < len(edited) and agreeing < self.longest:
            self.last_tokens(edited[:len(fresh) + 1], fresh)
            old = len(fresh) - 1 - shift
            agreeing = agreeing + 1 if old >= stop and last[old] == fresh[-1] else 0
        return edited, fresh + last[len(fresh) - shift:]

    def path(self, last: list[int]) -> list[int]:
        """The encoding of the whole, from the last tokens of its prefixes."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def _last_token(self, prefix: bytes) -> int:
        """The last token of one prefix. Words begin alike, so prefixes are kept across words, and only those asked for."""
        token = self._prefixes.get(prefix)
        if token is None:
            for start in range(max(0, len(prefix) - self.longest), len(prefix)):
                token = self.ranks.get(prefix[start:])
                if token is not None and self._fits(self._last_token(prefix[:start]) if start else NO_TOKEN, token):
                    break
            self._prefixes[prefix] = token
        return token

    def _piece_ids(self, piece: str) -> list[int]:
        data, ids = piece.encode(), []
        if len(data) > WORD_BYTES:
            return self.path(self.last_tokens(data))
        while data:
            ids.append(self._last_token(data))
            data = data[:-len(self.tokens[ids[-1]])]
        return ids[::-1]

    def _cut_ids(self, text: str) -> bytes:
        """The ids of a text cut by the pattern, as 32-bit integers."""
        return np.fromiter(chain.from_iterable(map(self._piece_ids, self._cut.findall(text))), np.int32).tobytes()

    # A space that precedes white space or the end belongs to a longer run.
    _RUN_OF_SPACE = re.compile(r" (?:\s|$)")

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text.

        The pattern always cuts in front of a lone space before a word, so
        words are looked up with their space; only texts with runs of white
        space are cut as a whole.
        """
        for known, most in ((self._spaced, CACHED_WORDS), (self._prefixes, CACHED_PREFIXES), (self._apart, CACHED_PAIRS)):
            if len(known) > most:
                known.clear()
        if self._RUN_OF_SPACE.search(text):
            return np.frombuffer(self._cut_ids(text), np.int32)
        first, *others = text.split(" ")
        return np.frombuffer(self._cut_ids(first) + b"".join(map(self._spaced.__getitem__, others)), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(1)
def _encoder(path: str) -> Encoder:
    """One encoder for each Python worker, which runs many tasks."""
    return Encoder(read_ranks(path))


def _list_array(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *parts]))


def encode(docs: DataFrame, ranks_path: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """Add the struct `into` with `ids`, the token ids of the text, and `decoded`, the bytes they stand for."""
    fields = StructType([StructField("ids", ArrayType(IntegerType(), True)), StructField("decoded", BinaryType())])

    def compute():
        encoder = _encoder(ranks_path)

        def of_texts(texts: list) -> dict[str, pa.Array]:
            ids = [encoder.encode(t or "") for t in texts]
            return {"ids": _list_array(ids), "decoded": pa.array([encoder.decode(x.tolist()) for x in ids], pa.binary())}
        return of_texts

    return add_struct(docs, text, into, fields, compute)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of ids, a digest of the ids and a digest of the bytes they decode to."""
    tokens = encode(docs.select("doc_id", "text"), ranks_path).select("doc_id", "tokens.*")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """`token_digests` of `documents`, with the rank file in the folder TOKENIZER_DIR."""
    return token_digests(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
