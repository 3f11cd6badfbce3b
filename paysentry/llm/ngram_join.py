"""Link documents whose sets of word shingles are nearly equal, and group what is linked.

Two documents link when the Jaccard similarity of their sets reaches a limit.
Then only so many shingles are in one set and not in the other. Documents that
may be linked are found without comparing pairs:

1. Equal sets are found by their digests; one document goes on for each.
2. The hash values are cut into a few more ranges than linked sets can differ in
   shingles, so each set falls into as many parts. Every differing shingle spoils
   one part, and linked sets have all other parts in common.
3. Under any fixed order of all possible parts, linked sets then share one of their first
   parts: one more than they may differ in. Larger parts come first. A part
   holds several shingles, and documents that share just a passage or common
   phrases rarely have a whole part in common.
4. Documents that parts lead to from one another form a cluster, which is compared
   exactly, on all shingles of the whole texts.

Parts depend on a set's size class, from one power of two to the next. A set that
can be linked with larger ones of another class has parts in both.

Null texts and texts without words have an empty set and link with nothing.
Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from paysentry.llm.components import components
from paysentry.llm.set_links import equal_sets, linked_documents
from paysentry.llm.shingle_sets import mix, shingle_sets
from paysentry.session import materialize
from paysentry.sources.tables import read_table


def most_different(n: int, percent: int) -> int:
    """The shingles that are in only one of two linked sets, at most, if one of them has n."""
    return n * (100 - percent) // percent


@lru_cache(maxsize=None)
def _ranges(size_class: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the ranges of hash values begin for sets of fewer than 2 ** size_class shingles, and a number for each range.

    A quarter more ranges than needed let small parts be left out.
    """
    count = most_different(1 << size_class, percent) * 5 // 4 + 2
    starts = np.array([(k << 64) // count for k in range(count)], np.uint64)
    return starts, mix(starts + np.uint64(size_class))


def part_tokens(shingles: np.ndarray, percent: int) -> np.ndarray:
    """A 64-bit token for each of the first parts of a set of sorted shingles; linked sets that differ share one."""
    n = len(shingles)
    different = most_different(n, percent)
    if not different:
        return shingles[:0]
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles), dtype=np.uint64))
    found = []
    for size_class in range(n.bit_length(), (n * 100 // percent).bit_length() + 1):
        starts, numbers = _ranges(size_class, percent)
        ends = np.append(np.searchsorted(shingles, starts), n)
        tokens = mix(np.diff(sums[ends]) + numbers)
        found.append(tokens[np.lexsort((tokens, -np.diff(ends)))[:different + 1]])
    return np.concatenate(found)


def summaries(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (doc_id, n_shingles, digest_a, digest_b, tokens).

    tokens: those of the set's first parts. Of equal sets in a batch only that
    with the smallest doc_id has tokens: it stands for the others.
    """
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, holders = batch.column("doc_id").fill_null((1 << 63) - 1).to_pylist(), {}
            sizes, digests, tokens = [], [], []
            for k, shingles in enumerate(shingle_sets(batch.column("text"), width)):
                digest = (int(mix(shingles).sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(mix(shingles ^ np.uint64(1)))))
                holder = holders.setdefault(digest, k)
                tokens.append(part_tokens(shingles, percent).view(np.int64) if holder == k else np.empty(0, np.int64))
                if ids[k] < ids[holder]:
                    tokens[k], tokens[holder] = tokens[holder], tokens[k]
                    holders[digest] = k
                sizes.append(len(shingles))
                digests.append(digest)
            offsets = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
            pairs = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.ascontiguousarray(pairs[:, 0])),
                pa.array(np.ascontiguousarray(pairs[:, 1])),
                pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int64), *tokens]))],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        summarize, "doc_id long, n_shingles long, digest_a long, digest_b long, tokens array<long>")


def clusters(sets: DataFrame, same: DataFrame) -> DataFrame:
    """Rows (doc_id, cluster), such that linked documents share a cluster; documents in `same` are left out.

    The smallest document with a token is never in `same`: the one it would equal is smaller and has the token too.
    """
    tokens = sets.select("doc_id", F.explode("tokens").alias("token"))
    hubs = tokens.select(F.col("doc_id").alias("a"), F.min("doc_id").over(Window.partitionBy("token")).alias("b"))
    edges = hubs.where("a != b").distinct().join(same.select(F.col("doc_id").alias("a")), "a", "left_anti")
    return components(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))


def link_documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id) for all docs (doc_id, text).

    A document's component is named after the smallest doc_id that links lead
    to, itself included. doc_id is unique.
    """
    sets = materialize(summaries(docs, width, percent))
    same = materialize(equal_sets(sets))
    return linked_documents(docs, sets, same, materialize(clusters(sets, same)), width, percent)


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The components of `documents` by three-word shingles and a similarity of 0.9."""
    return link_documents(read_table(spark, base_dir, "documents"), width=3, percent=90)


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, that with the smallest doc_id, with its own columns."""
    linked = link_documents(docs, width, percent)
    dropped = materialize(linked.where("component_id != doc_id").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
