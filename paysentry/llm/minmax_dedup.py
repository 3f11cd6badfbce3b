"""Find near copies among documents by min-max hashing.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a limit. Every permutation of the shingles gives two values of a
document's signature: its smallest and its largest shingle. Either is shared by
two documents with a probability equal to their similarity, so half as many hashes are
evaluated as with minima alone. `BAND` values make a band, and documents that
share a band are candidates: of pairs with a similarity of 0.8, one in eight
million shares none of the 40 bands. Candidates are confirmed on their full sets.

Null texts and texts without words have an empty set and link with nothing. A
text with fewer words than a shingle has its whole sequence as one shingle.
Repeated rows are copies of each other; doc_id is unique. Other columns than
doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paysentry.llm.components import components
from paysentry.llm.set_links import equal_sets, linked_documents
from paysentry.llm.shingle_sets import mix, shingle_sets
from paysentry.session import materialize
from paysentry.sources.tables import read_table

PERMUTATIONS = 100
BAND = 5
_FACTORS = np.random.default_rng(100).integers(1, 1 << 63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_AT_ONCE = 1 << 16  # shingles that are hashed together, few enough for a processor's cache


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row for each non-empty set: its smallest values under all permutations, then its largest ones."""
    found = np.empty((2 * PERMUTATIONS, len(sets)), np.uint64)
    ends = np.cumsum([len(s) for s in sets])
    low = 0
    while low < len(sets):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + _AT_ONCE, "right")))
        shingles, starts = np.concatenate(sets[low:high]), np.append(0, ends[low:high - 1] - before)
        for k, factor in enumerate(_FACTORS):
            permuted = shingles * factor
            found[k, low:high] = np.minimum.reduceat(permuted, starts)
            found[PERMUTATIONS + k, low:high] = np.maximum.reduceat(permuted, starts)
        low = high
    return found.T


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A row for each non-empty set with one 64-bit key for each band."""
    values = signatures(sets).reshape(len(sets), -1, BAND)
    keys = np.broadcast_to(np.arange(values.shape[1], dtype=np.uint64), values.shape[:2])
    for k in range(BAND):
        keys = mix(keys * _FACTORS[0] + values[:, :, k])
    return keys


def summaries(docs: DataFrame, width: int) -> DataFrame:
    """Rows (doc_id, n_shingles, digest_a, digest_b, bands); an empty set has no bands."""
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), width))
            sizes = np.array([len(s) for s in sets], np.int64)
            digests = np.array([(mix(s).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s ^ np.uint64(1)))) for s in sets], np.uint64).reshape(-1, 2)
            keys = band_keys([s for s in sets if len(s)])
            offsets = np.append(0, np.cumsum((sizes > 0) * keys.shape[1])).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes), *(pa.array(np.ascontiguousarray(digests[:, k]).view(np.int64)) for k in (0, 1)),
                pa.ListArray.from_arrays(offsets, keys.reshape(-1).view(np.int64))],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        summarize, "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>")


def candidates(sets: DataFrame) -> DataFrame:
    """Rows (doc_id, cluster): documents that bands lead to from one another."""
    bands = sets.select("doc_id", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("documents")).where("documents > 1")
    edges = bands.join(hubs, "band").where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    return components(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id) for all docs (doc_id, text).

    A document's component is named after the smallest doc_id that links lead to, itself included.
    """
    sets = materialize(summaries(docs, width))
    same = materialize(equal_sets(sets))
    clusters = materialize(candidates(sets.join(same, "doc_id", "left_anti")))
    return linked_documents(docs, sets, same, clusters, width, percent)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The components of `documents` by four-word shingles and a similarity of 0.8; one document of each is kept."""
    linked = link_documents(read_table(spark, base_dir, "documents"), width=4, percent=80)
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))
