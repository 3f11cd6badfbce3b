"""Exact links between the shingle sets of documents that a search has brought together in clusters.

Two documents link when 100 * intersection >= percent * union of their sets.
Only as many links are listed as connect what is linked, never all pairs.

A small cluster is compared in one task. A larger one is cut into slices:

1. Each slice is compared in itself and with a few documents of the cluster that
   go to every slice. In a group of near copies, this links nearly all of them.
2. What is still apart from the cluster's largest group is compared with all of
   the cluster, slice by slice. Documents known to belong together aren't compared
   again, so the work grows with the cluster times what is left, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paysentry.llm.components import components
from paysentry.llm.shingle_sets import shingle_sets
from paysentry.session import materialize

SLICE_SHINGLES = 1 << 20  # shingles that a task compares with as many others
SHARED_PART = 8           # one in so many documents of a slice goes to all slices
DIGEST_PARTS = 1024       # parts of a group of equal sets, so that no task has to take a whole group


def equal_sets(sets: DataFrame) -> DataFrame:
    """Rows (doc_id, same_as): documents with the same set as one with a smaller doc_id, the smallest.

    sets has doc_id, n_shingles and the set's digests digest_a and digest_b.
    """
    digest = ["digest_a", "digest_b", "n_shingles"]
    filled = sets.where("n_shingles > 0").select("doc_id", *digest, F.pmod(F.xxhash64("doc_id"), F.lit(DIGEST_PARTS)).alias("part"))
    parts = filled.groupBy(*digest, "part").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    whole = parts.groupBy(*digest).agg(F.min("least").alias("same_as"), F.sum("copies").alias("copies")).where("copies > 1").drop("copies")
    return (filled.join(parts.drop("least", "copies").join(whole, digest), [*digest, "part"])
            .where("doc_id > same_as").select("doc_id", "same_as"))


def links_between(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int,
                  known: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Enough links to connect all that are linked, as places in `left + right`.

    With `right`, only links between the two sides are looked for, else those
    within `left`. Sets with the same number in `known` are connected already.
    """
    sets = left + (right or [])
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    side = np.array([k >= len(left) for k in order])
    sizes = np.array([len(sets[k]) for k in order])
    numbers = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    group = np.arange(len(sets)) if known is None else known[order]
    present, found = np.zeros(numbers.max(initial=0) + 1, np.int32), []
    for i in range(len(sets)):
        end = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        apart = group[i + 1:end] != group[i]
        others = i + 1 + np.flatnonzero(apart & (side[i + 1:end] != side[i]) if right is not None else apart)
        if not len(others):
            continue
        own = numbers[starts[i]:starts[i] + sizes[i]]
        present[own] = 1
        low, high = others[0], others[-1] + 1
        if 4 * len(others) > high - low:
            common = np.add.reduceat(present[numbers[starts[low]:starts[high - 1] + sizes[high - 1]]], starts[low:high] - starts[low])[others - low]
        else:
            common = np.array([present[numbers[starts[k]:starts[k] + sizes[k]]].sum() for k in others])
        present[own] = 0
        for k in others[100 * common >= percent * (sizes[i] + sizes[others] - common)]:
            if group[k] != group[i]:
                group[group == group[k]] = group[i]
                found.append((order[i], order[k]))
    return found


@contextmanager
def _text_filter(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop the texts of documents outside clusters by a Bloom filter from any size on, before they are shuffled."""
    names = [f"spark.sql.optimizer.runtime.bloomFilter.{side}Threshold" for side in ("applicationSideScanSize", "creationSide")]
    before = [spark.conf.get(name, None) for name in names]
    for name, size in zip(names, ("0", "10g")):
        spark.conf.set(name, size)
    try:
        yield
    finally:
        for name, size in zip(names, before):
            spark.conf.unset(name) if size is None else spark.conf.set(name, size)


def _compare(docs: DataFrame, placed: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (a, b) found by the tasks in `placed`.

    placed has (doc_id, cluster, known, place, tasks): tasks lists pairs (low,
    high) of places. Documents of place `low` are compared with those of place
    `high`, or among themselves where the two are equal. Documents of a cluster
    with the same `known` are connected already. Spark builds the Bloom filter of
    `_text_filter` only from a table that is read with a condition.
    """
    placed = materialize(placed)

    def hash_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), width)], pa.binary())
            names = ["doc_id", "cluster", "known", "place", "tasks"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), packed], [*names, "shingles"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = int(rows["low"].iloc[0]), int(rows["high"].iloc[0])
        rows = rows.assign(right=rows["place"] != low).sort_values(["right", "doc_id"])
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        cut, ids = int((~rows["right"]).sum()), rows["doc_id"].to_numpy()
        known = np.unique(rows["known"].to_numpy(), return_inverse=True)[1]
        found = links_between(sets[:cut], sets[cut:], percent, known) if low != high else links_between(sets, None, percent, known)
        return pd.DataFrame({"a": ids[[a for a, _ in found]], "b": ids[[b for _, b in found]]}, dtype="int64")

    hashed = docs.select("doc_id", "text").join(placed.where("size(tasks) > 0"), "doc_id").select(
        "doc_id", "text", "cluster", "known", "place", "tasks").mapInArrow(
        hash_sets, "doc_id long, cluster long, known long, place int, tasks array<struct<low:int,high:int>>, shingles binary")
    dealt = hashed.select("doc_id", "cluster", "known", "place", "shingles", F.inline("tasks"))
    with _text_filter(docs.sparkSession):
        return materialize(dealt.groupBy("cluster", "low", "high").applyInPandas(compare, "a long, b long"))


def _pairs(others, task):
    return F.transform(F.sequence(F.lit(0), others - 1), task)


def _task(low, high):
    return F.struct(F.least(low, high).cast("int").alias("low"), F.greatest(low, high).cast("int").alias("high"))


def links(docs: DataFrame, clusters: DataFrame, sizes: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect all linked documents of each cluster.

    docs has (doc_id, text), clusters (doc_id, cluster), sizes (doc_id, n_shingles).
    """
    slices = F.ceil(F.sum("n_shingles") / SLICE_SHINGLES).cast("int")
    sized = clusters.join(sizes, "doc_id")
    sliced = materialize(sized.join(sized.groupBy("cluster").agg(slices.alias("slices")), "cluster")
                         .withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int")))
    own = F.array(_task(F.col("slice"), F.col("slice")))
    to_all = (F.col("slices") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("slices") * SHARED_PART) == 0)
    every = _pairs(F.col("slices"), lambda k: _task(k, k))
    first = _compare(docs, sliced.select("doc_id", "cluster", F.col("doc_id").alias("known"), F.col("slice").alias("place"),
                                         F.when(to_all, every).otherwise(own).alias("tasks")), width, percent)
    large = sliced.where("slices > 1")
    if large.isEmpty():
        return first
    joined = components(first).withColumnRenamed("node", "doc_id")
    known = materialize(large.join(joined, "doc_id", "left").withColumn("known", F.coalesce("component", "doc_id")).drop("component"))
    main = known.groupBy("cluster", "known").count().groupBy("cluster").agg(F.max_by("known", F.struct("count", "known")).alias("main"))
    apart = known.join(main, "cluster").where("known != main")
    rest = materialize(apart.groupBy("cluster", "main").agg(slices.alias("rest")))
    if rest.isEmpty():
        return first
    # Places 0 to rest - 1 hold what is apart from the main group, those from `rest` on the main group's slices.
    is_main, others = F.col("known") == F.col("main"), F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("rest")).cast("int")
    placed = known.join(rest, "cluster").withColumn("place", F.when(is_main, F.col("rest") + F.col("slice")).otherwise(others))
    with_rest = _pairs(F.col("rest"), lambda k: _task(k, F.col("place")))
    with_main = _pairs(F.col("slices"), lambda k: _task(F.col("rest") + k, F.col("place")))
    second = _compare(docs, placed.select("doc_id", "cluster", "known", "place", F.when(is_main, with_rest).otherwise(
        F.concat(with_rest, with_main)).alias("tasks")), width, percent)
    return first.union(second)


def linked_documents(docs: DataFrame, sets: DataFrame, same: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id) for all documents of `sets`.

    A document's component is named after the smallest doc_id that links lead
    to, itself included. same holds the documents whose set `equal_sets` found in
    another one; clusters holds the others that may be linked.
    """
    sizes = sets.select("doc_id", "n_shingles")
    groups = materialize(components(links(docs, clusters, sizes, width, percent)))
    members = same.join(groups.withColumnRenamed("node", "same_as"), "same_as", "left").select(
        "doc_id", F.coalesce("component", "same_as").alias("component_id")).union(groups)
    return sizes.join(members, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
