"""Find test items inside training documents, however long these are.

Texts become sets of five-word shingles (letters and digits only, any case; in
scripts without spaces every character is a word). An item leaks into a document
if the document holds at least `CONTAINED` of the item's shingles. An item of
fewer than five words leaks into documents that hold its whole word sequence.

Candidates come from MinHash sketches. An item's sketch is its smallest shingle
hashes. Items are partitioned by size, and each partition sets the length of
its sketches: one more than the number of shingles that the largest item in it
may lack. So a document that lacks all of an item's sketch cannot contain the
item, and the search misses nothing. A document's side of the comparison is its
own smallest hashes, up to the largest value in any sketch. Candidate documents
are then compared with the items' full shingle sets.

Null and empty texts have no words and neither leak nor are leaked into. Items
are told apart by their texts: each is searched once, and reported for every
item_id it has, null included. Rows that are equal in both columns count as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paysentry.session import materialize
from paysentry.sources.tables import read_table

SHINGLE = 5
CONTAINED = 0.8


# Characters of scripts that are written without spaces between words.
UNSPACED = "[" + "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan")) + "]"


def _word_hashes(text: Column) -> Column:
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(F.coalesce(text, F.lit("")))
    words = F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingles(texts: DataFrame, key: str, text: str, width: int = SHINGLE) -> DataFrame:
    """A row (key, shingle) for each position at which a shingle of `width` words starts."""
    hashed = texts.select(F.col(key).alias("_key"), _word_hashes(F.col(text)).alias("_w"))
    shifted = F.arrays_zip(*(F.slice("_w", k + 1, F.greatest(F.size("_w"), F.lit(1))).alias(f"w{k}") for k in range(width)))
    words = [f"w{k}" for k in range(width)]
    return (hashed.select("_key", F.inline(shifted).alias(*words)).where(F.col(words[-1]).isNotNull())
            .select(F.col("_key").alias(key), F.xxhash64(*words).alias("shingle")))


def item_sketches(item_shingles: DataFrame) -> DataFrame:
    """Rows (item, shingle) of the items' sketches, from distinct (item, shingle, n_item)."""
    largest = F.pow(F.lit(2), F.floor(F.log2("n_item")) + 1) - 1  # of the item's size partition
    length = F.floor((1 - CONTAINED) * largest + 1e-9) + 1
    smallest = F.slice(F.sort_array(F.collect_list("shingle")), 1, F.first(length).cast("int"))
    return item_shingles.groupBy("item").agg(smallest.alias("sketch")).select("item", F.explode("sketch").alias("shingle"))


def _contained(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Rows (doc_id, item, n_item, n_found) for items of at least `SHINGLE` words: enough of their shingles are found."""
    distinct = shingles(texts, "item", "text").distinct()
    item_sets = materialize(distinct.join(distinct.groupBy("item").agg(F.count("*").alias("n_item")), "item"))
    sketches = materialize(item_sketches(item_sets))
    ceiling = sketches.agg(F.max("shingle")).first()[0]
    if ceiling is None:
        ceiling = -(1 << 63)
    smallest = shingles(docs, "doc_id", "text").where(F.col("shingle") <= ceiling)
    candidates = materialize(smallest.join(sketches, "shingle").select("doc_id").distinct())
    suspects = docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi")
    found = (shingles(suspects, "doc_id", "text").join(item_sets, "shingle").distinct()
             .groupBy("doc_id", "item", "n_item").agg(F.count("*").alias("n_found")))
    return found.where(F.col("n_found") / F.col("n_item") >= CONTAINED)


def _whole(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """The same rows for shorter items, each of which is one shingle of its own width."""
    short = materialize(texts.withColumn("width", F.size(_word_hashes(F.col("text")))).where(F.col("width").between(1, SHINGLE - 1)))
    found = docs.sparkSession.createDataFrame([], "doc_id long, item long, n_item long, n_found long")
    for (width,) in short.select("width").distinct().collect():
        items = shingles(short.where(F.col("width") == width), "item", "text", width)
        hits = shingles(docs, "doc_id", "text", width).join(items, "shingle").select("doc_id", "item").distinct()
        found = found.union(hits.select("doc_id", "item", F.lit(1).cast("long"), F.lit(1).cast("long")))
    return found


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every leak as (doc_id, item_id, n_item, n_found, containment).

    docs has doc_id and text, items item_id and text. Whether the items' side of
    a join is broadcast is left to Spark, which knows its size: it is written first.
    """
    known = materialize(items.where("text is not null").select("item_id", "text", F.xxhash64("text").alias("item")).distinct())
    texts = known.select("item", "text").dropDuplicates(["item"])
    found = _contained(docs, texts).select("doc_id", "item", "n_item", "n_found").union(_whole(docs, texts))
    return found.join(known.select("item", "item_id"), "item").select(
        "doc_id", "item_id", "n_item", "n_found", (F.col("n_found") / F.col("n_item")).alias("containment"))


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The items of `benchmark` that each document of `documents` contains."""
    return leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def drop_leaking_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no item, with their own columns."""
    leaking = materialize(leaks(docs, items).select("doc_id").distinct())
    return docs.join(leaking, "doc_id", "left_anti").select(*docs.columns)
