"""Python holds a bounded amount of text at a time, whatever the size of Spark's batches."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paysentry.llm.batches import BYTES_AT_ONCE, add_struct


def test_long_texts_are_computed_in_parts(spark):
    def compute():
        return lambda texts: {"held": pa.array([sum(len(t or "") for t in texts)] * len(texts), pa.int64())}

    size = BYTES_AT_ONCE * 2 // 5
    text = F.when(F.col("id") == 3, F.repeat(F.lit("x"), 3 * size)).when(F.col("id") != 5, F.repeat(F.lit("x"), size))
    docs = spark.range(0, 8, 1, 1).select("id", text.alias("text"))
    rows = add_struct(docs, "text", "found", StructType([StructField("held", LongType())]), compute).select("id", "found.held").collect()
    assert [r["id"] for r in rows] == list(range(8))
    assert [r["held"] // size for r in rows] == [2, 2, 1, 3, 2, 2, 2, 1]
