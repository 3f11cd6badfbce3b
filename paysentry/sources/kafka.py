"""The payment topic as a stream: Kafka, or a landed Parquet copy of it.

Both sources yield the same columns: topic, msg_partition, msg_offset,
broker_ts, msg_key and value (the payload bytes). Kafka needs the
spark-sql-kafka package on the classpath; the landed copy only needs Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

# Columns of a landed topic message.
MESSAGE_SCHEMA = StructType([
    StructField("topic", StringType(), True),
    StructField("msg_partition", IntegerType(), True),
    StructField("msg_offset", LongType(), True),
    StructField("broker_ts", TimestampType(), True),
    StructField("msg_key", BinaryType(), True),
    StructField("value", BinaryType(), True),
])


def _message_columns(df: DataFrame) -> DataFrame:
    return df.select("topic", F.col("partition").alias("msg_partition"),
                     F.col("offset").alias("msg_offset"), F.col("timestamp").alias("broker_ts"),
                     F.col("key").alias("msg_key"), "value")


def kafka_source(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
                 max_offsets_per_trigger: int | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to `topic` as a stream.

    `starting` applies to a query's first start only; after a restart the
    query continues from the offsets in its checkpoint. `max_offsets_per_trigger`
    bounds a micro-batch.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return _message_columns(reader.load())


def landed_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        glob: str | None = None) -> DataFrame:
    """A landed copy of the topic (Parquet files under `path`) read as a stream from the start.

    New files become new micro-batches; `max_files_per_trigger` bounds a batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def _outgoing(df: DataFrame, key_col: str | None, value_col: str) -> DataFrame:
    """The columns that the Kafka sink takes: key (null without `key_col`) and value, as bytes."""
    key = F.col(key_col).cast("binary") if key_col else F.lit(None).cast("binary")
    return df.select(key.alias("key"), F.col(value_col).cast("binary").alias("value"))


def publish(df: DataFrame, servers: str, topic: str, key_col: str | None = None,
            value_col: str = "value") -> None:
    """Write each row as one message: `value_col` as the payload, `key_col` (or no key) as the key."""
    (_outgoing(df, key_col, value_col).write.format("kafka").option("kafka.bootstrap.servers", servers)
        .option("topic", topic).save())


def publish_stream(df: DataFrame, servers: str, topic: str, checkpoint: str,
                   key_col: str | None = None, value_col: str = "value"):
    """Stream rows to a topic; the checkpoint makes restarts resume where they stopped."""
    return (_outgoing(df, key_col, value_col).writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("topic", topic).option("checkpointLocation", checkpoint).start())
