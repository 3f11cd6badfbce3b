"""The audit table as Parquet partitioned by batch_id, written exactly once per batch.

Writing a batch replaces only that batch's partition (dynamic partition
overwrite), so a replayed micro-batch leaves one copy of its rows, never two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write `df`, replacing only the partitions it holds rows for."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))


def write_batch(df: DataFrame, path: str) -> None:
    """Write one micro-batch's rows (with a batch_id column) into its own partition."""
    write_partitions(df, path, ["batch_id"])
