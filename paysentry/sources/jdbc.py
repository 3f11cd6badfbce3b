"""The audit table over JDBC: append scored batches, read the table for reports.

A plain JDBC append is at-least-once: a crash between the write and the
stream's commit writes the batch again. Every row carries batch_id and
written_at, so `paysentry.operators.audit.latest_writes` turns the table into
an exactly-once view on read (the latest write of each batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10000) -> None:
    """Append rows to `table`; errors propagate so the batch is not committed."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 8) -> DataFrame:
    """Read every row and column of `table`; split by a numeric column when one is given.

    An unreachable database raises an error instead of returning no rows.
    """
    props = dict(properties or {})
    if partition_column is not None and lower is not None and upper is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
