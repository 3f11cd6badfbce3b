"""Parquet tables of the payment system, read by name from a folder.

Every reader returns a lazy DataFrame; Catalyst prunes unused columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The landed payment topic: one row per message read from the broker.
PAYMENT_MESSAGES = "payment_messages"
# The scoring stream's offset log: one row per micro-batch and partition.
STREAM_COMMITS = "stream_commits"
# The verdicts that each run of the scoring stream stored for each micro-batch.
STREAM_VERDICTS = "stream_verdicts"
# The audit table of scored payments that the reports read.
SCORED_PAYMENTS = "scored_payments"
# The list of currency routes with their risk tier.
FX_ROUTES = "fx_routes"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table; days, hours and parsed event times are UTC, so the session is pinned to UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(base_dir, name))


def payment_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PAYMENT_MESSAGES)


def stream_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, STREAM_COMMITS)


def stream_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, STREAM_VERDICTS)


def scored_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SCORED_PAYMENTS)


def fx_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FX_ROUTES)
