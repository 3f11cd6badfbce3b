"""Operators on the landed payment topic.

A message is identified by its position (topic, msg_partition, msg_offset).
The landed copy of the topic may hold the same position twice, whole; every
job that counts messages counts each position once.

Parsing runs before deduplication wherever possible: copies are rare, and the
shuffle that removes them then carries only the parsed columns a job needs
instead of the raw payload bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.functions.payload import PAYMENT_FIELDS, payload_problem, with_parsed_payload
from paysentry.functions.times import has_fraction, parse_event_time

# Columns that identify a message in the topic.
POSITION = ["topic", "msg_partition", "msg_offset"]


def unique_positions(df: DataFrame) -> DataFrame:
    """One row per message position; copies are identical, so any may be kept."""
    return df.dropDuplicates(POSITION)


def parsed_messages(messages: DataFrame, columns: list[str] | None = None,
                    dedup: bool = True) -> DataFrame:
    """Messages with the eight payment fields and `payload_ok` parsed.

    `columns` limits the output (position columns are always kept when
    `dedup` is set, since they identify the message).
    """
    parsed = with_parsed_payload(messages)
    if columns is not None:
        keep = list(dict.fromkeys((POSITION if dedup else []) + columns))
        parsed = parsed.select(*keep)
    return unique_positions(parsed) if dedup else parsed


def all_fields_null() -> Column:
    """True when all eight payment fields are null (an unreadable payload)."""
    cond = F.lit(True)
    for name in PAYMENT_FIELDS:
        cond = cond & F.col(name).isNull()
    return cond


def with_event_time(df: DataFrame, text_col: str = "timestamp") -> DataFrame:
    """Add `event_ts` (UTC instant) parsed from the payload's time text."""
    return df.withColumn("event_ts", parse_event_time(F.col(text_col)))


def with_fraction_flag(df: DataFrame, text_col: str = "timestamp") -> DataFrame:
    return df.withColumn("has_fraction", has_fraction(F.col(text_col), F.col("event_ts")))


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages whose value is not a JSON object, with the reason and the value size."""
    raw = messages.select(*POSITION, "value")
    parsed = with_parsed_payload(raw).select(*POSITION, "value", "payload_ok")
    bad = parsed.where(~F.col("payload_ok")).select(
        *POSITION, payload_problem("value").alias("reason"),
        F.octet_length("value").cast("int").alias("value_bytes"))
    return unique_positions(bad)
