"""Land the payment topic into a parsed table partitioned by broker date.

Each message position becomes one row with the parsed payment fields and a
`payload_ok` flag; unreadable payloads are kept as all-null rows. Writing
replaces only the broker dates a run holds (dynamic partition overwrite), so a
rerun over the same input leaves the same rows. Unreadable messages can also be
written to a quarantine side table for the operators.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.payload import PAYMENT_FIELDS
from paysentry.operators import messages as M
from paysentry.plans.topic_reports import PARSED_CTE
from paysentry.session import scratch_path
from paysentry.sources import tables as T
from paysentry.sources.audit_sink import write_partitions

LANDED_COLUMNS = ["topic", "msg_partition", "msg_offset", "broker_ts", "broker_date",
                  *PAYMENT_FIELDS, "payload_ok"]


def parsed_landing_rows(messages: DataFrame) -> DataFrame:
    """One row per message position with the parsed fields, payload_ok and broker_date."""
    parsed = M.parsed_messages(messages, ["broker_ts", *PAYMENT_FIELDS, "payload_ok"])
    return parsed.withColumn("broker_date", F.to_date("broker_ts")).select(*LANDED_COLUMNS)


def land(messages: DataFrame, target: str) -> None:
    """Write the parsed topic to `target`, replacing only the broker dates present."""
    write_partitions(parsed_landing_rows(messages), target, ["broker_date"])


def write_quarantine(messages: DataFrame, target: str) -> None:
    """Write messages whose payload is not a JSON object, by reason, to a side table."""
    write_partitions(M.quarantine(messages), target, ["reason"])


def land_parsed_payments(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Land the topic under `target` and read it back.

    Without a target the table goes to a new folder of the checkpoint area.
    Landing again into the same target replaces only the broker dates written.
    """
    target = target or scratch_path(spark, f"landed-payments-{uuid.uuid4().hex[:12]}")
    land(T.payment_messages(spark, base_dir), target)
    return spark.read.parquet(target).select(*LANDED_COLUMNS)


# The landed table in DuckDB SQL over the topic.
LAND_PARSED_PAYMENTS_SQL = f"""WITH {PARSED_CTE}
SELECT topic, msg_partition, msg_offset, timezone('UTC', broker_ts) AS broker_ts,
       CAST(timezone('UTC', broker_ts) AS DATE) AS broker_date, transaction_id, sender_id, receiver_id, amount,
       currency_pair, merchant_category, "timestamp", is_synthetic_fraud, payload_ok
FROM uparsed"""
