"""Which fields the payloads carry, and in which JSON kinds.

The fixed payment schema turns a field of another kind into null without a
word. This report shows such changes of the producer, and since when.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.payload import PAYMENT_FIELDS, TEXT_FIELDS, with_parsed_payload
from paysentry.operators import messages as M
from paysentry.plans.topic_reports import PARSED_CTE
from paysentry.sources import tables as T

ACCEPTED_KIND = {name: "string" if name in TEXT_FIELDS else "number" if name == "amount" else "boolean" for name in PAYMENT_FIELDS}


def _json_kind(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))


def payload_fields(messages: DataFrame) -> DataFrame:
    """One row for each readable message, top-level field and kind: field_name, json_kind, broker_ts.

    A declared field that an object lacks has the kind 'missing'. Spark reads no object within a
    field that repeats a name; such a message is left out.
    """
    read = with_parsed_payload(messages, keep_text=True).where("payload_ok")
    entries = F.map_entries(F.from_json("_payload_text", "map<string,variant>", {"allowSingleQuotes": "false"}))
    found = F.transform(entries, lambda e: F.struct(e["key"].alias("field_name"), _json_kind(e["value"]).alias("json_kind")))
    once = M.unique_positions(read.select(*M.POSITION, "broker_ts", F.array_distinct(found).alias("_found")))
    lacking = F.array_except(F.array(*map(F.lit, PAYMENT_FIELDS)), F.col("_found.field_name"))
    missing = F.transform(lacking, lambda name: F.struct(name.alias("field_name"), F.lit("missing").alias("json_kind")))
    return once.select("broker_ts", F.explode(F.concat("_found", missing)).alias("_f")).select("_f.*", "broker_ts")


def payload_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages and period of every field name and JSON kind, and whether the payment schema takes it."""
    counted = payload_fields(T.payment_messages(spark, base_dir)).groupBy("field_name", "json_kind").agg(
        F.count(F.lit(1)).alias("messages"), F.min("broker_ts").alias("first_ts"), F.max("broker_ts").alias("last_ts"))
    takes = F.create_map(*(F.lit(text) for item in ACCEPTED_KIND.items() for text in item))
    return counted.select("field_name", "json_kind", "messages", F.col("field_name").isin(PAYMENT_FIELDS).alias("declared"),
                          F.coalesce(F.try_element_at(takes, F.col("field_name")) == F.col("json_kind"), F.lit(False)).alias("accepted"),
                          "first_ts", "last_ts")


PAYLOAD_SCHEMA_DRIFT_SQL = f"""WITH {PARSED_CTE}, objects_once AS (
  SELECT timezone('UTC', broker_ts) AS broker_ts, j, row_number() OVER () AS id FROM objects WHERE payload_ok
  QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_offset) = 1),
declared(field_name, takes) AS (VALUES {", ".join(f"('{name}', '{kind}')" for name, kind in ACCEPTED_KIND.items())}),
present AS (
  SELECT DISTINCT o.id, o.broker_ts, e.key AS field_name,
         CASE WHEN e.type = 'VARCHAR' AND e.atom = '"__NaN__"' THEN 'number' WHEN e.type = 'VARCHAR' THEN 'string'
              WHEN e.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(e.type) ELSE 'number' END AS json_kind
  FROM objects_once o, json_each(o.j) e),
kinds AS (
  SELECT * FROM present UNION ALL
  SELECT o.id, o.broker_ts, d.field_name, 'missing' FROM objects_once o, declared d
  WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.id = o.id AND p.field_name = d.field_name))
SELECT k.field_name, json_kind, count(*) AS messages, any_value(d.takes) IS NOT NULL AS declared,
       coalesce(any_value(d.takes) = json_kind, false) AS accepted, min(broker_ts) AS first_ts, max(broker_ts) AS last_ts
FROM kinds k LEFT JOIN declared d ON d.field_name = k.field_name GROUP BY k.field_name, json_kind"""
