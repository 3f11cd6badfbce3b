"""Cases for investigators: flagged payments that share companies, directly or through others."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.formats import cents
from paysentry.operators import audit as A
from paysentry.operators.networks import least_reachable
from paysentry.plans.audit_reports import AUDIT_CTE
from paysentry.session import scratch_path
from paysentry.sources import tables as T


def company_cases(alerts: DataFrame) -> DataFrame:
    """Each company that an alert names, with its case: the least company id that it reaches through alerts."""
    pairs = alerts.select("sender_id", "receiver_id").distinct()
    companies = pairs.select(F.explode(F.array("sender_id", "receiver_id")).alias("company_id")).where("company_id IS NOT NULL").distinct()
    found = least_reachable(pairs.dropna().toDF("node", "hub")).toDF("company_id", "_least")
    return companies.join(found, "company_id", "left").select("company_id", F.coalesce("_least", "company_id").alias("case_id"))


def case_totals(alerts: DataFrame, companies: DataFrame) -> DataFrame:
    """One row for each case with its alerts, companies, volume and period.

    Alerts are summed for each company before they meet its case, so a company
    with a third of all alerts is one row by then. An alert counts under its
    sender, or its receiver if it has no sender; both lie in the same case.
    """
    per_company = alerts.groupBy(F.coalesce("sender_id", "receiver_id").alias("company_id")).agg(
        F.count(F.lit(1)).alias("alerts"), F.sum(cents(F.col("amount"))).alias("volume"),
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    return companies.join(per_company, "company_id", "left").groupBy("case_id").agg(
        F.sum("alerts").alias("alerts"), F.count(F.lit(1)).alias("companies"),
        F.coalesce(F.sum("volume"), F.lit(0)).try_cast("decimal(20,2)").alias("total_volume"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def alert_cases(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Group the flagged payments of the audit table (latest writes only) into cases.

    Writes each company's case_id to `target`, a new folder. An alert without
    any company belongs to no case.
    """
    audit = A.load_audit(A.latest_writes(T.scored_payments(spark, base_dir)))
    alerts = A.flagged(audit).where("coalesce(sender_id, receiver_id) IS NOT NULL")
    path = target or scratch_path(spark, os.path.join("company-cases", uuid.uuid4().hex))
    company_cases(alerts).write.parquet(path)
    return case_totals(alerts, spark.read.parquet(path))


ALERT_CASES_SQL = f"""WITH RECURSIVE {AUDIT_CTE}, alerts AS (
  SELECT a.* FROM audit a JOIN (SELECT batch_id, max(written_at) AS written_at FROM audit GROUP BY 1) USING (batch_id, written_at)
  WHERE prediction_ml = -1 AND coalesce(sender_id, receiver_id) IS NOT NULL),
links AS (
  SELECT coalesce(sender_id, receiver_id) AS a, coalesce(receiver_id, sender_id) AS b FROM alerts
  UNION SELECT coalesce(receiver_id, sender_id), coalesce(sender_id, receiver_id) FROM alerts),
reach AS (SELECT a, a AS b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
cases AS (SELECT a AS company_id, min(b) AS case_id FROM reach GROUP BY 1)
SELECT case_id, count(*) AS alerts, any_value(companies) AS companies,
       CAST(coalesce(sum(round(CAST(amount AS DECIMAL(38,10)), 2)), 0) AS DECIMAL(20,2)) AS total_volume,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM alerts JOIN cases ON company_id = coalesce(sender_id, receiver_id)
JOIN (SELECT case_id, count(*) AS companies FROM cases GROUP BY 1) USING (case_id) GROUP BY case_id"""
