"""Dashboard and compliance reports over the audit table of scored payments.

Each job takes (spark, base_dir) and returns a lazy DataFrame. They all read
the audit table through `load_audit`, so event times and amounts mean the same
everywhere. The `*_SQL` constants state what a job returns in DuckDB SQL over
the same tables; the tests compare the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.functions.formats import (FRAUD_TAG, NORMAL_TAG, cents,
                                         exact_sum_cents, normalize_route, padded_amount,
                                         verdict_label)
from paysentry.functions.payload import PAYMENT_FIELDS, encode_payload
from paysentry.operators import audit as A
from paysentry.operators.quantiles import exact_percentiles
from paysentry.session import materialize
from paysentry.sources import tables as T
from paysentry.sources.kafka import publish

# Shared DuckDB definition of the loaded audit table.
AUDIT_CTE = r"""
audit AS (
  SELECT transaction_id, sender_id, receiver_id,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         currency_pair, merchant_category, "timestamp",
         CASE WHEN regexp_full_match("timestamp",
                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
              THEN timezone('UTC', try_cast("timestamp" AS TIMESTAMPTZ)) END AS event_ts,
         is_synthetic_fraud, prediction_ml, batch_id, written_at
  FROM scored_payments)
"""

# DuckDB aggregate expressions of the headline figures.
_KPI_SQL = """
  count(*) AS total_tx,
  CAST(coalesce(sum(round(CAST(amount AS DECIMAL(38,10)), 2)), 0) AS DECIMAL(20,2)) AS total_volume,
  count(*) FILTER (WHERE prediction_ml = -1) AS flagged_tx
"""
_CONFUSION_SQL = """
  count(*) FILTER (WHERE prediction_ml = -1 AND is_synthetic_fraud) AS tp,
  count(*) FILTER (WHERE prediction_ml = -1 AND NOT is_synthetic_fraud) AS fp,
  count(*) FILTER (WHERE prediction_ml = 1 AND NOT is_synthetic_fraud) AS tn,
  count(*) FILTER (WHERE prediction_ml = 1 AND is_synthetic_fraud) AS fn
"""
_RATE_SQL = "CAST(flagged_tx AS DOUBLE) / NULLIF(total_tx, 0) * 100"


def _audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.load_audit(T.scored_payments(spark, base_dir))


# ---------------------------------------------------------------- loading

def load_audit_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row and column of the audit table, event times parsed, NaN amounts as null."""
    return _audit(spark, base_dir).select(*A.AUDIT_COLUMNS)


LOAD_AUDIT_TABLE_SQL = f"WITH {AUDIT_CTE} SELECT * FROM audit"


def pair_view(spark: SparkSession, base_dir: str, pair: str | None = "EUR/USD") -> DataFrame:
    """The audit rows of one currency pair (exact text); every row when `pair` is None."""
    df = A.filter_pair(_audit(spark, base_dir), pair)
    return df.select("transaction_id", "sender_id", "amount", "currency_pair", "event_ts",
                     "is_synthetic_fraud", "prediction_ml", "batch_id")


PAIR_VIEW_SQL = f"""WITH {AUDIT_CTE}
SELECT transaction_id, sender_id, amount, currency_pair, event_ts, is_synthetic_fraud, prediction_ml, batch_id
FROM audit WHERE currency_pair = 'EUR/USD'"""


def flagged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit rows the detector marked anomalous (-1)."""
    return A.flagged(_audit(spark, base_dir)).select(
        "transaction_id", "sender_id", "amount", "currency_pair", "merchant_category",
        "event_ts", "is_synthetic_fraud", "batch_id")


FLAGGED_ROWS_SQL = f"""WITH {AUDIT_CTE}
SELECT transaction_id, sender_id, amount, currency_pair, merchant_category, event_ts, is_synthetic_fraud, batch_id
FROM audit WHERE prediction_ml = -1"""


def verdict_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every audit row with the dashboard's verdict text."""
    df = _audit(spark, base_dir)
    return df.select("transaction_id", "prediction_ml",
                     verdict_label(F.col("prediction_ml")).alias("verdict_label"),
                     "batch_id", "written_at")


VERDICT_LABELS_SQL = f"""WITH {AUDIT_CTE}
SELECT transaction_id, prediction_ml,
       CASE WHEN prediction_ml = -1 THEN 'Fraude' ELSE 'Normal' END AS verdict_label,
       batch_id, written_at
FROM audit"""


def amount_timeline(spark: SparkSession, base_dir: str, pair: str | None = None) -> DataFrame:
    """Points of the amount-over-time chart: time, amount, verdict text and hover fields."""
    df = A.filter_pair(_audit(spark, base_dir), pair)
    return df.select("event_ts", "amount", verdict_label(F.col("prediction_ml")).alias("verdict_label"),
                     "transaction_id", "sender_id", "currency_pair")


AMOUNT_TIMELINE_SQL = f"""WITH {AUDIT_CTE}
SELECT event_ts, amount, CASE WHEN prediction_ml = -1 THEN 'Fraude' ELSE 'Normal' END AS verdict_label,
       transaction_id, sender_id, currency_pair
FROM audit"""


def distinct_currency_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selectable pairs from the unfiltered table, most recently seen first."""
    df = _audit(spark, base_dir)
    out = df.groupBy("currency_pair").agg(F.max("event_ts").alias("last_seen"),
                                          F.count(F.lit(1)).alias("row_count"))
    return out.orderBy(F.col("last_seen").desc_nulls_first(), F.col("currency_pair").asc_nulls_first())


DISTINCT_CURRENCY_PAIRS_SQL = f"""WITH {AUDIT_CTE}
SELECT currency_pair, max(event_ts) AS last_seen, count(*) AS row_count
FROM audit GROUP BY currency_pair
ORDER BY last_seen DESC NULLS FIRST, currency_pair ASC NULLS FIRST"""


def history_newest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole audit table, newest event first (by instant, nulls first), then by id."""
    df = _audit(spark, base_dir)
    return df.select("event_ts", "transaction_id", "sender_id", "receiver_id", "amount",
                     "currency_pair", "merchant_category", "is_synthetic_fraud",
                     "prediction_ml", "batch_id").orderBy(*A.newest_first_order())


HISTORY_NEWEST_FIRST_SQL = f"""WITH {AUDIT_CTE}
SELECT event_ts, transaction_id, sender_id, receiver_id, amount, currency_pair, merchant_category,
       is_synthetic_fraud, prediction_ml, batch_id
FROM audit ORDER BY event_ts DESC NULLS FIRST, transaction_id ASC NULLS FIRST"""


def newest_alerts(audit: DataFrame, k: int = 20) -> DataFrame:
    """The k newest flagged payments of a loaded audit table, by time rather than severity.

    `orderBy(...).limit(k)` plans as a distributed top-k: each task keeps its
    own k best rows and only those reach the final merge.
    """
    return (A.flagged(audit).orderBy(*A.newest_first_order()).limit(k)
              .select("event_ts", "transaction_id", "sender_id", "amount", "currency_pair",
                      "merchant_category"))


def latest_alerts(spark: SparkSession, base_dir: str, k: int = 20, pair: str | None = None) -> DataFrame:
    """The k newest flagged payments, of one currency pair if `pair` is given."""
    return newest_alerts(A.filter_pair(_audit(spark, base_dir), pair), k)


LATEST_ALERTS_SQL = f"""WITH {AUDIT_CTE}
SELECT event_ts, transaction_id, sender_id, amount, currency_pair, merchant_category
FROM audit WHERE prediction_ml = -1
ORDER BY event_ts DESC NULLS FIRST, transaction_id ASC NULLS FIRST LIMIT 20"""


# ---------------------------------------------------------------- headline figures

def kpi_totals(spark: SparkSession, base_dir: str, pair: str | None = None,
               limit: float = A.DEFAULT_ALARM_LIMIT) -> DataFrame:
    """Payments processed, exact volume, flagged count, flag rate and the rate alarm."""
    return A.kpis(A.filter_pair(_audit(spark, base_dir), pair), limit=limit)


KPI_TOTALS_SQL = f"""WITH {AUDIT_CTE}, k AS (SELECT {_KPI_SQL} FROM audit)
SELECT total_tx, total_volume, flagged_tx, {_RATE_SQL} AS fraud_rate_pct,
       coalesce({_RATE_SQL} > 10, false) AS alarm
FROM k"""


def formatted_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The headline figures as the dashboard prints them: '1,234', '$1,234.50', '5.00%'."""
    k = kpi_totals(spark, base_dir)
    return k.select(
        F.format_number(F.col("total_tx"), 0).alias("tx_text"),
        F.concat(F.lit("$"), F.format_number(F.col("total_volume"), 2)).alias("volume_text"),
        F.when(F.col("fraud_rate_pct").isNotNull(),
               F.concat(F.format_number(F.round(F.col("fraud_rate_pct"), 2), 2), F.lit("%"))
               ).alias("rate_text"),
        "alarm")


FORMATTED_KPIS_SQL = f"""WITH {AUDIT_CTE}, k AS (SELECT {_KPI_SQL} FROM audit)
SELECT format('{{:,}}', total_tx) AS tx_text, '$' || format('{{:,.2f}}', total_volume) AS volume_text,
       CASE WHEN total_tx > 0 THEN format('{{:,.2f}}', round(CAST({_RATE_SQL} AS DECIMAL(38,10)), 2)) || '%' END
         AS rate_text,
       coalesce({_RATE_SQL} > 10, false) AS alarm
FROM k"""


def confusion_matrix(spark: SparkSession, base_dir: str, pair: str | None = None) -> DataFrame:
    """Verdicts against injected labels: tp, fp, tn, fn."""
    return A.confusion(A.filter_pair(_audit(spark, base_dir), pair))


CONFUSION_MATRIX_SQL = f"WITH {AUDIT_CTE} SELECT {_CONFUSION_SQL} FROM audit"


def kpis_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures per exact merchant category text (null its own group)."""
    return A.kpis(_audit(spark, base_dir), by=["merchant_category"])


KPIS_BY_CATEGORY_SQL = f"""WITH {AUDIT_CTE}, k AS (SELECT merchant_category, {_KPI_SQL} FROM audit GROUP BY 1)
SELECT merchant_category, total_tx, total_volume, flagged_tx, {_RATE_SQL} AS fraud_rate_pct,
       coalesce({_RATE_SQL} > 10, false) AS alarm FROM k"""


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("event_day", F.to_date(F.col("event_ts")))


def kpis_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily headline figures by UTC event day; rows without event time form one null day."""
    return A.kpis(_with_day(_audit(spark, base_dir)), by=["event_day"])


KPIS_BY_DAY_SQL = f"""WITH {AUDIT_CTE}, k AS (SELECT CAST(event_ts AS DATE) AS event_day, {_KPI_SQL} FROM audit GROUP BY 1)
SELECT event_day, total_tx, total_volume, flagged_tx, {_RATE_SQL} AS fraud_rate_pct,
       coalesce({_RATE_SQL} > 10, false) AS alarm FROM k"""


def alarm_days(spark: SparkSession, base_dir: str, limit: float = A.DEFAULT_ALARM_LIMIT) -> DataFrame:
    """Days whose flag rate is strictly above the alarm limit."""
    daily = A.kpis(_with_day(_audit(spark, base_dir)), by=["event_day"], limit=limit)
    return (daily.where(F.col("event_day").isNotNull() & F.col("alarm"))
                 .select("event_day", "total_tx", "flagged_tx", "fraud_rate_pct"))


ALARM_DAYS_SQL = f"""WITH {AUDIT_CTE}, k AS (SELECT CAST(event_ts AS DATE) AS event_day, {_KPI_SQL} FROM audit GROUP BY 1)
SELECT event_day, total_tx, flagged_tx, {_RATE_SQL} AS fraud_rate_pct FROM k
WHERE event_day IS NOT NULL AND {_RATE_SQL} > 10"""


def kpis_by_sender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline figures and labelled count per exact sender text (null its own group)."""
    df = _audit(spark, base_dir)
    out = df.groupBy("sender_id").agg(*A.kpi_aggregates(),
                                      F.count_if(F.col("is_synthetic_fraud") == F.lit(True)).alias("labelled_tx"))
    out = A.with_rate_and_alarm(out)
    return out.select("sender_id", "total_tx", "total_volume", "flagged_tx", "labelled_tx",
                      "fraud_rate_pct", "alarm")


KPIS_BY_SENDER_SQL = f"""WITH {AUDIT_CTE}, k AS (
  SELECT sender_id, {_KPI_SQL}, count(*) FILTER (WHERE is_synthetic_fraud) AS labelled_tx FROM audit GROUP BY 1)
SELECT sender_id, total_tx, total_volume, flagged_tx, labelled_tx, {_RATE_SQL} AS fraud_rate_pct,
       coalesce({_RATE_SQL} > 10, false) AS alarm FROM k"""


def confusion_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily confusion matrix; rows with a null verdict or label still give their day a row."""
    return A.confusion(_with_day(_audit(spark, base_dir)), by=["event_day"])


CONFUSION_BY_DAY_SQL = f"""WITH {AUDIT_CTE}
SELECT CAST(event_ts AS DATE) AS event_day, {_CONFUSION_SQL} FROM audit GROUP BY 1"""


def hourly_flag_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag rate per UTC hour of event time."""
    df = _audit(spark, base_dir).where(F.col("event_ts").isNotNull())
    df = df.withColumn("hour_start", F.date_trunc("hour", F.col("event_ts")))
    out = df.groupBy("hour_start").agg(F.count(F.lit(1)).alias("total_tx"),
                                       F.count_if(A.is_flagged()).alias("flagged_tx"))
    return out.withColumn("fraud_rate_pct", A.fraud_rate())


HOURLY_FLAG_RATE_SQL = f"""WITH {AUDIT_CTE}, k AS (
  SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS total_tx,
         count(*) FILTER (WHERE prediction_ml = -1) AS flagged_tx
  FROM audit WHERE event_ts IS NOT NULL GROUP BY 1)
SELECT hour_start, total_tx, flagged_tx, {_RATE_SQL} AS fraud_rate_pct FROM k"""


def detection_quality_by_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and F1 of the detector per exact currency pair text."""
    return A.precision_recall(A.confusion(_audit(spark, base_dir), by=["currency_pair"]))


DETECTION_QUALITY_BY_PAIR_SQL = f"""WITH {AUDIT_CTE}, c AS (SELECT currency_pair, {_CONFUSION_SQL} FROM audit GROUP BY 1)
SELECT currency_pair, tp, fp, tn, fn,
       CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0) AS precision_rate,
       CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) AS recall_rate,
       2.0 * tp / NULLIF(2.0 * tp + fp + fn, 0) AS f1_score
FROM c"""


def recall_on_huge_amounts(spark: SparkSession, base_dir: str, floor: float = 500000.0) -> DataFrame:
    """How many labelled anomalies with an amount at or above `floor` were caught."""
    df = _audit(spark, base_dir).where(
        (F.col("is_synthetic_fraud") == F.lit(True)) & (F.col("amount") >= F.lit(float(floor))))
    pred = F.col("prediction_ml")
    out = df.agg(F.count(F.lit(1)).alias("labelled"),
                 F.count_if(pred == F.lit(-1)).alias("caught"),
                 F.count_if(pred == F.lit(1)).alias("missed"),
                 F.count_if(pred.isNull()).alias("unscored"))
    return out.withColumn("recall_rate", F.try_divide(F.col("caught").cast("double"),
                                                      (F.col("caught") + F.col("missed")).cast("double")))


RECALL_ON_HUGE_AMOUNTS_SQL = f"""WITH {AUDIT_CTE}, k AS (
  SELECT count(*) AS labelled, count(*) FILTER (WHERE prediction_ml = -1) AS caught,
         count(*) FILTER (WHERE prediction_ml = 1) AS missed,
         count(*) FILTER (WHERE prediction_ml IS NULL) AS unscored
  FROM audit WHERE is_synthetic_fraud AND amount >= 500000)
SELECT labelled, caught, missed, unscored, CAST(caught AS DOUBLE) / NULLIF(caught + missed, 0) AS recall_rate FROM k"""


def alerts_per_sender(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k companies with the most flagged payments (ties by sender id)."""
    df = _audit(spark, base_dir).where(F.col("sender_id").isNotNull())
    per = df.groupBy("sender_id").agg(F.count_if(A.is_flagged()).alias("flagged_tx"),
                                      F.count(F.lit(1)).alias("total_tx"))
    order = [F.col("flagged_tx").desc(), F.col("sender_id").asc()]
    top = per.where(F.col("flagged_tx") > 0).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                      "sender_id", "flagged_tx", "total_tx")


ALERTS_PER_SENDER_SQL = f"""WITH {AUDIT_CTE}, s AS (
  SELECT sender_id, count(*) FILTER (WHERE prediction_ml = -1) AS flagged_tx, count(*) AS total_tx
  FROM audit WHERE sender_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY flagged_tx DESC, sender_id) AS INTEGER) AS rank_no,
       sender_id, flagged_tx, total_tx
FROM s WHERE flagged_tx > 0 ORDER BY flagged_tx DESC, sender_id LIMIT 20"""


def flagged_amount_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of flagged amounts per exact currency pair."""
    df = A.flagged(_audit(spark, base_dir))
    return exact_percentiles(df, ["currency_pair"], "amount", [0.5, 0.9, 0.99],
                             ["p50", "p90", "p99"], count_name="flagged_tx")


FLAGGED_AMOUNT_PERCENTILES_SQL = f"""WITH {AUDIT_CTE}
SELECT currency_pair, count(*) AS flagged_tx,
       quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.9) AS p90, quantile_cont(amount, 0.99) AS p99
FROM audit WHERE prediction_ml = -1 AND amount IS NOT NULL GROUP BY 1"""


def route_risk_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exposure per normalized currency route and risk tier.

    The audit rows are first reduced to one row per raw pair text, so the
    route lookup joins a table of distinct spellings, not the payments.
    """
    df = _audit(spark, base_dir)
    per_text = df.groupBy("currency_pair").agg(
        F.count(F.lit(1)).alias("total_tx"),
        F.sum(cents(F.col("amount"))).alias("volume"),
        F.count_if(A.is_flagged()).alias("flagged_tx"),
        F.count_if(F.col("is_synthetic_fraud") == F.lit(True)).alias("labelled_tx"))
    # The route list is a small fixed lookup table (one row per route).
    routes = F.broadcast(T.fx_routes(spark, base_dir).select("route", "risk_tier"))
    mapped = per_text.withColumn("norm", normalize_route(F.col("currency_pair"))).join(
        routes, F.col("norm") == F.col("route"), "left")
    out = mapped.groupBy("route").agg(
        F.coalesce(F.first("risk_tier", ignorenulls=True), F.lit("unknown")).alias("risk_tier"),
        F.sum("total_tx").alias("total_tx"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("decimal(20,2)").alias("total_volume"),
        F.sum("flagged_tx").alias("flagged_tx"),
        F.sum("labelled_tx").alias("labelled_tx"),
        F.count("currency_pair").alias("spellings"))
    return out


ROUTE_RISK_EXPOSURE_SQL = rf"""WITH {AUDIT_CTE}, n AS (
  SELECT *, CASE WHEN regexp_full_match(s, '[A-Z]{{6}}') THEN substr(s, 1, 3) || '/' || substr(s, 4, 3) ELSE s END AS norm
  FROM (SELECT *, replace(upper(regexp_replace(currency_pair, '^\s+|\s+$', '', 'g')), '-', '/') AS s FROM audit))
SELECT r.route, coalesce(r.risk_tier, 'unknown') AS risk_tier, count(*) AS total_tx,
       CAST(coalesce(sum(round(CAST(amount AS DECIMAL(38,10)), 2)), 0) AS DECIMAL(20,2)) AS total_volume,
       count(*) FILTER (WHERE prediction_ml = -1) AS flagged_tx,
       count(*) FILTER (WHERE is_synthetic_fraud) AS labelled_tx,
       count(DISTINCT n.currency_pair) AS spellings
FROM n LEFT JOIN fx_routes r ON n.norm = r.route
GROUP BY r.route, r.risk_tier"""


# ---------------------------------------------------------------- writes and replays

def verdict_changes_on_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches written more than once, with the first and last write's row and flag counts."""
    scored = T.scored_payments(spark, base_dir)
    writes = scored.groupBy("batch_id", "written_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(A.is_flagged()).alias("flagged"))
    out = writes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("writes"),
        F.min("written_at").alias("first_written"), F.max("written_at").alias("last_written"),
        F.min_by("rows", "written_at").alias("rows_first"), F.max_by("rows", "written_at").alias("rows_last"),
        F.min_by("flagged", "written_at").alias("flagged_first"),
        F.max_by("flagged", "written_at").alias("flagged_last"))
    return out.where(F.col("writes") >= 2)


VERDICT_CHANGES_ON_REPLAY_SQL = """WITH w AS (
  SELECT batch_id, written_at, count(*) AS n, count(*) FILTER (WHERE prediction_ml = -1) AS f
  FROM scored_payments GROUP BY 1, 2)
SELECT batch_id, count(*) AS writes, min(written_at) AS first_written, max(written_at) AS last_written,
       arg_min(n, written_at) AS rows_first, arg_max(n, written_at) AS rows_last,
       arg_min(f, written_at) AS flagged_first, arg_max(f, written_at) AS flagged_last
FROM w GROUP BY batch_id HAVING count(*) >= 2"""


def merge_scored_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the audit table anew with only the latest write of each batch (exactly once per batch), and read it back."""
    return materialize(A.latest_writes(T.scored_payments(spark, base_dir)))


MERGE_SCORED_BATCHES_SQL = """SELECT s.* FROM scored_payments s
JOIN (SELECT batch_id, max(written_at) AS written_at FROM scored_payments GROUP BY 1) l
  ON s.batch_id = l.batch_id AND s.written_at = l.written_at"""


def flag_rate_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag rate of each scored micro-batch, from its latest write, with its write count.

    A detector that flags the top 5% of every context flags far more than 5%
    of a batch when the batch is a small part of its context; this view shows
    it per batch, next to the labelled rows.
    """
    scored = T.scored_payments(spark, base_dir)
    writes = scored.groupBy("batch_id").agg(F.count_distinct("written_at").alias("writes"))
    latest = A.latest_writes(scored)
    out = latest.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_tx"), F.count_if(A.is_flagged()).alias("flagged_tx"),
        F.count_if(F.col("is_synthetic_fraud") == F.lit(True)).alias("labelled_tx"))
    out = out.withColumn("fraud_rate_pct", A.fraud_rate()).join(writes, on="batch_id")
    return out.select("batch_id", "total_tx", "flagged_tx", "labelled_tx", "fraud_rate_pct", "writes")


FLAG_RATE_BY_BATCH_SQL = """WITH l AS (
  SELECT s.* FROM scored_payments s
  JOIN (SELECT batch_id, max(written_at) AS written_at FROM scored_payments GROUP BY 1) m
    ON s.batch_id = m.batch_id AND s.written_at = m.written_at),
k AS (SELECT batch_id, count(*) AS total_tx, count(*) FILTER (WHERE prediction_ml = -1) AS flagged_tx,
             count(*) FILTER (WHERE is_synthetic_fraud) AS labelled_tx FROM l GROUP BY 1),
w AS (SELECT batch_id, count(DISTINCT written_at) AS writes FROM scored_payments GROUP BY 1)
SELECT batch_id, total_tx, flagged_tx, labelled_tx,
       CAST(flagged_tx AS DOUBLE) / NULLIF(total_tx, 0) * 100 AS fraud_rate_pct, writes
FROM k JOIN w USING (batch_id)"""


# ---------------------------------------------------------------- dashboard snapshot

def _pair_figures(df: DataFrame) -> DataFrame:
    """One row per exact pair text (null included) with additive headline figures."""
    return df.groupBy("currency_pair").agg(
        F.count(F.lit(1)).alias("total_tx"),
        exact_sum_cents(F.col("amount")).alias("total_volume"),
        F.count_if(A.is_flagged()).alias("flagged_tx"),
        *A.confusion_aggregates())


def _all_from_pairs(per_pair: DataFrame, cols: list[str]) -> DataFrame:
    """The 'all' row as the sum of the per-pair rows (a small table); zeros when empty."""
    return per_pair.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in cols]).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("currency_pair"), *cols)


def dashboard_figures(audit: DataFrame) -> DataFrame:
    """Dashboard figures of a loaded audit table for every selection: all payments, and each pair alone.

    One pass over the audit table builds per-pair figures; the 'all' row is
    their sum, so the table is scanned once whatever the number of pairs.
    """
    per_pair = materialize(_pair_figures(audit))
    cols = ["total_tx", "total_volume", "flagged_tx", "tp", "fp", "tn", "fn"]
    pairs = per_pair.where(F.col("currency_pair").isNotNull()).select(
        F.lit("pair").alias("scope"), "currency_pair", *cols)
    out = _all_from_pairs(per_pair, cols).unionByName(pairs)
    out = out.withColumn("total_volume", F.col("total_volume").cast("decimal(20,2)"))
    out = A.with_rate_and_alarm(out)
    return out.select("scope", "currency_pair", "total_tx", "total_volume", "flagged_tx",
                      "fraud_rate_pct", "alarm", "tp", "fp", "tn", "fn")


def dashboard_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard figures for every selection it offers: all payments, and each pair alone."""
    return dashboard_figures(_audit(spark, base_dir))


DASHBOARD_SNAPSHOT_SQL = f"""WITH {AUDIT_CTE}, g AS (
  SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS currency_pair, {_KPI_SQL}, {_CONFUSION_SQL} FROM audit
  UNION ALL
  SELECT 'pair', currency_pair, {_KPI_SQL}, {_CONFUSION_SQL} FROM audit WHERE currency_pair IS NOT NULL GROUP BY currency_pair)
SELECT scope, currency_pair, total_tx, total_volume, flagged_tx, {_RATE_SQL} AS fraud_rate_pct,
       coalesce({_RATE_SQL} > 10, false) AS alarm, tp, fp, tn, fn FROM g"""


# ---------------------------------------------------------------- text outputs

def audit_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One human-readable audit line per payment: tag, short id, sender, padded amount, pair."""
    df = T.scored_payments(spark, base_dir)
    tag = F.when(F.col("is_synthetic_fraud") == F.lit(True), F.lit(FRAUD_TAG)).otherwise(F.lit(NORMAL_TAG))
    line = F.concat(tag, F.lit(" TX: "), F.coalesce(F.substring("transaction_id", 1, 8), F.lit("")),
                    F.lit(" | Sender: "), F.coalesce(F.col("sender_id"), F.lit("")),
                    F.lit(" | Amount: "), padded_amount(F.col("amount")),
                    F.lit(" | Pair: "), F.coalesce(F.col("currency_pair"), F.lit("")))
    return df.select("transaction_id", "batch_id", line.alias("line"))


AUDIT_LOG_LINES_SQL = """SELECT transaction_id, batch_id,
  CASE WHEN is_synthetic_fraud THEN '[FRAUD]' ELSE '[NORMAL]' END || ' TX: ' || coalesce(left(transaction_id, 8), '')
  || ' | Sender: ' || coalesce(sender_id, '') || ' | Amount: '
  || printf('%9s', CASE WHEN amount IS NULL OR isnan(amount) THEN 'n/a'
                        ELSE format('{:,.2f}', round(CAST(amount AS DECIMAL(38,10)), 2)) END)
  || ' | Pair: ' || coalesce(currency_pair, '') AS line
FROM scored_payments"""


def _published(messages: DataFrame, servers: str | None, topic: str) -> DataFrame:
    """The messages, after sending them to `topic` when there are `servers` (bootstrap addresses)."""
    if servers:
        messages = materialize(messages)
        publish(messages, servers, topic, key_col="msg_key")
    return messages


def publish_transactions(spark: SparkSession, base_dir: str, servers: str | None = None,
                         topic: str = "fx-payments.v1") -> DataFrame:
    """Each audit payment as one unkeyed JSON message (msg_key null, value text), sent to `topic` when `servers` are given."""
    df = T.scored_payments(spark, base_dir)
    return _published(df.select(F.lit(None).cast("binary").alias("msg_key"),
                                encode_payload(PAYMENT_FIELDS).alias("value")), servers, topic)


# Field order of a republished alert message.
ALERT_FIELDS = ["timestamp", "transaction_id", "sender_id", "amount", "currency_pair", "merchant_category"]


def republish_alerts(spark: SparkSession, base_dir: str, servers: str | None = None,
                     topic: str = "fx-alerts.v1") -> DataFrame:
    """Flagged payments as JSON alert messages keyed by sender id, sent to `topic` when `servers` are given."""
    df = A.flagged(T.scored_payments(spark, base_dir))
    return _published(df.select(F.col("sender_id").cast("binary").alias("msg_key"),
                                encode_payload(ALERT_FIELDS).alias("value")), servers, topic)
