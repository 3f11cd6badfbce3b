"""Jobs over the landed payment topic: parsing, hygiene checks and traffic analytics.

Each job takes (spark, base_dir) and returns a lazy DataFrame. Every job that
counts messages counts each topic position once, and parses payloads with the
fixed eight-field schema (`paysentry.functions.payload`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.functions.formats import exact_sum_cents, md5_draw
from paysentry.functions.payload import PAYMENT_FIELDS, decode_payload, with_parsed_payload
from paysentry.operators import messages as M
from paysentry.operators.features import amount_feature, moments
from paysentry.session import materialize
from paysentry.sources import tables as T


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.payment_messages(spark, base_dir)


def _parsed(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return M.parsed_messages(_messages(spark, base_dir), columns)


def _ranked_top(df: DataFrame, order: list, k: int, cols: list[str]) -> DataFrame:
    """The first k rows in `order`, numbered from 1 (a distributed top-k, then a k-row window)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), *cols)


# ---------------------------------------------------------------- parsing and hygiene

def parse_payment_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed row with its payload parsed into the eight payment fields."""
    parsed = M.parsed_messages(_messages(spark, base_dir), dedup=False)
    return parsed.select("msg_partition", "msg_offset", *PAYMENT_FIELDS)


def quarantine_unparseable_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages whose payload is not a JSON object, with the reason and value size, written to a side table and read back."""
    return materialize(M.quarantine(_messages(spark, base_dir)))


def parse_payment_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message's event time text, its UTC instant and whether it had a fraction."""
    df = M.with_event_time(_parsed(spark, base_dir, ["timestamp"]))
    df = M.with_fraction_flag(df)
    return df.select("msg_partition", "msg_offset", F.col("timestamp").alias("ts_text"),
                     "event_ts", "has_fraction")


def dedup_landed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic copy with one row per position."""
    return M.unique_positions(_messages(spark, base_dir)).select(
        "topic", "msg_partition", "msg_offset", "broker_ts", "msg_key", "value")


def producer_retry_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-identical payloads with a transaction id collapse to one payment at first position."""
    df = _parsed(spark, base_dir, ["value", "transaction_id"]).where(F.col("transaction_id").isNotNull())
    first = F.min(F.struct("msg_partition", "msg_offset"))
    out = df.groupBy("value").agg(F.first("transaction_id").alias("transaction_id"),
                                  first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    return out.select("transaction_id", F.col("_first.msg_partition").alias("first_partition"),
                      F.col("_first.msg_offset").alias("first_offset"), "copies")


def duplicate_transaction_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction ids carried by two or more messages, and how many distinct payloads they carry.

    Two aggregation stages (per id and payload, then per id) count distinct
    payloads without a distinct-aggregate expansion.
    """
    df = _parsed(spark, base_dir, ["value", "transaction_id", "broker_ts"]).where(
        F.col("transaction_id").isNotNull())
    per_payload = df.groupBy("transaction_id", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("broker_ts").alias("lo"), F.max("broker_ts").alias("hi"))
    out = per_payload.groupBy("transaction_id").agg(
        F.sum("n").alias("messages"), F.count(F.lit(1)).alias("distinct_payloads"),
        F.min("lo").alias("first_broker_ts"), F.max("hi").alias("last_broker_ts"))
    return out.where(F.col("messages") >= 2)


def late_arrivals(spark: SparkSession, base_dir: str, max_delay_s: float = 3600.0) -> DataFrame:
    """Payments whose event time is more than `max_delay_s` before the broker received them."""
    df = M.with_event_time(_parsed(spark, base_dir, ["transaction_id", "timestamp", "broker_ts"]))
    lateness = (F.unix_micros("broker_ts") - F.unix_micros("event_ts")).cast("double") / F.lit(1e6)
    return (df.where(F.col("event_ts").isNotNull())
              .withColumn("lateness_s", lateness)
              .where(F.col("lateness_s") > F.lit(float(max_delay_s)))
              .select("msg_partition", "msg_offset", "transaction_id", "event_ts", "broker_ts", "lateness_s"))


def self_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments whose sender and receiver are the same company (exact text)."""
    df = _parsed(spark, base_dir, ["transaction_id", "sender_id", "receiver_id", "amount", "currency_pair"])
    return (df.where(F.col("sender_id").isNotNull() & (F.col("sender_id") == F.col("receiver_id")))
              .select("msg_partition", "msg_offset", "transaction_id", "sender_id", "amount", "currency_pair"))


def standardize_by_sender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment's amount against its sender's own: the distance from the mean in standard deviations.

    Missing amounts count as 0, and a sender with equal amounts only has 0
    throughout. Senders' statistics are aggregated before they meet the payments.
    """
    df = _parsed(spark, base_dir, ["sender_id", "amount"]).where(F.col("sender_id").isNotNull())
    df = df.select("msg_partition", "msg_offset", "sender_id", amount_feature(F.col("amount")).alias("amount_feature"))
    joined = df.join(moments(df, ["amount_feature"], ["sender_id"]), "sender_id")
    mean, deviation = F.col("_mean_amount_feature"), F.col("_sd_amount_feature")
    return joined.select("msg_partition", "msg_offset", "sender_id", "amount_feature", F.col("_rows").alias("sender_payments"),
                         F.when(deviation > 0, (F.col("amount_feature") - mean) / deviation).otherwise(0.0).alias("z_amount"))


def sender_velocity_outliers(spark: SparkSession, base_dir: str, z: int = 3) -> DataFrame:
    """Hours in which a company paid far more often than in its usual hour: more than z deviations above its mean.

    With n active hours, p payments in this one, sum s and sum of squares q,
    the condition is n p > s and (n p - s)^2 > z^2 (n q - s^2). It is decided in
    whole numbers, so a payment count exactly z deviations above the mean gives
    no row. Byte-identical messages are one payment sent again.
    """
    parsed = with_parsed_payload(_messages(spark, base_dir).select("value")).where(F.col("sender_id").isNotNull())
    timed = M.with_event_time(parsed.select("sender_id", "timestamp", F.sha2("value", 256).alias("digest"))).where(F.col("event_ts").isNotNull())
    once = timed.select("sender_id", F.date_trunc("hour", "event_ts").alias("hour_start"), "digest").distinct()
    hours = materialize(once.groupBy("sender_id", "hour_start").agg(F.count(F.lit(1)).alias("payments")))
    whole = "decimal(19,0)"
    usual = hours.groupBy("sender_id").agg(F.count(F.lit(1)).alias("active_hours"), F.sum("payments").alias("_s"),
                                           F.sum(F.col("payments").cast(whole) * F.col("payments")).cast("decimal(28,0)").alias("_q"))
    n, s = F.col("active_hours").cast("decimal(10,0)"), F.col("_s").cast(whole)
    above, spread = (n * F.col("payments") - s).cast(whole), (n * F.col("_q") - s * s).cast("decimal(38,0)")
    scored = hours.join(usual, "sender_id").withColumns({"_above": above, "_spread": spread}).where(
        (F.col("_above") > 0) & (F.col("_above") * F.col("_above") > F.lit(z * z) * F.col("_spread")))
    sd = F.sqrt(F.col("_spread").cast("double"))
    return scored.select("sender_id", "hour_start", "payments", "active_hours", (F.col("_s") / F.col("active_hours")).alias("mean_payments"),
                         (sd / F.col("active_hours")).alias("sd_payments"), (F.col("_above").cast("double") / sd).alias("z_payments"))


def partition_offset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: messages, offset range, missing offsets, time range and landed repeats.

    Stage one collapses landing copies per position (counting them); stage two
    summarizes per partition with partial aggregation, so a hot partition is
    spread over all tasks.
    """
    df = _messages(spark, base_dir)
    per_pos = df.groupBy(*M.POSITION).agg(F.count(F.lit(1)).alias("copies"),
                                          F.min("broker_ts").alias("broker_ts"))
    out = per_pos.groupBy("topic", "msg_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("min_offset"), F.max("msg_offset").alias("max_offset"),
        F.min("broker_ts").alias("first_broker_ts"), F.max("broker_ts").alias("last_broker_ts"),
        F.sum(F.col("copies") - 1).alias("landed_repeats"))
    return out.select("topic", "msg_partition", "messages", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
                      "first_broker_ts", "last_broker_ts", "landed_repeats")


# ---------------------------------------------------------------- traffic analytics

def _sender_figures(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _parsed(spark, base_dir, ["sender_id", "amount"]).where(F.col("sender_id").isNotNull())
    return df.groupBy("sender_id").agg(F.count(F.lit(1)).alias("payments"),
                                       exact_sum_cents(F.col("amount"), 22).alias("volume"))


def sender_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sending company: payments, exact volume, counterparties, routes, active period, labels."""
    df = _parsed(spark, base_dir, ["sender_id", "receiver_id", "amount", "currency_pair",
                                   "timestamp", "is_synthetic_fraud"]).where(F.col("sender_id").isNotNull())
    df = M.with_event_time(df)
    return df.groupBy("sender_id").agg(
        F.count(F.lit(1)).alias("payments"),
        exact_sum_cents(F.col("amount"), 22).alias("volume"),
        F.count_distinct("receiver_id").alias("receivers"),
        F.count_distinct("currency_pair").alias("routes"),
        F.min("event_ts").alias("first_event"), F.max("event_ts").alias("last_event"),
        F.count_if(F.col("is_synthetic_fraud") == F.lit(True)).alias("labelled"))


def top_senders_by_volume(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k senders with the largest exact payment volume."""
    per = _sender_figures(spark, base_dir)
    return _ranked_top(per, [F.col("volume").desc(), F.col("sender_id").asc()], k,
                       ["sender_id", "payments", "volume"])


def receiver_fan_in(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """Receivers paid by the most distinct senders (collection-account pattern).

    Distinct senders are counted in two stages (per receiver and sender, then
    per receiver) so a receiver with a third of all traffic is aggregated on
    every task before the final merge.
    """
    df = _parsed(spark, base_dir, ["sender_id", "receiver_id"]).where(
        F.col("sender_id").isNotNull() & F.col("receiver_id").isNotNull())
    pairs = df.groupBy("receiver_id", "sender_id").agg(F.count(F.lit(1)).alias("n"))
    per = pairs.groupBy("receiver_id").agg(F.count(F.lit(1)).alias("senders"), F.sum("n").alias("payments"))
    order = [F.col("senders").desc(), F.col("payments").desc(), F.col("receiver_id").asc()]
    return _ranked_top(per, order, k, ["receiver_id", "senders", "payments"])


def top_corridors(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """The k busiest sender-to-receiver corridors, with exact volume."""
    df = _parsed(spark, base_dir, ["sender_id", "receiver_id", "amount"]).where(
        F.col("sender_id").isNotNull() & F.col("receiver_id").isNotNull())
    per = df.groupBy("sender_id", "receiver_id").agg(
        F.count(F.lit(1)).alias("payments"), exact_sum_cents(F.col("amount"), 22).alias("volume"))
    order = [F.col("payments").desc(), F.col("sender_id").asc(), F.col("receiver_id").asc()]
    return _ranked_top(per, order, k, ["sender_id", "receiver_id", "payments", "volume"])


def daily_volume_by_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments, exact volume and unreadable messages per broker day and exact pair text."""
    df = M.parsed_messages(_messages(spark, base_dir), PAYMENT_FIELDS + ["broker_ts"])
    df = df.withColumn("broker_day", F.to_date("broker_ts"))
    return df.groupBy("broker_day", "currency_pair").agg(
        F.count(F.lit(1)).alias("payments"),
        exact_sum_cents(F.col("amount"), 22).alias("volume"),
        F.count_if(M.all_fields_null()).alias("unreadable"))


def amount_histogram_by_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-of-magnitude histogram of amounts per exact pair text (null bucket for amounts <= 0)."""
    df = _parsed(spark, base_dir, ["amount", "currency_pair"])
    df = df.where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    bucket = F.when(F.col("amount") > 0, F.floor(F.log10("amount")).try_cast("int"))
    return df.groupBy("currency_pair", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("payments"))


def merchant_category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each merchant category within each pair's payments (exact texts, null its own value)."""
    df = _parsed(spark, base_dir, ["currency_pair", "merchant_category"])
    per = df.groupBy("currency_pair", "merchant_category").agg(F.count(F.lit(1)).alias("payments"))
    # Per-pair totals come from the aggregated table, one small window per pair.
    total = F.sum("payments").over(Window.partitionBy("currency_pair"))
    return per.withColumn("share", F.col("payments") / total)


def approx_distinct_counterparties_per_day(spark: SparkSession, base_dir: str,
                                           rsd: float = 0.01) -> DataFrame:
    """Per broker day: exact payments and HyperLogLog++ estimates of distinct senders and receivers."""
    df = _parsed(spark, base_dir, ["sender_id", "receiver_id", "broker_ts"])
    df = df.withColumn("broker_day", F.to_date("broker_ts"))
    return df.groupBy("broker_day").agg(
        F.count(F.lit(1)).alias("payments"),
        F.approx_count_distinct("sender_id", rsd).alias("senders"),
        F.approx_count_distinct("receiver_id", rsd).alias("receivers"))


def approx_amount_quantiles_by_pair(spark: SparkSession, base_dir: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Amount quantiles per exact pair text from a mergeable sketch (rank error 1/accuracy)."""
    df = _parsed(spark, base_dir, ["amount", "currency_pair"])
    df = df.where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    q = F.percentile_approx("amount", [0.5, 0.95, 0.99], accuracy)
    out = df.groupBy("currency_pair").agg(F.count(F.lit(1)).alias("payments"), q.alias("_q"))
    return out.select("currency_pair", "payments", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def approx_heavy_senders(spark: SparkSession, base_dir: str, threshold: float = 0.01) -> DataFrame:
    """Senders with at least `threshold` of all payments with a sender.

    Per-sender counts come from a partial + final aggregation (exact, hence
    within any error bound); the total is a one-row aggregate joined back.
    """
    df = _parsed(spark, base_dir, ["sender_id"]).where(F.col("sender_id").isNotNull())
    per = df.groupBy("sender_id").agg(F.count(F.lit(1)).alias("payments"))
    total = per.agg(F.sum("payments").alias("_n"))
    # The right side is a single aggregate row.
    joined = per.crossJoin(F.broadcast(total))
    return (joined.where(F.col("payments") >= F.lit(threshold) * F.col("_n"))
                  .select("sender_id", "payments", (F.col("payments") / F.col("_n")).alias("share")))


# ---------------------------------------------------------------- injection for evaluation

def inject_anomalies(parsed: DataFrame, routes: DataFrame, salt: str = "", rate_pct: int = 5) -> DataFrame:
    """Turn a reproducible share of payments into labelled anomalies.

    The draw for message k (its 'partition/offset') is md5-based and so the
    same on every run and engine. An injected message is 'huge' (an amount of
    500,000 to 5,000,000 on a standard route) when its kind draw is even, else
    'risky' (5,000 to 50,000 on a high-risk route). Other messages keep their
    parsed amount and pair and get the label false. A tier without routes gives
    its messages a null pair. The route list is small and fixed, so it is broadcast.
    """
    key = F.concat_ws("/", F.col("msg_partition").cast("string"), F.col("msg_offset").cast("string"))
    tier_sizes = routes.agg(F.nullif(F.count_if(F.col("risk_tier") == "standard"), F.lit(0)).alias("_n_std"),
                            F.nullif(F.count_if(F.col("risk_tier") == "high"), F.lit(0)).alias("_n_high"))
    df = (parsed.withColumn("_k", key)
                .crossJoin(F.broadcast(tier_sizes))
                .withColumn("_inj", (md5_draw(F.col("_k"), "fraud", salt) % 100) < rate_pct)
                .withColumn("_huge", (md5_draw(F.col("_k"), "kind", salt) % 2) == 0)
                .withColumn("_draw", md5_draw(F.col("_k"), "inj", salt))
                .withColumn("_tier", F.when(F.col("_inj"), F.when(F.col("_huge"), F.lit("standard"))
                                                               .otherwise(F.lit("high"))))
                .withColumn("_pos", F.when(F.col("_huge"), md5_draw(F.col("_k"), "pair", salt) % F.col("_n_std"))
                                     .otherwise(md5_draw(F.col("_k"), "risk", salt) % F.col("_n_high"))
                            .cast("int")))
    lookup = F.broadcast(routes.select(F.col("risk_tier").alias("_tier"), F.col("list_pos").alias("_pos"),
                                       F.col("route").alias("_route")))
    df = df.join(lookup, on=["_tier", "_pos"], how="left")
    huge_amount = (F.lit(50000000) + F.col("_draw") % 450000001).cast("double") / F.lit(100.0)
    risky_amount = (F.lit(500000) + F.col("_draw") % 4500001).cast("double") / F.lit(100.0)
    df = (df.withColumn("amount", F.when(~F.col("_inj"), F.col("amount"))
                                   .when(F.col("_huge"), huge_amount).otherwise(risky_amount))
            .withColumn("currency_pair", F.when(F.col("_inj"), F.col("_route")).otherwise(F.col("currency_pair")))
            .withColumn("is_synthetic_fraud", F.col("_inj")))
    return df.drop("_k", "_n_std", "_n_high", "_inj", "_huge", "_draw", "_tier", "_pos", "_route")


def inject_labelled_anomalies(spark: SparkSession, base_dir: str, salt: str = "") -> DataFrame:
    """Every message once, 5% of them turned into labelled anomalies, the rest labelled false."""
    df = _parsed(spark, base_dir, ["transaction_id", "amount", "currency_pair"])
    out = inject_anomalies(df, T.fx_routes(spark, base_dir), salt)
    return out.select("msg_partition", "msg_offset", "transaction_id", "amount", "currency_pair",
                      "is_synthetic_fraud")


def read_topic_payloads(messages: DataFrame) -> DataFrame:
    """Position, broker time and the payload decoded to JSON text."""
    return messages.select("topic", "msg_partition", "msg_offset", "broker_ts",
                           decode_payload(F.col("value")).alias("json_payload"))



# ---------------------------------------------------------------- DuckDB statements of the jobs
# The topic parsed with the payment schema: a field keeps its JSON value only
# when it has the declared kind; a NaN amount literal is kept as NaN; values
# that are not UTF-8 JSON objects give eight null fields.
PARSED_CTE = r"""
raw AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS t0
  FROM payment_messages),
nan_marked AS (
  SELECT *, regexp_replace(t0, '(:\s*)NaN(\s*[,}])', '\1"__NaN__"\2', 'g') AS t1 FROM raw),
checked AS (
  SELECT *, coalesce(json_valid(t1) AND json_type(CASE WHEN json_valid(t1) THEN t1 ELSE '0' END) = 'OBJECT',
                     false) AS payload_ok
  FROM nan_marked),
objects AS (SELECT *, CASE WHEN payload_ok THEN t1 ELSE '{}' END AS j FROM checked),
parsed AS (
  SELECT topic, msg_partition, msg_offset, broker_ts, msg_key, value, payload_ok,
    CASE WHEN json_type(j, '$.transaction_id') = 'VARCHAR' THEN json_extract_string(j, '$.transaction_id') END AS transaction_id,
    CASE WHEN json_type(j, '$.sender_id') = 'VARCHAR' THEN json_extract_string(j, '$.sender_id') END AS sender_id,
    CASE WHEN json_type(j, '$.receiver_id') = 'VARCHAR' THEN json_extract_string(j, '$.receiver_id') END AS receiver_id,
    CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.amount') AS DOUBLE)
         WHEN json_extract_string(j, '$.amount') = '__NaN__' THEN CAST('NaN' AS DOUBLE) END AS amount,
    CASE WHEN json_type(j, '$.currency_pair') = 'VARCHAR' THEN json_extract_string(j, '$.currency_pair') END AS currency_pair,
    CASE WHEN json_type(j, '$.merchant_category') = 'VARCHAR' THEN json_extract_string(j, '$.merchant_category') END AS merchant_category,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS "timestamp",
    CASE WHEN json_type(j, '$.is_synthetic_fraud') = 'BOOLEAN' THEN CAST(json_extract(j, '$.is_synthetic_fraud') AS BOOLEAN) END AS is_synthetic_fraud
  FROM objects),
uparsed AS (
  SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_offset) = 1),
timed AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp",
                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
                 THEN timezone('UTC', try_cast("timestamp" AS TIMESTAMPTZ)) END AS event_ts
  FROM uparsed)
"""
_CENTS_22 = "CAST(coalesce(sum(round(CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(38,10)), 2)), 0) AS DECIMAL(22,2))"

PARSE_PAYMENT_MESSAGES_SQL = f"""WITH {PARSED_CTE}
SELECT msg_partition, msg_offset, transaction_id, sender_id, receiver_id, amount, currency_pair,
       merchant_category, "timestamp", is_synthetic_fraud FROM parsed"""

PARSE_PAYMENT_TIMES_SQL = f"""WITH {PARSED_CTE}
SELECT msg_partition, msg_offset, "timestamp" AS ts_text, event_ts,
       CASE WHEN event_ts IS NOT NULL THEN contains("timestamp", '.') END AS has_fraction FROM timed"""

DEDUP_LANDED_MESSAGES_SQL = """SELECT DISTINCT topic, msg_partition, msg_offset, timezone('UTC', broker_ts) AS broker_ts, msg_key, value
FROM payment_messages"""

QUARANTINE_UNPARSEABLE_MESSAGES_SQL = f"""WITH {PARSED_CTE}
SELECT topic, msg_partition, msg_offset,
       CASE WHEN value IS NULL THEN 'null_value' WHEN t0 IS NULL THEN 'not_utf8'
            WHEN json_valid(t0) THEN 'not_object' ELSE 'not_json' END AS reason,
       CAST(octet_length(value) AS INTEGER) AS value_bytes
FROM checked WHERE NOT payload_ok
QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_offset) = 1"""

SELF_TRANSFERS_SQL = f"""WITH {PARSED_CTE}
SELECT msg_partition, msg_offset, transaction_id, sender_id, amount, currency_pair
FROM uparsed WHERE sender_id IS NOT NULL AND sender_id = receiver_id"""

STANDARDIZE_BY_SENDER_SQL = f"""WITH {PARSED_CTE},
features AS (SELECT msg_partition, msg_offset, sender_id,
                    CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END AS amount_feature
             FROM uparsed WHERE sender_id IS NOT NULL),
senders AS (SELECT sender_id, count(*) AS n, avg(amount_feature) AS mean, stddev_pop(amount_feature) AS sd FROM features GROUP BY 1)
SELECT msg_partition, msg_offset, sender_id, amount_feature, n AS sender_payments,
       CASE WHEN sd > 0 THEN (amount_feature - mean) / sd ELSE 0 END AS z_amount
FROM features JOIN senders USING (sender_id)"""

LATE_ARRIVALS_SQL = f"""WITH {PARSED_CTE}
SELECT msg_partition, msg_offset, transaction_id, event_ts, timezone('UTC', broker_ts) AS broker_ts,
       (epoch_us(timezone('UTC', broker_ts)) - epoch_us(event_ts)) / 1e6 AS lateness_s
FROM timed WHERE event_ts IS NOT NULL
  AND (epoch_us(timezone('UTC', broker_ts)) - epoch_us(event_ts)) / 1e6 > 3600"""

SENDER_VELOCITY_OUTLIERS_SQL = f"""WITH {PARSED_CTE}, once AS (
  SELECT DISTINCT sender_id, date_trunc('hour', event_ts) AS hour_start, value FROM timed
  WHERE sender_id IS NOT NULL AND event_ts IS NOT NULL),
h AS (SELECT sender_id, hour_start, count(*) AS payments FROM once GROUP BY 1, 2),
u AS (SELECT sender_id, count(*) AS active_hours, CAST(sum(payments) AS HUGEINT) AS s,
             CAST(sum(payments * payments) AS HUGEINT) AS q FROM h GROUP BY 1)
SELECT sender_id, hour_start, payments, active_hours, s / active_hours AS mean_payments,
       sqrt(active_hours * q - s * s) / active_hours AS sd_payments,
       (active_hours * payments - s) / sqrt(active_hours * q - s * s) AS z_payments
FROM h JOIN u USING (sender_id)
WHERE active_hours * payments > s AND (active_hours * payments - s) ** 2 > 9 * (active_hours * q - s * s)"""

PARTITION_OFFSET_SUMMARY_SQL = """WITH pos AS (
  SELECT topic, msg_partition, msg_offset, count(*) AS copies, min(timezone('UTC', broker_ts)) AS broker_ts
  FROM payment_messages GROUP BY ALL)
SELECT topic, msg_partition, count(*) AS messages, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts,
       CAST(sum(copies - 1) AS BIGINT) AS landed_repeats
FROM pos GROUP BY ALL"""

DUPLICATE_TRANSACTION_IDS_SQL = f"""WITH {PARSED_CTE}
SELECT transaction_id, count(*) AS messages, count(DISTINCT value) AS distinct_payloads,
       min(timezone('UTC', broker_ts)) AS first_broker_ts, max(timezone('UTC', broker_ts)) AS last_broker_ts
FROM uparsed WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2"""

PRODUCER_RETRY_DEDUP_SQL = f"""WITH {PARSED_CTE}
SELECT first(transaction_id) AS transaction_id,
       first(msg_partition ORDER BY msg_partition, msg_offset) AS first_partition,
       first(msg_offset ORDER BY msg_partition, msg_offset) AS first_offset, count(*) AS copies
FROM uparsed WHERE transaction_id IS NOT NULL GROUP BY value"""

SENDER_ACTIVITY_PROFILE_SQL = f"""WITH {PARSED_CTE}
SELECT sender_id, count(*) AS payments, {_CENTS_22} AS volume,
       count(DISTINCT receiver_id) AS receivers, count(DISTINCT currency_pair) AS routes,
       min(event_ts) AS first_event, max(event_ts) AS last_event,
       count(*) FILTER (WHERE is_synthetic_fraud) AS labelled
FROM timed WHERE sender_id IS NOT NULL GROUP BY sender_id"""

TOP_SENDERS_BY_VOLUME_SQL = f"""WITH {PARSED_CTE}, s AS (
  SELECT sender_id, count(*) AS payments, {_CENTS_22} AS volume FROM uparsed
  WHERE sender_id IS NOT NULL GROUP BY sender_id)
SELECT CAST(row_number() OVER (ORDER BY volume DESC, sender_id) AS INTEGER) AS rank_no, sender_id, payments, volume
FROM s ORDER BY volume DESC, sender_id LIMIT 20"""

RECEIVER_FAN_IN_SQL = f"""WITH {PARSED_CTE}, r AS (
  SELECT receiver_id, count(DISTINCT sender_id) AS senders, count(*) AS payments FROM uparsed
  WHERE receiver_id IS NOT NULL AND sender_id IS NOT NULL GROUP BY receiver_id)
SELECT CAST(row_number() OVER (ORDER BY senders DESC, payments DESC, receiver_id) AS INTEGER) AS rank_no,
       receiver_id, senders, payments
FROM r ORDER BY senders DESC, payments DESC, receiver_id LIMIT 50"""

TOP_CORRIDORS_SQL = f"""WITH {PARSED_CTE}, c AS (
  SELECT sender_id, receiver_id, count(*) AS payments, {_CENTS_22} AS volume FROM uparsed
  WHERE receiver_id IS NOT NULL AND sender_id IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY payments DESC, sender_id, receiver_id) AS INTEGER) AS rank_no,
       sender_id, receiver_id, payments, volume
FROM c ORDER BY payments DESC, sender_id, receiver_id LIMIT 50"""

DAILY_VOLUME_BY_PAIR_SQL = f"""WITH {PARSED_CTE}
SELECT CAST(timezone('UTC', broker_ts) AS DATE) AS broker_day, currency_pair, count(*) AS payments,
       {_CENTS_22} AS volume,
       count(*) FILTER (WHERE transaction_id IS NULL AND sender_id IS NULL AND receiver_id IS NULL
                        AND amount IS NULL AND currency_pair IS NULL AND merchant_category IS NULL
                        AND "timestamp" IS NULL AND is_synthetic_fraud IS NULL) AS unreadable
FROM uparsed GROUP BY ALL"""

AMOUNT_HISTOGRAM_BY_PAIR_SQL = f"""WITH {PARSED_CTE}
SELECT currency_pair, CASE WHEN amount > 0 THEN CAST(floor(log10(amount)) AS INTEGER) END AS bucket,
       count(*) AS payments
FROM uparsed WHERE amount IS NOT NULL AND NOT isnan(amount) GROUP BY ALL"""

MERCHANT_CATEGORY_MIX_SQL = f"""WITH {PARSED_CTE}, m AS (
  SELECT currency_pair, merchant_category, count(*) AS payments FROM uparsed GROUP BY ALL)
SELECT currency_pair, merchant_category, payments,
       payments / sum(payments) OVER (PARTITION BY currency_pair) AS share FROM m"""

INJECT_LABELLED_ANOMALIES_SQL = f"""WITH {PARSED_CTE}, k AS (
  SELECT *, msg_partition || '/' || msg_offset AS kk FROM uparsed),
h AS (
  SELECT *,
    CAST('0x' || substr(md5('fraud:' || kk), 1, 12) AS BIGINT) % 100 < 5 AS inj,
    CAST('0x' || substr(md5('kind:' || kk), 1, 12) AS BIGINT) % 2 = 0 AS huge,
    CAST('0x' || substr(md5('inj:' || kk), 1, 12) AS BIGINT) AS draw,
    CAST('0x' || substr(md5('pair:' || kk), 1, 12) AS BIGINT) AS pair_draw,
    CAST('0x' || substr(md5('risk:' || kk), 1, 12) AS BIGINT) AS risk_draw
  FROM k),
n AS (SELECT count(*) FILTER (WHERE risk_tier = 'standard') AS n_std,
             count(*) FILTER (WHERE risk_tier = 'high') AS n_high FROM fx_routes)
SELECT msg_partition, msg_offset, transaction_id,
       CASE WHEN NOT inj THEN amount
            WHEN huge THEN CAST(50000000 + draw % 450000001 AS DOUBLE) / 100
            ELSE CAST(500000 + draw % 4500001 AS DOUBLE) / 100 END AS amount,
       CASE WHEN NOT inj THEN currency_pair
            WHEN huge THEN (SELECT route FROM fx_routes WHERE risk_tier = 'standard' AND list_pos = pair_draw % n.n_std)
            ELSE (SELECT route FROM fx_routes WHERE risk_tier = 'high' AND list_pos = risk_draw % n.n_high) END
         AS currency_pair,
       inj AS is_synthetic_fraud
FROM h, n"""
