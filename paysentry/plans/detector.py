"""Detector jobs: sliding contexts, features, and the isolation forest on them.

The scoring stream keeps a context of the latest arrivals (1,000 by default),
appends each micro-batch to it, and fits a fresh isolation forest on the
context, batch included, to flag the batch's most isolated payments. These
jobs rebuild that work on the landed topic and the offset log in one Spark job
each: every committed batch gets its context as rows of a membership table, and
features, forests, scores and thresholds are computed per context in parallel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.functions.payload import PAYMENT_FIELDS
from paysentry.operators import audit as A
from paysentry.operators import batches as B
from paysentry.operators import features as FE
from paysentry.operators import forest as FO
from paysentry.operators import messages as M
from paysentry.operators.quantiles import exact_percentiles
from paysentry.plans.stream_log import require_clean_log
from paysentry.plans.topic_reports import PARSED_CTE, inject_anomalies
from paysentry.session import materialize
from paysentry.sources import tables as T

CTX = "context_batch_id"
DETECTOR_FEATURES = ["z_amount", "z_pair"]
IDS = ["msg_partition", "msg_offset"]


def committed_messages(spark: SparkSession, base_dir: str, fields: list[str] | None = None,
                       validate: bool = True) -> DataFrame:
    """Messages of committed batches, once each, parsed, with batch_id and arrival_rank.

    The rank counts committed messages only, in arrival order. An offset log
    whose ranges are inconsistent is refused, unless `validate` is False.
    """
    commits = T.stream_commits(spark, base_dir)
    if validate:
        require_clean_log(commits)
    parsed = M.parsed_messages(T.payment_messages(spark, base_dir), fields or PAYMENT_FIELDS)
    assigned = B.assign_batches(parsed, commits).where(F.col("committed"))
    return B.with_arrival_rank(assigned)


def _newest_first() -> list[F.Column]:
    return [F.col("batch_id").desc(), F.col("msg_partition").desc(), F.col("msg_offset").desc()]


def _tail_ranges(commits: DataFrame, offsets: int) -> tuple[int, list, bool]:
    """The newest committed batches that planned at least `offsets` offsets: first batch, a range per partition, whether that is all."""
    planned = B.planned_ranges(commits).where("committed")
    sizes = planned.groupBy("batch_id").agg(F.sum(F.col("end_offset") - F.col("start_offset")).alias("planned"))
    # One row per micro-batch.
    back = sizes.withColumn("_sum", F.sum("planned").over(Window.orderBy(F.col("batch_id").desc())))
    reach = back.agg(F.max(F.when(F.col("_sum") >= offsets, F.col("batch_id"))).alias("enough"), F.min("batch_id").alias("least")).first()
    first = reach["least"] if reach["enough"] is None else reach["enough"]
    ranges = planned.where(F.col("batch_id") >= F.lit(first)).groupBy("topic", "msg_partition").agg(
        F.min("start_offset").alias("start"), F.max("end_offset").alias("end")).collect()
    return first, ranges, first == reach["least"]


def recent_messages(spark: SparkSession, base_dir: str, fields: list[str], n: int, validate: bool = True) -> DataFrame:
    """The newest committed batches that hold at least n messages (or all): each message once, parsed, with its batch_id.

    The offset log is read backwards. Its ranges, one for each topic partition,
    are pushed into the scan of the topic, so older messages are neither read nor
    parsed. Offsets may be missing from the topic; then more batches are taken.
    """
    commits = T.stream_commits(spark, base_dir)
    if validate:
        require_clean_log(commits)
    messages, offsets = T.payment_messages(spark, base_dir), n
    while True:
        first, ranges, everything = _tail_ranges(commits, offsets)
        in_range = F.lit(False)
        for r in ranges:
            in_range = in_range | ((F.col("topic") == r["topic"]) & (F.col("msg_partition") == r["msg_partition"])
                                   & (F.col("msg_offset") >= r["start"]) & (F.col("msg_offset") < r["end"]))
        tail, log = messages.where(in_range), commits.where(F.col("batch_id") >= F.lit(first))
        found = B.assign_batches(M.unique_positions(tail.select(*M.POSITION)), log).where("committed")
        if everything or found.count() >= n:
            return B.assign_batches(M.parsed_messages(tail, fields), log).where("committed")
        offsets *= 4


def _latest(recent: DataFrame, n: int) -> DataFrame:
    """The last n arrivals, with rank_from_newest (1 for the newest): a distributed top n, then a window over n rows."""
    last = recent.orderBy(*_newest_first()).limit(n)
    return last.withColumn("rank_from_newest", F.row_number().over(Window.orderBy(*_newest_first())).cast("int"))


def latest_context(spark: SparkSession, base_dir: str, n: int = B.DEFAULT_CONTEXT_ROWS) -> DataFrame:
    """The detector's current context: the n latest arrivals among committed messages."""
    recent = recent_messages(spark, base_dir, ["transaction_id", "amount", "currency_pair"], n, validate=False)
    return _latest(recent, n).select("batch_id", "msg_partition", "msg_offset", "rank_from_newest",
                                     "transaction_id", "amount", "currency_pair")


def _membership(spark: SparkSession, base_dir: str, n: int, fields: list[str]) -> DataFrame:
    ranked = committed_messages(spark, base_dir, fields)
    return B.sliding_membership(ranked, n)


def sliding_context_membership(spark: SparkSession, base_dir: str,
                               n: int = B.DEFAULT_CONTEXT_ROWS) -> DataFrame:
    """For every non-empty committed batch, the messages of its sliding context."""
    return _membership(spark, base_dir, n, ["currency_pair"]).select(CTX, "msg_partition", "msg_offset",
                                                                    "in_batch")


def currency_codes_per_context(spark: SparkSession, base_dir: str,
                               n: int = B.DEFAULT_CONTEXT_ROWS) -> DataFrame:
    """Each context's code table: zero-based code-point rank of every distinct pair text."""
    members = _membership(spark, base_dir, n, ["currency_pair"])
    return FE.category_codes(members, "currency_pair", [CTX], "code").select(
        CTX, "currency_pair", "code", "row_count")


def _context_features(spark: SparkSession, base_dir: str, n: int, fields: list[str]) -> DataFrame:
    members = _membership(spark, base_dir, n, list(dict.fromkeys(["amount", "currency_pair"] + fields)))
    return FE.detector_features(members, [CTX])


def context_features(spark: SparkSession, base_dir: str, n: int = B.DEFAULT_CONTEXT_ROWS) -> DataFrame:
    """Raw model features of each committed message, computed in its own batch's context."""
    df = _context_features(spark, base_dir, n, [])
    return df.where(F.col("in_batch")).select("batch_id", "msg_partition", "msg_offset", "amount",
                                              "amount_feature", "pair_code")


def standardized_context_features(spark: SparkSession, base_dir: str,
                                  n: int = B.DEFAULT_CONTEXT_ROWS) -> DataFrame:
    """Both features standardized over each sliding context, for every member."""
    df = _context_features(spark, base_dir, n, [])
    return df.select(CTX, "msg_partition", "msg_offset", "z_amount", "z_pair")


def context_moments_per_batch(spark: SparkSession, base_dir: str,
                              n: int = B.DEFAULT_CONTEXT_ROWS) -> DataFrame:
    """Per context: feature means and population deviations, pair counts and filled amounts."""
    df = _context_features(spark, base_dir, n, [])
    return df.groupBy(CTX).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("amount_feature").alias("mean_amount"), F.stddev_pop("amount_feature").alias("sd_amount"),
        F.avg("pair_code").alias("mean_code"), F.stddev_pop("pair_code").alias("sd_code"),
        F.count_distinct("currency_pair").alias("distinct_pairs"),
        F.count_if(F.col("currency_pair").isNull()).alias("null_pairs"),
        F.count_if(F.col("amount").isNull() | F.isnan("amount")).alias("zero_filled"))


def context_drift_alerts(spark: SparkSession, base_dir: str, n: int = B.DEFAULT_CONTEXT_ROWS,
                         limit: float = 3.0) -> DataFrame:
    """Contexts whose mean amount moved more than `limit` deviations from the previous context.

    The detector refits on every context, so a shift in the context's amount
    distribution silently moves what counts as anomalous. drift is
    |mean - previous mean| / previous deviation (null when that deviation is 0
    or there is no previous context); alert is drift > limit. The window runs
    over the per-context summary (one row per micro-batch).
    """
    moments = context_moments_per_batch(spark, base_dir, n)
    prev = Window.orderBy(CTX)
    df = (moments.withColumn("prev_context_batch_id", F.lag(CTX).over(prev))
                 .withColumn("prev_mean_amount", F.lag("mean_amount").over(prev))
                 .withColumn("_prev_sd", F.lag("sd_amount").over(prev)))
    drift = F.try_divide(F.abs(F.col("mean_amount") - F.col("prev_mean_amount")),
                         F.when(F.col("_prev_sd") > 0, F.col("_prev_sd")))
    return df.select(CTX, "prev_context_batch_id", "row_count", "mean_amount", "prev_mean_amount",
                     drift.alias("drift"), F.coalesce(drift > F.lit(float(limit)), F.lit(False)).alias("alert"))


# ---------------------------------------------------------------- forest on the latest context

def _latest_detection(spark: SparkSession, base_dir: str, n: int) -> dict[str, DataFrame]:
    recent = recent_messages(spark, base_dir, ["amount", "currency_pair"], n)
    ctx = FE.detector_features(_latest(recent, n), [])
    return FO.detect(ctx, [], IDS, DETECTOR_FEATURES, keep=IDS)


def fit_isolation_forest(spark: SparkSession, base_dir: str, n: int = B.DEFAULT_CONTEXT_ROWS) -> DataFrame:
    """The forest grown on the current context's standardized features, as node rows."""
    nodes = _latest_detection(spark, base_dir, n)["nodes"]
    return nodes.select("tree", "node", "depth", "feature", "cut", "size")


def anomaly_scores(spark: SparkSession, base_dir: str, n: int = B.DEFAULT_CONTEXT_ROWS) -> DataFrame:
    """Anomaly score of every message of the current context (higher is more isolated)."""
    return _latest_detection(spark, base_dir, n)["scored"].select("msg_partition", "msg_offset", "score")


def context_score_threshold(spark: SparkSession, base_dir: str, n: int = B.DEFAULT_CONTEXT_ROWS) -> DataFrame:
    """The current context's score cut: its interpolated 95th percentile, with row and flag counts."""
    predicted = _latest_detection(spark, base_dir, n)["predicted"]
    return predicted.agg(F.count(F.lit(1)).alias("context_rows"), F.first("threshold").alias("threshold"),
                         F.count_if(F.col("prediction_ml") == F.lit(-1)).alias("flagged_rows"))


def predict_context_anomalies(spark: SparkSession, base_dir: str, n: int = B.DEFAULT_CONTEXT_ROWS) -> DataFrame:
    """Verdict of every message of the current context: -1 above the 95th percentile score, else 1."""
    predicted = _latest_detection(spark, base_dir, n)["predicted"]
    return predicted.select("msg_partition", "msg_offset", "score", "prediction_ml")


# ---------------------------------------------------------------- scoring batches in their contexts

def score_contexts(members: DataFrame, keep: list[str]) -> DataFrame:
    """Fit one forest per context and return every member row with its context's verdict."""
    feats = FE.detector_features(members, [CTX])
    result = FO.detect(feats, [CTX], IDS, DETECTOR_FEATURES, keep=list(dict.fromkeys(keep + ["in_batch"])))
    return result["predicted"]


def score_context(members: DataFrame, keep: list[str]) -> DataFrame:
    """Fit one forest on all rows and return them with its verdicts.

    The forest and the rows' moments are sent to all tasks, so that a context of any size is spread over them.
    """
    return FO.detect(FE.detector_features(members, []), [], IDS, DETECTOR_FEATURES, keep=keep)["predicted"]


# The settings that are tried on the topic's history.
CONTEXT_SIZES = (500, 1000, 2000)
FLAG_PERCENTS = (1, 5, 10)


def backtest_detector_settings(spark: SparkSession, base_dir: str, context_sizes: tuple[int, ...] = CONTEXT_SIZES,
                               flag_pcts: tuple[int, ...] = FLAG_PERCENTS) -> DataFrame:
    """How many labelled anomalies the detector would have caught with other context sizes and flag shares.

    Every committed message is scored in its batch's context, once for each
    context size. The flag shares are cuts of the same scores, found in one pass.
    """
    ranked = committed_messages(spark, base_dir, ["amount", "currency_pair", "is_synthetic_fraud"])
    members = reduce(DataFrame.unionByName, (B.sliding_membership(ranked, n).withColumn("context_size", F.lit(n)) for n in context_sizes))
    by = ["context_size", CTX]
    _, scored = FO.fit_and_score(FE.detector_features(members, by), by, IDS, DETECTOR_FEATURES, ["in_batch", "is_synthetic_fraud"])
    cuts = exact_percentiles(scored, by, "score", [(100 - p) / 100 for p in flag_pcts], [f"cut_{p}" for p in flag_pcts])
    verdicts = F.array(*(F.struct(F.lit(p).alias("flag_pct"), F.when(F.col("score") > F.col(f"cut_{p}"), -1).otherwise(1).alias("prediction_ml"))
                         for p in flag_pcts))
    judged = scored.where("in_batch").join(cuts, by).select("context_size", "is_synthetic_fraud", F.inline(verdicts))
    cells = judged.groupBy("context_size", "flag_pct").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("is_synthetic_fraud")).alias("labelled"), *A.confusion_aggregates())
    return A.precision_recall(cells).select("context_size", "flag_pct", "messages", "labelled", "tp", "fp", "tn", "fn",
                                            "precision_rate", "recall_rate")


MODEL_INPUTS = ["batch_id", "msg_partition", "msg_offset", "arrival_rank", "amount", "currency_pair"]


def context_verdicts(ranked: DataFrame, members: DataFrame) -> DataFrame:
    """Verdicts of each context's own batch rows, joined back to the messages' payload.

    Only identities and the two model inputs flow through the forest; the
    payload columns are joined on the message position afterwards.
    """
    predicted = score_contexts(members, ["batch_id"])
    verdicts = predicted.where(F.col("in_batch")).select(*IDS, "prediction_ml")
    return ranked.join(verdicts, on=IDS)


def score_history_by_batch(spark: SparkSession, base_dir: str, n: int = B.DEFAULT_CONTEXT_ROWS,
                           validate_log: bool = True) -> DataFrame:
    """Every committed message scored against its own batch's sliding context, as the stream would.

    Refuses to run (OffsetLogError) when the offset log has reversed ranges,
    gaps, overlaps or missing batches, unless `validate_log` is False.
    """
    ranked = committed_messages(spark, base_dir, PAYMENT_FIELDS, validate=validate_log)
    members = B.sliding_membership(ranked.select(*MODEL_INPUTS), n)
    return context_verdicts(ranked, members).select("batch_id", "msg_partition", "msg_offset",
                                                    *PAYMENT_FIELDS, "prediction_ml")


def score_batch_in_context(spark: SparkSession, base_dir: str, n: int = B.DEFAULT_CONTEXT_ROWS,
                           validate_log: bool = True) -> DataFrame:
    """Verdicts for the newest non-empty committed batch, fitted on its context, batch included.

    Refuses to run when the offset log's ranges are inconsistent, unless `validate_log` is False.
    """
    recent = materialize(recent_messages(spark, base_dir, PAYMENT_FIELDS, n, validate_log))
    newest = recent.agg(F.max("batch_id")).first()[0]
    inputs = recent.select("batch_id", *IDS, "amount", "currency_pair").withColumn("in_batch", F.col("batch_id") == F.lit(newest))
    own = inputs.where("in_batch")
    older = inputs.where(~F.col("in_batch")).orderBy(*_newest_first()).limit(max(0, n - own.count()))
    members = own.unionByName(older).withColumn(CTX, F.lit(newest).cast("bigint"))
    return context_verdicts(recent, members).select(
        "msg_partition", "msg_offset", "transaction_id", "sender_id", "amount", "currency_pair",
        "is_synthetic_fraud", "prediction_ml")


def _whole_history(df: DataFrame, keep: list[str]) -> DataFrame:
    return score_context(df, keep)


def score_whole_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One detector over all committed messages at once (no sliding window)."""
    ranked = committed_messages(spark, base_dir, ["amount", "currency_pair"])
    return _whole_history(ranked, ["amount", "currency_pair"]).select(
        "msg_partition", "msg_offset", "amount", "currency_pair", "prediction_ml")


def evaluate_detector_on_injected(spark: SparkSession, base_dir: str, salt: str = "") -> DataFrame:
    """Inject labelled anomalies into committed payments, score them, and report the confusion matrix."""
    ranked = committed_messages(spark, base_dir, ["transaction_id", "amount", "currency_pair"])
    injected = inject_anomalies(ranked, T.fx_routes(spark, base_dir), salt)
    predicted = _whole_history(injected, ["is_synthetic_fraud"])
    conf = predicted.agg(F.count(F.lit(1)).alias("row_count"),
                         F.count_if(F.col("is_synthetic_fraud")).alias("injected"),
                         *A.confusion_aggregates())
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    return conf.select("row_count", "injected", "tp", "fp", "tn", "fn",
                       F.try_divide(tp, tp + fp).alias("precision_rate"),
                       F.try_divide(tp, tp + fn).alias("recall_rate"))


def isolation_forest_by_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """One forest per exact currency pair over all payments, on the standardized amount."""
    df = M.parsed_messages(T.payment_messages(spark, base_dir), ["amount", "currency_pair"])
    df = df.where(F.col("currency_pair").isNotNull())
    df = df.withColumn("amount_feature", FE.amount_feature(F.col("amount")))
    df = FE.standardize(df, ["amount_feature"], ["currency_pair"], ["z_amount"])
    result = FO.detect(df, ["currency_pair"], IDS, ["z_amount"], keep=["amount"])
    return result["predicted"].select("msg_partition", "msg_offset", "currency_pair", "amount", "prediction_ml")


# ---------------------------------------------------------------- DuckDB statements of the deterministic jobs
# Committed messages once each, ranked in arrival order, and every batch's
# sliding context of the last max(1000, batch size) arrivals.
CONTEXTS_CTE = """
committed AS (
  SELECT c.batch_id, u.msg_partition, u.msg_offset, u.transaction_id, u.amount, u.currency_pair
  FROM uparsed u JOIN stream_commits c ON u.topic = c.topic AND u.msg_partition = c.msg_partition
   AND u.msg_offset >= c.start_offset AND u.msg_offset < c.end_offset AND c.commit_ts IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (ORDER BY batch_id, msg_partition, msg_offset) AS rk FROM committed),
batches AS (SELECT batch_id, count(*) AS size, max(rk) AS end_rk FROM ranked GROUP BY 1),
members AS (
  SELECT b.batch_id AS context_batch_id, r.msg_partition, r.msg_offset, r.batch_id = b.batch_id AS in_batch,
         r.batch_id, r.amount, r.currency_pair,
         CASE WHEN r.amount IS NULL OR isnan(r.amount) THEN 0.0 ELSE r.amount END AS amount_feature
  FROM batches b JOIN ranked r ON r.rk <= b.end_rk AND r.rk > b.end_rk - greatest(1000, b.size)),
codes AS (
  SELECT context_batch_id, currency_pair, count(*) AS row_count,
         CAST(dense_rank() OVER (PARTITION BY context_batch_id ORDER BY currency_pair) - 1 AS INTEGER) AS code
  FROM members WHERE currency_pair IS NOT NULL GROUP BY 1, 2),
features AS (
  SELECT m.*, coalesce(c.code, -1) AS pair_code
  FROM members m LEFT JOIN codes c ON m.context_batch_id = c.context_batch_id AND m.currency_pair = c.currency_pair),
moments AS (
  SELECT context_batch_id, avg(amount_feature) AS ma, stddev_pop(amount_feature) AS sa,
         avg(pair_code) AS mc, stddev_pop(pair_code) AS sc FROM features GROUP BY 1)
"""

LATEST_CONTEXT_SQL = f"""WITH {PARSED_CTE}, {CONTEXTS_CTE}
SELECT batch_id, msg_partition, msg_offset, CAST(t.top - rk + 1 AS INTEGER) AS rank_from_newest,
       transaction_id, amount, currency_pair
FROM ranked, (SELECT max(rk) AS top FROM ranked) t WHERE t.top - rk + 1 <= 1000"""

SLIDING_CONTEXT_MEMBERSHIP_SQL = f"""WITH {PARSED_CTE}, {CONTEXTS_CTE}
SELECT context_batch_id, msg_partition, msg_offset, in_batch FROM members"""

CURRENCY_CODES_PER_CONTEXT_SQL = f"""WITH {PARSED_CTE}, {CONTEXTS_CTE}
SELECT context_batch_id, currency_pair, code, row_count FROM codes"""

CONTEXT_FEATURES_SQL = f"""WITH {PARSED_CTE}, {CONTEXTS_CTE}
SELECT batch_id, msg_partition, msg_offset, amount, amount_feature, pair_code FROM features WHERE in_batch"""

STANDARDIZED_CONTEXT_FEATURES_SQL = f"""WITH {PARSED_CTE}, {CONTEXTS_CTE}
SELECT f.context_batch_id, f.msg_partition, f.msg_offset,
       CASE WHEN sa > 0 THEN (amount_feature - ma) / sa ELSE 0.0 END AS z_amount,
       CASE WHEN sc > 0 THEN (pair_code - mc) / sc ELSE 0.0 END AS z_pair
FROM features f JOIN moments USING (context_batch_id)"""

CONTEXT_MOMENTS_PER_BATCH_SQL = f"""WITH {PARSED_CTE}, {CONTEXTS_CTE}
SELECT context_batch_id, count(*) AS row_count, avg(amount_feature) AS mean_amount,
       stddev_pop(amount_feature) AS sd_amount, avg(pair_code) AS mean_code, stddev_pop(pair_code) AS sd_code,
       count(DISTINCT currency_pair) AS distinct_pairs, count(*) FILTER (WHERE currency_pair IS NULL) AS null_pairs,
       count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS zero_filled
FROM features GROUP BY 1"""

CONTEXT_DRIFT_ALERTS_SQL = f"""WITH {PARSED_CTE}, {CONTEXTS_CTE}, mo AS (
  SELECT context_batch_id, count(*) AS row_count, avg(amount_feature) AS mean_amount,
         stddev_pop(amount_feature) AS sd FROM features GROUP BY 1),
l AS (SELECT *, lag(context_batch_id) OVER (ORDER BY context_batch_id) AS prev_context_batch_id,
             lag(mean_amount) OVER (ORDER BY context_batch_id) AS prev_mean_amount,
             lag(sd) OVER (ORDER BY context_batch_id) AS prev_sd FROM mo)
SELECT context_batch_id, prev_context_batch_id, row_count, mean_amount, prev_mean_amount,
       abs(mean_amount - prev_mean_amount) / CASE WHEN prev_sd > 0 THEN prev_sd END AS drift,
       coalesce(abs(mean_amount - prev_mean_amount) / CASE WHEN prev_sd > 0 THEN prev_sd END > 3, false) AS alert
FROM l"""
