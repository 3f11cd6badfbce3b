"""A detector that learns from labelled past payments, beside the one that learns without labels.

A decision tree judges a payment by its amount and by the share of labelled
frauds on its currency route. The model, a folder with the routes' shares and
the tree, is saved, and later payments are judged with the saved one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.formats import clean_amount, normalize_route
from paysentry.operators import messages as M
from paysentry.session import materialize, scratch_path
from paysentry.sources import tables as T

SPLIT_TS = "2026-03-23 00:00:00"
# A route's share counts as many payments of the average share on top of its own.
PRIOR_PAYMENTS = 5
LARGEST_AMOUNT = 1e15
FEATURES = ["amount_known", "amount_size", "route_share"]


def _with_features(payments: DataFrame, shares: DataFrame) -> DataFrame:
    """Add the vector `features`; a route that wasn't seen in learning has the average share, under the null route."""
    average = shares.where("route IS NULL").first()["share"]
    amount = clean_amount(F.col("amount"))
    featured = payments.withColumn("route", F.coalesce(normalize_route(F.col("currency_pair")), F.lit(""))).join(
        shares.where("route IS NOT NULL"), "route", "left").select(
        *payments.columns, amount.isNotNull().cast("double").alias(FEATURES[0]),
        F.greatest(F.least(F.coalesce(amount, F.lit(0.0)), F.lit(LARGEST_AMOUNT)), F.lit(-LARGEST_AMOUNT)).alias(FEATURES[1]),
        F.coalesce("share", F.lit(average)).alias(FEATURES[2]))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(featured).drop(*FEATURES)


def learn(labelled: DataFrame, folder: str) -> bool:
    """Learn from payments (amount, currency_pair, is_synthetic_fraud) and save the model to a new folder.

    Returns False, and saves nothing, unless labels of both kinds exist.
    """
    spark = labelled.sparkSession
    known = labelled.where("is_synthetic_fraud IS NOT NULL").withColumn("label", F.col("is_synthetic_fraud").cast("double"))
    by_route = materialize(known.groupBy(F.coalesce(normalize_route(F.col("currency_pair")), F.lit("")).alias("route")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("frauds")))
    n, frauds = by_route.agg(F.sum("n"), F.sum("frauds")).first()
    if not frauds or frauds == n:
        return False
    average = frauds / n
    shares = by_route.select("route", ((F.col("frauds") + average * PRIOR_PAYMENTS) / (F.col("n") + PRIOR_PAYMENTS)).alias("share"))
    shares.union(spark.createDataFrame([(None, average)], "route string, share double")).write.parquet(os.path.join(folder, "routes"))
    rows = _with_features(known.select("amount", "currency_pair", "label"), spark.read.parquet(os.path.join(folder, "routes")))
    tree = DecisionTreeClassifier(maxDepth=6, maxBins=256, seed=42).fit(rows.select("features", "label"))
    tree.write().save(os.path.join(folder, "tree"))
    return True


def judge(payments: DataFrame, folder: str) -> DataFrame:
    """Add fraud_score (0 to 1) and prediction_ml (-1 above one half, else 1) by the model saved in `folder`."""
    tree = DecisionTreeClassificationModel.load(os.path.join(folder, "tree"))
    rows = _with_features(payments, payments.sparkSession.read.parquet(os.path.join(folder, "routes")))
    scored = tree.transform(rows).withColumn("fraud_score", vector_to_array("probability")[1])
    return scored.select(*payments.columns, "fraud_score", F.when(F.col("fraud_score") > 0.5, -1).otherwise(1).cast("bigint").alias("prediction_ml"))


def both_confusions(judged: DataFrame) -> DataFrame:
    """Messages for each detector ('labels' or 'stream'), label and verdict; a null verdict was never given."""
    verdicts = F.array(F.struct(F.lit("labels").alias("detector"), F.col("prediction_ml").alias("verdict")),
                       F.struct(F.lit("stream").alias("detector"), F.col("stored_ml").alias("verdict")))
    return judged.select("is_synthetic_fraud", F.explode(verdicts).alias("_v")).groupBy("_v.detector", "is_synthetic_fraud", "_v.verdict").agg(
        F.count(F.lit(1)).alias("messages"))


def train_on_labels(spark: SparkSession, base_dir: str, split_ts: str = SPLIT_TS, folder: str | None = None) -> DataFrame:
    """Learn from the messages before `split_ts` (UTC), judge all others, and set the stream's verdicts beside that.

    `folder`, a new one, receives the model, the judged messages and the
    confusion matrix of both detectors (`confusion`). Unreadable messages are
    judged too. Without earlier labels of both kinds every message is normal.
    """
    folder = folder or scratch_path(spark, os.path.join("label-model", uuid.uuid4().hex))
    inputs = ["broker_ts", "amount", "currency_pair", "is_synthetic_fraud"]
    messages = materialize(M.parsed_messages(T.payment_messages(spark, base_dir), inputs))
    earlier = F.col("broker_ts") < F.lit(split_ts).cast("timestamp")
    later = messages.where(~earlier)
    if learn(messages.where(earlier), os.path.join(folder, "model")):
        judged = judge(later, os.path.join(folder, "model"))
    else:
        judged = later.withColumns({"fraud_score": F.lit(0.0), "prediction_ml": F.lit(1).cast("bigint")})
    stored = T.stream_verdicts(spark, base_dir).groupBy(*M.POSITION).agg(F.max(F.struct("run_id", "prediction_ml"))["prediction_ml"].alias("stored_ml"))
    judged.join(stored, M.POSITION, "left").select("msg_partition", "msg_offset", "is_synthetic_fraud", "fraud_score", "prediction_ml", "stored_ml").write.parquet(
        os.path.join(folder, "judged"))
    result = spark.read.parquet(os.path.join(folder, "judged"))
    both_confusions(result).write.parquet(os.path.join(folder, "confusion"))
    return result
