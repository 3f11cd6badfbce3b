"""Building blocks for reports over the audit table of scored payments.

The audit table holds one row per scored payment as the scoring stream
appended it: the eight payload fields, the verdict `prediction_ml` (-1 anomaly,
1 normal), the `batch_id` that wrote it and the `written_at` time of the write.
Every report reads it through `load_audit`, which fixes what "event time" and
"amount" mean: the ISO-8601 text parsed to a UTC instant (null when it does not
parse) and the amount with NaN treated as missing.

The headline figures (count, exact volume at cents, flagged count, flag rate,
alarm, confusion cells) are plain aggregate expressions so that any grouping
computes them in a single partial + final aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.functions.formats import ANOMALY, NORMAL, clean_amount, exact_sum_cents
from paysentry.functions.times import parse_event_time

# Column order of the loaded audit table.
AUDIT_COLUMNS = [
    "transaction_id", "sender_id", "receiver_id", "amount", "currency_pair",
    "merchant_category", "timestamp", "event_ts", "is_synthetic_fraud",
    "prediction_ml", "batch_id", "written_at",
]

# Flag rate (percent) above which the dashboard raises its alarm.
DEFAULT_ALARM_LIMIT = 10.0


def load_audit(scored: DataFrame) -> DataFrame:
    """Every audit row, with `event_ts` parsed and NaN amounts as null."""
    return scored.select(
        "transaction_id", "sender_id", "receiver_id",
        clean_amount(F.col("amount")).alias("amount"),
        "currency_pair", "merchant_category", "timestamp",
        parse_event_time(F.col("timestamp")).alias("event_ts"),
        "is_synthetic_fraud", "prediction_ml", "batch_id", "written_at",
    )


def filter_pair(df: DataFrame, pair: str | None) -> DataFrame:
    """Rows whose currency pair equals `pair` exactly; all rows when `pair` is None."""
    if pair is None:
        return df
    return df.where(F.col("currency_pair") == F.lit(pair))


def flagged(df: DataFrame) -> DataFrame:
    """Rows the detector marked anomalous."""
    return df.where(F.col("prediction_ml") == F.lit(ANOMALY))


def is_flagged() -> Column:
    return F.col("prediction_ml") == F.lit(ANOMALY)


def kpi_aggregates(volume_precision: int = 20) -> list[Column]:
    """total_tx, total_volume and flagged_tx as aggregate expressions."""
    return [
        F.count(F.lit(1)).alias("total_tx"),
        exact_sum_cents(F.col("amount"), volume_precision).alias("total_volume"),
        F.count_if(is_flagged()).alias("flagged_tx"),
    ]


def confusion_aggregates() -> list[Column]:
    """tp, fp, tn, fn; a null verdict or label counts in no cell."""
    pred, label = F.col("prediction_ml"), F.col("is_synthetic_fraud")
    return [
        F.count_if((pred == F.lit(ANOMALY)) & (label == F.lit(True))).alias("tp"),
        F.count_if((pred == F.lit(ANOMALY)) & (label == F.lit(False))).alias("fp"),
        F.count_if((pred == F.lit(NORMAL)) & (label == F.lit(False))).alias("tn"),
        F.count_if((pred == F.lit(NORMAL)) & (label == F.lit(True))).alias("fn"),
    ]


def fraud_rate(flagged_col: str = "flagged_tx", total_col: str = "total_tx") -> Column:
    """flagged / total * 100; null when total is 0."""
    return (F.try_divide(F.col(flagged_col).cast("double"), F.col(total_col).cast("double"))
            * F.lit(100.0))


def alarm(rate_col: str = "fraud_rate_pct", limit: float = DEFAULT_ALARM_LIMIT) -> Column:
    """True when the rate is strictly above `limit`; false when the rate is null."""
    return F.coalesce(F.col(rate_col) > F.lit(float(limit)), F.lit(False))


def with_rate_and_alarm(df: DataFrame, limit: float = DEFAULT_ALARM_LIMIT) -> DataFrame:
    return (df.withColumn("fraud_rate_pct", fraud_rate())
              .withColumn("alarm", alarm(limit=limit)))


def kpis(df: DataFrame, by: list[str] | None = None, limit: float = DEFAULT_ALARM_LIMIT,
         volume_precision: int = 20) -> DataFrame:
    """Headline figures per group (one row overall when `by` is empty)."""
    by = by or []
    grouped = df.groupBy(*by) if by else df.groupBy()
    out = grouped.agg(*kpi_aggregates(volume_precision))
    out = with_rate_and_alarm(out, limit)
    return out.select(*by, "total_tx", "total_volume", "flagged_tx", "fraud_rate_pct", "alarm")


def confusion(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Confusion matrix of verdicts against labels, per group."""
    by = by or []
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(*confusion_aggregates())


def precision_recall(df: DataFrame) -> DataFrame:
    """Add precision, recall and F1 from tp/fp/fn; each null when its denominator is 0."""
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    return (df.withColumn("precision_rate", F.try_divide(tp, tp + fp))
              .withColumn("recall_rate", F.try_divide(tp, tp + fn))
              .withColumn("f1_score", F.try_divide(F.lit(2.0) * tp, F.lit(2.0) * tp + fp + fn)))


def newest_first_order() -> list[Column]:
    """The dashboard's order: event time descending (nulls first), then id ascending (nulls first)."""
    return [F.col("event_ts").desc_nulls_first(), F.col("transaction_id").asc_nulls_first()]


def latest_writes(scored: DataFrame) -> DataFrame:
    """Keep, for each batch, only the rows of its latest write (greatest written_at).

    A write is the set of rows sharing batch_id and written_at. The latest
    write per batch comes from a partial + final max aggregation (one row per
    batch) and is joined back with a left-semi join, so no batch is gathered
    in one task.
    """
    latest = scored.groupBy("batch_id").agg(F.max("written_at").alias("written_at"))
    return scored.join(latest, on=["batch_id", "written_at"], how="left_semi").select(*scored.columns)
