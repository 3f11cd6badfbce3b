"""The detector's two features, computed per context (or any grouping) on Spark.

* `amount_feature`: the amount, with null and NaN as 0 (the output keeps the
  amount as parsed).
* `pair_code`: the zero-based rank of the currency pair text among the
  context's distinct non-null pair texts in code-point order; null pairs get -1.
  Codes are recomputed per context, so they shift as pairs come and go.

Both are standardized with the context's mean and population standard
deviation; a constant feature gives 0. Dictionaries and moments are small
aggregated tables (one row per context and pair, one row per context) that
are joined back; adaptive execution broadcasts them when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.session import materialize


def amount_feature(amount: F.Column) -> F.Column:
    """The amount as a model feature: null and NaN become 0."""
    return F.coalesce(F.nanvl(amount, F.lit(0.0)), F.lit(0.0))


def category_codes(df: DataFrame, col: str, by: list[str], code_col: str = "code") -> DataFrame:
    """One row per group and distinct non-null value: its zero-based rank and row count."""
    distinct = (df.where(F.col(col).isNotNull())
                  .groupBy(*by, col).agg(F.count(F.lit(1)).alias("row_count")))
    order = Window.partitionBy(*by).orderBy(F.col(col)) if by else Window.orderBy(F.col(col))
    return distinct.withColumn(code_col, (F.dense_rank().over(order) - 1).cast("int"))


def encode_category(df: DataFrame, col: str, by: list[str], code_col: str = "pair_code") -> DataFrame:
    """Add the group's code of `col`; -1 when the value is null."""
    codes = category_codes(df, col, by, "_code").select(*by, col, "_code")
    joined = df.join(codes, on=[*by, col], how="left") if by else df.join(codes, on=[col], how="left")
    return joined.withColumn(code_col, F.coalesce(F.col("_code"), F.lit(-1)).cast("int")).drop("_code")


def moments(df: DataFrame, cols: list[str], by: list[str]) -> DataFrame:
    """Per group: count, and mean and population standard deviation of each column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs += [F.avg(c).alias(f"_mean_{c}"), F.stddev_pop(c).alias(f"_sd_{c}")]
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(*aggs)


def standardize(df: DataFrame, cols: list[str], by: list[str], out_cols: list[str]) -> DataFrame:
    """Add z-scores (x - mean) / sd over each group, 0 where sd is 0."""
    stats = moments(df, cols, by)
    joined = df.join(stats, on=by) if by else df.crossJoin(F.broadcast(stats))
    for c, out in zip(cols, out_cols):
        mean, sd = F.col(f"_mean_{c}"), F.col(f"_sd_{c}")
        joined = joined.withColumn(out, F.when(sd > 0, (F.col(c) - mean) / sd).otherwise(F.lit(0.0)))
    return joined.drop("_rows", *[f"_mean_{c}" for c in cols], *[f"_sd_{c}" for c in cols])


def detector_features(df: DataFrame, by: list[str], pair_col: str = "currency_pair",
                      amount_col: str = "amount") -> DataFrame:
    """Add amount_feature, pair_code, z_amount and z_pair computed within each group."""
    df = materialize(df.withColumn("amount_feature", amount_feature(F.col(amount_col))))
    df = encode_category(df, pair_col, by, "pair_code")
    df = df.withColumn("_code_d", F.col("pair_code").cast("double"))
    df = standardize(df, ["amount_feature", "_code_d"], by, ["z_amount", "z_pair"])
    return materialize(df.drop("_code_d"))
