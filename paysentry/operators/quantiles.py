"""Exact percentiles with linear interpolation, without gathering a group in one task.

The percentile p of n sorted values v[0..n-1] is v[lo] + f * (v[lo+1] - v[lo])
with lo = floor(p * (n - 1)) and f its fractional part (the definition of
Spark's `percentile` and of DuckDB's `quantile_cont`). The values at ranks lo and
lo + 1 are found in two passes:

1. a quantile sketch of each group gives a bracket that holds both ranks;
2. values inside a bracket are counted one by one, and all between two brackets
   as one. A running sum over these counts, at most about 2 * `MARGIN` of a
   group's values for each percentile, tells which value has which rank.

A group holding a third of all rows is spread over every task by the partial
aggregations; no step sorts or buffers a whole group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.session import materialize

# The sketch is off by at most 1 / ACCURACY of a group's rows; brackets reach MARGIN to both sides.
ACCURACY = 10_000
MARGIN = 8 / ACCURACY


def exact_percentiles(df: DataFrame, by: list[str], value_col: str, probs: list[float],
                      names: list[str], count_name: str = "n") -> DataFrame:
    """One row per group with `count_name` and one column per probability.

    Rows whose value is null or NaN are ignored; groups without values are absent.
    """
    value = F.col(value_col).cast("double") + F.lit(0.0)  # one kind of zero
    kept = df.where(value.isNotNull() & ~F.isnan(value)).select(*by, value.alias("_v"))
    ends = [max(0.0, p - MARGIN) for p in probs] + [min(1.0, p + MARGIN) for p in probs]
    keys = [f"_by{i}" for i in range(len(by))]
    sketch = materialize(kept.groupBy(*(F.col(c).alias(k) for c, k in zip(by, keys))).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", F.array(*map(F.lit, ends)), F.lit(ACCURACY)).alias("_ends")))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(k)) for c, k in zip(by, keys)), F.lit(True))
    v = F.col("_v")
    lows, highs = ([F.col("_ends")[i + side * len(probs)] for i in range(len(probs))] for side in (0, 1))
    inside = reduce(Column.__or__, ((v >= low) & (v <= high) for low, high in zip(lows, highs)))
    below = reduce(lambda most, high: F.when((high < v) & (high > most), high).otherwise(most), highs, F.lit(float("-inf")))
    placed = kept.join(sketch, same).select(*by, "_n", "_v", (~inside).alias("_between"), F.when(inside, v).otherwise(below).alias("_at"))
    counts = placed.groupBy(*by, "_at", "_between").agg(
        F.first("_n").alias("_n"), F.count(F.lit(1)).alias("_rows"), F.min("_v").alias("_least"), F.max("_v").alias("_most"))
    in_order = Window.partitionBy(*by).orderBy("_at", "_between").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_upto", F.sum("_rows").over(in_order))

    def at(rank: Column) -> Column:
        start = F.col("_upto") - F.col("_rows")
        found = (F.when(~F.col("_between") | (rank == start), F.col("_least")).when(rank == F.col("_upto") - 1, F.col("_most"))
                 .otherwise(F.raise_error(F.lit("a percentile lies outside its bracket"))))
        return F.max(F.when((rank >= start) & (rank < F.col("_upto")), found))

    places = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    found = counts.groupBy(*by).agg(
        F.first("_n").alias(count_name),
        *(at(F.floor(place)).alias(f"_low{i}") for i, place in enumerate(places)),
        *(at(F.least(F.floor(place) + 1, F.col("_n") - 1)).alias(f"_high{i}") for i, place in enumerate(places)))

    def between(i: int, p: float) -> Column:
        place = F.lit(float(p)) * (F.col(count_name) - 1)
        low, high, part = F.col(f"_low{i}"), F.col(f"_high{i}"), place - F.floor(place)
        return F.when(part == 0, low).otherwise(low + part * (high - low))

    return found.select(*by, count_name, *(between(i, p).alias(name) for i, (p, name) in enumerate(zip(probs, names))))
