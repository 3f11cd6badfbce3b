"""Groups of nodes that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.session import materialize


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "hub").cast("decimal(38,0)"))).first())


def least_reachable(links: DataFrame) -> DataFrame:
    """Rows (node, hub): each linked node, and the least node that it reaches; hubs themselves are left out.

    `links` has columns node and hub of one ordered type, in any direction. Each
    turn links nodes anew to the least node around them, first the larger
    neighbours and then the smaller ones, until every group is a star. Chains
    shrink by half or more in a turn, and the neighbours of a node are only ever
    aggregated, never gathered.
    """
    stars = materialize(links.where("node != hub").select(F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("hub")).distinct())
    state = _fingerprint(stars)
    while True:
        around = stars.union(stars.select("hub", "node"))
        least = around.groupBy("node").agg(F.min("hub").alias("least")).withColumn("least", F.least("node", "least"))
        larger = (around.where("hub > node").join(least, "node")
                  .select(F.col("hub").alias("node"), F.col("least").alias("hub")).distinct())
        least = larger.groupBy("node").agg(F.min("hub").alias("hub"))
        smaller = (larger.join(least.withColumnRenamed("hub", "least"), "node")
                   .select(F.col("hub").alias("node"), F.col("least").alias("hub")).where("node != hub"))
        stars = materialize(smaller.union(least).distinct())
        before, state = state, _fingerprint(stars)
        if state == before:
            return stars
