"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from paysentry.session import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Edges (a, b) from every node a to the smallest node among its neighbours b and itself."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(smallest.withColumn("least", F.least("a", "least")), "a")


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for all nodes with an edge to another one; a component is named after its smallest node.

    edges has integer columns a and b, in any direction. Nodes are linked anew
    to the smallest node in their neighbourhood, by turns among their larger and
    their smaller neighbours, until every component is a star. The number of
    turns grows with the logarithm of the components' size, and no node's
    neighbours ever have to fit into one task.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _to_smallest(larger)
        edges = materialize(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
                            .union(smaller.select("a", "least")).distinct())
