"""Connected components on Spark, by alternating star contractions.

Each round hangs every node's neighbours on the smallest node known to it: first the larger neighbours,
then the smaller ones. The graph becomes one star per component, centred on its smallest node, within
O(log^2 n) rounds (Kiveris et al., "Connected Components in MapReduce and Beyond"). No round makes more
edges than it got, and each ends in a reliable ``checkpoint()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hung(edges: DataFrame, least: DataFrame) -> DataFrame:
    """``edges`` with the smallest neighbour of ``u`` beside each.

    The join key is wrapped so that both sides are exchanged for the join itself; adaptive execution can
    then split a node with very many edges.
    """
    return edges.withColumn("_k", F.array("u")).join(least.select(F.array("u").alias("_k"), "m"), "_k")


def star_components(edges: DataFrame) -> DataFrame:
    """``(node, grupo)`` for every node of the links ``(a, b)``: grupo is the component's smallest node.

    Repeated links and links of a node to itself are harmless; links with a null end are ignored.
    """
    a, b = (F.col(c) for c in edges.columns)
    stars = edges.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = _hung(both, least).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = large.checkpoint()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = _hung(large, least).select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v")
        stars = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        # Done when no centre hangs on another node and every node hangs on one centre.
        centres = stars.select(F.col("v").alias("u")).distinct()
        if stars.join(centres, "u", "left_semi").isEmpty() and stars.groupBy("u").count().filter("count > 1").isEmpty():
            return stars.select(F.col("u").alias("node"), F.col("v").alias("grupo")).unionByName(
                centres.select(F.col("u").alias("node"), F.col("u").alias("grupo"))
            )


def connected_components(edges: DataFrame, node: str, key: str) -> DataFrame:
    """``(node, grupo)``: nodes that share a key are connected; grupo is the component's smallest node.

    A node that shares no key with another one is its own group.
    """
    edges = edges.select(node, key).distinct().checkpoint()
    first = edges.groupBy(key).agg(F.min(node).alias("_first"))
    found = star_components(edges.join(first, key).select(node, "_first"))
    return (
        edges.select(node).distinct()
        .join(found.withColumnRenamed("node", node), node, "left")
        .select(node, F.coalesce("grupo", node).alias("grupo"))
    )


def with_component_size(labels: DataFrame, node: str) -> DataFrame:
    """Add ``tamano``, the number of nodes sharing the row's ``grupo``."""
    sizes = labels.groupBy("grupo").agg(F.count(F.lit(1)).alias("tamano"))
    return labels.join(sizes, "grupo").select(node, "grupo", "tamano")
