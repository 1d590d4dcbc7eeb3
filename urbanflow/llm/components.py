"""Connected components of a distributed graph, by alternating star contractions.

Every round replaces edges by edges to a neighbourhood's smallest node, first
over the larger neighbours and then over the smaller ones.  The number of
edges never grows and the depth of every tree shrinks geometrically, so long
chains take few rounds.  Rounds are written to the shared folder, which cuts
the lineage; nothing but two totals per round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.operators.materialise import materialise


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.union(edges.select("low", "high"))
    smallest = both.groupBy("high").agg(F.least(F.col("high"), F.min("low")).alias("root"))
    return (
        both.where(F.col("low") > F.col("high")).join(smallest, "high")
        .select(F.col("low").alias("high"), F.col("root").alias("low"))
        .where(F.col("high") != F.col("low")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(smallest, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(smallest.select("high", F.col("root").alias("low"))).where(
        F.col("high") != F.col("low")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """For each node with a link, ``node`` and ``root``, the smallest node it can reach.

    ``a`` and ``b`` hold the two ends of a link; links from a node to itself and
    links with a null end are ignored.  A graph without links gives no rows.
    """
    current = materialise(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))).distinct(),
        "links",
    )
    state = None
    while True:
        current = materialise(_small_star(_large_star(current)), "links")
        seen = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if seen == state:
            return current.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = seen
