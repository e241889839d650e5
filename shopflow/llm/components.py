"""Connected components of a graph given as an edge table, without gathering the graph anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them; edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``(id, component)`` for every node ``a`` or ``b`` that has an edge, but the smallest of its component.

    ``component`` is the smallest id that can be reached.  Edges alternate
    between two local rewirings until they form stars; a graph of n nodes
    takes about log(n) rounds.  Hubs are aggregated before the shuffle, and
    every round is written to the shared folder.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    while True:
        # Done when every node has one edge and no hub hangs on another node.
        hubs = edges.select(F.col("b").alias("a")).distinct()
        if (edges.groupBy("a").count().where("count > 1").isEmpty()
                and edges.join(hubs, "a", "left_semi").isEmpty()):
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        edges = stored(_small_star(_large_star(edges)), name)
