"""Connected components of an edge table, without leaving Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tasks import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (``a``, ``b``: bigint).

    Returns ``node, component`` for every node of an edge. Alternates two
    steps until nothing changes: link every neighbour above a node to the
    node's smallest neighbour, then link the node itself and the neighbours
    below it to that. Chains shrink by about half in each turn, sums combine
    before the shuffle, and a node with very many neighbours is only ever
    reduced to its smallest one. Every turn is stored in the shared folder.
    """
    links = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "components")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        after = store(small, "components")
        same = (after.count() == links.count()) and after.join(links, ["a", "b"], "left_anti").isEmpty()
        links = after
        if same:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
