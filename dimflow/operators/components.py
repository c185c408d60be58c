"""Connected components of a graph given by its links.

Alternates two steps until no link changes (Kiveris et al., 2014): every node
passes the least of its neighbours on to the greater ones, then to the smaller
ones.  Each step is an aggregation with a map-side combine and a join, and the
number of rounds grows with the logarithm of the longest chain.  Each round's
links are checkpointed to the shared checkpoint folder, so a lost executor
costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow import session


def _star(links: DataFrame) -> DataFrame:
    """``links(a, b)`` with the least of b and a for each a."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least.select("a", F.least("a", "least").alias("least")), "a")


def components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` → ``(node, component)``: the least node reachable from each node that has a link.

    Links to oneself and links with a null are no links.
    """
    session.checkpoint_root(links.sparkSession)
    links = links.select("a", "b").where("a != b").distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
        down = _star(down)
        links = down.select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = links.unionByName(down.select("a", F.col("least").alias("b"))).where("a != b").distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)``, ``edges(node, attr)`` → ``(node, group_key)``.

    Nodes with an attribute in common belong together; the group key is the
    least node of the group.
    """
    least = edges.where("attr IS NOT NULL").groupBy("attr").agg(F.min("node").alias("b"))
    found = components(edges.join(least, "attr").select(F.col("node").alias("a"), "b"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("group_key"))
