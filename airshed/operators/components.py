"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the component's smallest node) for every node of an edge.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type; direction,
    repeats and loops don't matter.  Each round links every node's larger
    neighbours to its smallest one and then its smaller neighbours to their
    smallest, which halves distances, so long chains take few rounds.  Rounds go
    on until the edges no longer change.  Minima are taken by partial aggregation
    and joined back, so a hub is never gathered in one task.
    """
    links = checkpointed(edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    nodes = edges.select("a").union(edges.select("b")).where("a IS NOT NULL").distinct().toDF("node")
    before = None
    while before != (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        before = now
        both = links.union(links.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.least("u", "m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").selectExpr("greatest(b, m) AS x", "least(b, m) AS y").where("x <> y")
        links = checkpointed(smaller.union(least).toDF("a", "b").distinct())
    roots = links.toDF("node", "component")
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
