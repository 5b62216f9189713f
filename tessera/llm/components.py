"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b); component is the smallest node reachable.

    Alternates two steps that pull every link towards the smallest neighbour
    until all links are stars around a component's smallest node.  The number
    of passes grows with the logarithm of the graph.  Each pass is written to
    the shared folder.  Links with a null end, and links from a node to
    itself, join nothing; repeated links count once.
    """
    links = stored(_downwards(links.select("a", "b")), "links")
    before = None
    while (now := links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        outer = _downwards(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(_downwards(inner.unionAll(lowest.select("a", F.col("low").alias("b")))), "links")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionAll(nodes.select(F.col("component").alias("node"), "component").distinct())


def _downwards(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller end."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
