"""Connected components of any graph given as pairs of nodes.

Every round relinks larger neighbours to the smallest node around them (large
star), then smaller ones likewise (small star). Components turn into stars around
their smallest node after a number of rounds that grows with the logarithm of
the graph's size, whatever its diameter. A node's neighbours are only aggregated
and joined, never gathered. The few nodes with very many links are broadcast, so
that the links of one node are not joined in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.plans.workspace import RoundTables


HOT_SHARE = 2000  # a node is hot if it has more than this part of all links, so there are 2 * HOT_SHARE hot nodes at most


def _with_smallest(links: DataFrame, n: int) -> DataFrame:
    """``links`` (u, v), of which there are about ``n``, with ``m``, the smallest ``v`` of each ``u``."""
    hot = F.col("n") > max(n // HOT_SHARE, 100)
    least = links.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    marked = links.join(F.broadcast(least.where(hot).select("u", "m")), "u", "left")
    rest = marked.where("m is null").drop("m").join(least.where(~hot).select("u", "m"), "u")
    return marked.where("m is not null").unionByName(rest)


def connected_components(pairs: DataFrame, tables: RoundTables | None = None) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of a two-column frame of links.

    Nodes that are only linked to themselves form components of their own;
    pairs with a null are ignored. The result reads tables that belong to
    ``tables``, if given, and go when the caller closes it.
    """
    tables = tables or RoundTables(pairs.sparkSession, "components")
    pairs, _ = tables.keep(pairs.toDF("a", "b").where("a is not null and b is not null").distinct(), "pairs")
    links, path, rows = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v"), None, pairs.count()
    while True:
        both = links.union(links.select("v", "u"))
        large = _with_smallest(both, 2 * rows).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        ends = F.explode(F.array("u", "v"))
        small = _with_smallest(large, rows).select(ends.alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        links, new_path = tables.keep(small, "links")
        tables.release(path)
        path = new_path
        rows, nodes = links.agg(F.count("*"), F.countDistinct("u")).first()
        if rows == nodes and links.join(links.select(F.col("v").alias("u")), "u", "left_semi").isEmpty():
            break
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("u")).distinct()
    return nodes.join(links, "u", "left").select(F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))
