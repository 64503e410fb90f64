"""Connected components of a table of links, as repeated joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; a component is its smallest node.

    Each round first hangs all larger neighbours of a node under its smallest
    neighbour and then all smaller ones, so long chains shrink by a factor per round
    while a hub with very many links is only ever a key of a combined ``min``.  Each
    round is cut off by a checkpoint.  Nodes may be of any type with an order.
    """
    edges = _falling(links.select("a", "b")).checkpoint()
    before = _fingerprint(edges)
    while True:
        up = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        large = _hang(edges.unionByName(up), F.col("b") > F.col("a"))
        small = _hang(_falling(large), F.lit(True), keep_self=True)
        edges = _falling(small).checkpoint()
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and combined hash of a set of links."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _falling(links: DataFrame) -> DataFrame:
    """Distinct links written from the larger to the smaller node."""
    return links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hang(links: DataFrame, which, keep_self: bool = False) -> DataFrame:
    """Link the chosen neighbours of every node to the smallest of node and neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    hung = links.join(least, "a").filter(which).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return hung.unionByName(least.select("a", F.col("low").alias("b"))) if keep_self else hung
