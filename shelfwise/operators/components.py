"""Connected components of a large set of links, by alternating star contractions.

Each pass joins links with the smallest neighbour of each node, so no node's neighbours
are ever gathered in one place; links are staged in the shared work folder between passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import drop_staged, stage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` with a link to another node.

    ``component`` is the smallest node that can be reached. Repeated links, links of a
    node with itself and null ends have no effect; without links the result is empty.
    """
    links = stage(_directed(links.select(F.col("a").alias("u"), F.col("b").alias("v"))), "links")
    mark = None
    while (now := _fingerprint(links)) != mark:
        mark, old = now, links
        links = stage(_small_star(_large_star(links)), "links")
        drop_staged(old)
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _directed(links: DataFrame) -> DataFrame:
    """Every link once, from its larger node ``u`` to its smaller node ``v``."""
    return (links.where(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node with the smallest node around it."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return _directed(both.join(low, "u").where(F.col("v") > F.col("u"))
                     .select(F.col("v").alias("u"), F.col("low").alias("v")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, with the smallest of them."""
    low = links.groupBy("u").agg(F.min("v").alias("low"))
    moved = links.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return _directed(moved.union(low.select("u", F.col("low").alias("v"))))


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("x")).first()
    return row["n"], row["x"]
