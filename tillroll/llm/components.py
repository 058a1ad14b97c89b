"""Connected components of a large set of links, by distributed union-find.

Links are contracted in rounds.  In each round every node first hooks its
larger neighbours onto its smallest neighbour, then itself and its smaller
neighbours likewise; after a few rounds each component is a star around its
smallest node.  Both steps take a minimum per node, which Spark combines
before the shuffle, and join it back, so a node with very many links is never
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: bigint) to rows (node, component), component being the smallest node.

    Nodes without a link to another node are absent.  Nulls and links of a
    node to itself are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.where("a <> b").distinct(), "components")
    before = _digest(links)
    while True:
        links = stored(_hook(_hook(links, larger=True), larger=False), "components")
        after = _digest(links)
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b"), F.col("b")).distinct())
        before = after


def _hook(links: DataFrame, larger: bool) -> DataFrame:
    """Links (a > b) after each node's larger, or smaller, neighbours moved to its smallest neighbour."""
    if larger:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    else:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = both.join(least, "u").where("v > u" if larger else "v <> m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.union(least.select(F.col("u"), F.col("m")))
    return moved.where("a <> b").distinct()


def _digest(links: DataFrame) -> tuple:
    """Number of links and a sum of their hashes: equal for equal sets."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
