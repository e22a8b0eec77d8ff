"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import saved


def _lowest(links: DataFrame) -> DataFrame:
    """Each link with the smallest node among its own node and all that this node links to."""
    lowest = links.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return links.join(lowest, "node")


def _round(links: DataFrame) -> DataFrame:
    """Link larger neighbours, then smaller ones, to the smallest node in reach (links go from larger to smaller)."""
    both = links.union(links.select("other", "node"))
    larger = _lowest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
    smaller = _lowest(larger)
    moved = smaller.select(F.col("other").alias("node"), F.col("low").alias("other")).where("node != other")
    return moved.union(smaller.select("node", "low")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """The component of every node that has a link, named after its smallest node.

    `links` has columns node and other, in either direction; loops and repeats do
    no harm.  Returns node and root.  Rounds go on until only stars are left;
    their number grows with the logarithm of the longest path.
    """
    links = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    links, before = links.where("node != other").distinct(), None
    while True:
        links = saved(links, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            roots = links.select(F.col("other").alias("node"), "other").distinct()
            return links.union(roots).withColumnRenamed("other", "root")
        links, before = _round(links), state
