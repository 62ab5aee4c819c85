"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsfleet.llm.common import written


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _nearest(links: DataFrame) -> DataFrame:
    """Links from both ends, with ``low``, the smallest node that the first end sees, itself included."""
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # The minimum is summed up before the shuffle, and the join back can split a node with many links.
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for all nodes that have links.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats, nulls
    and links to itself don't matter. Each round replaces links by ones to
    smaller nodes: first for the larger neighbours of every node, then for the
    smaller ones, until every component is a star around its smallest node. The
    number of rounds grows with the logarithm of the longest chain, and no
    round makes more links than it was given.
    """
    now = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (signature := _signature(now)) != before:
        before = signature
        seen = _nearest(now)
        now = written(seen.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        # Every link now leads from a larger node to a smaller one.
        low = now.groupBy("a").agg(F.min("b").alias("low"))
        small = now.join(low, "a")
        now = written(small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(low.select("a", F.col("low").alias("b"))).distinct(), "links")
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionAll(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
