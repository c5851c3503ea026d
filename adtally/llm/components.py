"""Connected components of a large graph by alternating star joins.

Each pass links every node's neighbours to the smallest node among them, first
the larger neighbours, then the smaller ones. Groups shrink to stars around their
smallest node in a number of passes that grows with the logarithm of their
diameter. Minima are combined before each shuffle, so a node with very many links
weighs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import kept


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) from links ``a``, ``b``.

    Only nodes with a link to another node appear. Repeated links, both
    directions of a link, links to oneself and NULL ends are all allowed.
    """
    stars = kept(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("a <> b").distinct(), "links")
    seen = _state(stars)
    while True:
        stars = kept(_link_smaller(_link_larger(stars)), "stars")
        if seen == (seen := _state(stars)):
            return stars.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least).distinct()
