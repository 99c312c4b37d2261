"""Connected components of a graph of links, by repeatedly pointing nodes at their smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.common import attach_per_key, keep


def _stars(spark: SparkSession, links: DataFrame, small: bool) -> DataFrame:
    """Link every node's neighbours (``small``: those below it and itself; else those above it) to the smallest
    of all its neighbours and itself. ``links``: node and other, the node being the larger."""
    both = links if small else links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = keep(spark, both.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("links"))
                 .withColumn("least", F.least("least", "node")), "least-neighbours")
    found = attach_per_key(both, least, "node", "links", "other", "star").select("node", "other", "star.least")
    moved = found.where("other != least" if small else "other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    if small:
        moved = moved.union(least.where("node != least").select("node", F.col("least").alias("other")))
    return moved.where("node != other").distinct()


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """node and component, the smallest node it is connected with, for every node of ``links`` (a, b) but the
    smallest of each component. Alternating the two kinds of stars ends when nothing changes, after about as
    many rounds as the logarithm of the longest path."""
    links = keep(spark, links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    print_of = lambda df: tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())
    before = None
    while (now := print_of(links)) != before:
        before = now
        links = keep(spark, _stars(spark, links, small=False), "large-stars")
        links = keep(spark, _stars(spark, links, small=True), "small-stars")
    return links.select("node", F.col("other").alias("component"))
