"""Connected components of links between texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.session import checkpointed

LINKS_PER_FILE = 100_000


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``) but the roots, the smallest node of each component.

    Alternates two steps until nothing changes: every node hands the smallest
    node it knows to its larger neighbours, then to its smaller ones.  The number
    of rounds grows with the logarithm of the longest chain.

    The root of a large group holds most of its links; Spark splits such a key in a
    sort-merge join.  Broadcasts would stay in the executors' memory over all rounds.
    Few links are written to few files, however many shuffle partitions there are.
    """
    larger = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, seen = checkpointed(larger), None
    while seen != (now := _digest(links)):
        seen = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        files = max(links.sparkSession.sparkContext.defaultParallelism, now[0] // LINKS_PER_FILE)
        least = checkpointed(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")).coalesce(files))
        large = both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        known = large.withColumn("low", F.min("b").over(Window.partitionBy("a")))
        small = known.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = checkpointed(small.where("a <> b").distinct().coalesce(files))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
