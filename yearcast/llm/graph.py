"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has a link to another.

    `links` has two columns of one orderable type; direction, repeats, loops and nulls don't
    matter. Returns node and root. Each round hangs neighbours below the smallest node that
    they share (large star, then small star), which needs a number of rounds that grows with
    the logarithm of the longest chain. Nodes meet their minimum by an aggregate and a join,
    so no neighbourhood is gathered in one place; every round is checkpointed.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct().checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).where("node <> root")
        edges = small.union(low).distinct().checkpoint()
        # The set of links is final when a round leaves its size and the sum of its hashes alone.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges
        seen = now
