"""Connected components of a link table, by repeated joins that never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apsight.llm.text import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b`` (any order, repeats allowed). Returns ``node``
    and ``component`` for every node that is not its component's smallest. Large-star and
    small-star steps alternate: each points a node's neighbours at the smallest of them,
    which keeps the components and shortens all paths, so the number of steps grows with
    the logarithm of a component's size. No links give no rows.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct()
    edges, known = saved(edges, "links"), None
    while True:
        now = tuple(edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == known or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        known = now
        # Large star: larger neighbours point at the smallest of the node and its neighbours.
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: the node and its smaller neighbours point at the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v > m").select("v", "m")
        edges = saved(small.union(least).toDF("u", "v").distinct(), "links")
