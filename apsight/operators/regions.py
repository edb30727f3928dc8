"""Regions of neighbouring blocks in which a vendor is unusually strong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apsight.operators.areas import area_rollup
from apsight.operators.neighbors import areas_within
from apsight.session import written

BOX = ("min_x", "max_x", "min_y", "max_y")


def connected(nodes: DataFrame, links: DataFrame, groups: list[str]) -> DataFrame:
    """Add ``region_id``, the smallest ``block_id`` that can be reached, to each node.

    ``links`` has ``a`` and ``b`` in both directions, within ``groups``. Large-star and small-star
    steps alternate: each points a node's neighbours at the smallest of them, so the number of
    steps grows with the logarithm of a region's size. Every step is a written table: the size
    that Spark estimates for a checkpoint is a product over all joins before it, which after a
    dozen steps is a number too long for the driver.
    """
    edge = [*groups, "u", "v"]
    edges = links.select(*groups, F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct()
    edges, known = written(edges, "region-links")[0], None
    while True:
        now = tuple(edges.agg(F.count("u"), F.sum(F.xxhash64(*edge).cast("decimal(38,0)"))).first())
        if now == known or not now[0]:
            break
        known = now
        # Large star: larger neighbours point at the smallest of the node and its neighbours.
        both = edges.union(edges.select(*groups, "v", "u"))
        least = both.groupBy(*groups, "u").agg(F.min("v").alias("m")).select(*groups, "u", F.least("u", "m").alias("m"))
        large = both.join(least, [*groups, "u"]).filter("v > u").select(*groups, F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: the node and its smaller neighbours point at the smallest of them.
        least = large.groupBy(*groups, "u").agg(F.min("v").alias("m"))
        small = large.join(least, [*groups, "u"]).filter("v > m").select(*groups, "v", "m")
        edges = written(small.union(least).toDF(*edge).distinct(), "region-links")[0]
    found = edges.select(*groups, F.col("u").alias("block_id"), F.col("v").alias("region_id"))
    found = nodes.select(*groups, "block_id").join(found, [*groups, "block_id"], "left")
    return found.withColumn("region_id", F.coalesce("region_id", "block_id"))


def vendor_regions(georef: DataFrame, layer: DataFrame, vendors: list[str], lift: float = 1.5, gap: float = 200.0) -> DataFrame:
    """Blocks where a vendor's share is over ``lift`` times its share of the city, in connected regions.

    Blocks at most ``gap`` metres apart belong together. ``n_networks`` counts the vendor's
    distinct networks in the whole region.
    """
    groups = ["snapshot", "vendor"]
    rows = area_rollup(georef).filter(F.col("vendor").isin(*vendors) & F.col("level").isin("city", "block")).checkpoint(eager=True)
    city = rows.filter("level = 'city'").select(*groups, F.col("n_networks").alias("city_n"), F.col("n_area").alias("city_all"))
    # Products of counts, so that a block at exactly the limit stays out.
    above = F.col("n_networks") * F.col("city_all") > F.lit(lift) * F.col("city_n") * F.col("n_area")
    strong = rows.filter("level = 'block'").join(city, groups).filter(above).select(*groups, "block_id")
    placed = strong.join(layer.select("block_id", *BOX), "block_id").checkpoint(eager=True)
    links = areas_within(placed, placed, gap).checkpoint(eager=True)
    regions = connected(placed, links, groups)
    found = georef.select(*groups, "block_id", "bssid").join(regions, [*groups, "block_id"])
    sizes = found.groupBy(*groups, "region_id").agg(
        F.count_distinct("block_id").alias("n_blocks"), F.count_distinct("bssid").alias("n_networks")
    )
    return regions.join(sizes, [*groups, "region_id"]).select(*groups, "block_id", "region_id", "n_blocks", "n_networks")


def with_buffer(split: DataFrame, layer: DataFrame, metres: float = 500.0) -> DataFrame:
    """Turn ``train`` blocks at most ``metres`` from a block of another split into ``buffer``."""
    placed = split.select("block_id", "split").join(layer.select("block_id", *BOX), "block_id").checkpoint(eager=True)
    train = F.col("split") == "train"
    near = areas_within(placed.filter(train).drop("split"), placed.filter(~train).drop("split"), metres)
    near = near.select(F.col("a").alias("block_id"), F.lit("buffer").alias("near")).distinct()
    return split.join(near, "block_id", "left").withColumn("split", F.coalesce("near", "split")).drop("near")
