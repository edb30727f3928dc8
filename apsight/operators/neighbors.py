"""Areas near each other, and areas near points, found through grids.

No join here compares all pairs: rows meet only in the grid cells around them, and cells grow
only where nothing close enough was found.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apsight.functions.geometry import EARTH_RADIUS, METRES_PER_LAT, METRES_PER_LON, edge_distance, great_circle, ring_edges
from apsight.session import bounded_broadcast

# Distances that differ by less than this many metres count as equal.
SAME_DISTANCE = 0.001


def area_centres(layer: DataFrame) -> DataFrame:
    """The midpoint of every area's bounding box, as ``block_id``, ``lat`` and ``lon``."""
    middle = lambda low, high: (F.col(low) + F.col(high)) / 2
    centres = layer.select("block_id", middle("min_y", "max_y").alias("lat"), middle("min_x", "max_x").alias("lon"))
    return centres.filter("lat is not null and lon is not null")


def _around(value: Column, cell: float) -> Column:
    """The cell of a coordinate and the two beside it."""
    own = F.floor(value / cell)
    return F.sequence(own - 1, own + 1)


def nearest_areas(layer: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` other areas with the nearest centres by great-circle distance.

    One row per area with ``neighbors``, an array of ids in order of distance, ties by smaller
    id; all others if there are fewer. Each area first looks in the cells around its own. It is
    settled once its ``k``-th neighbour is nearer than anything outside them can be; the others
    look again in cells twice as wide. Layers across the 180th meridian are not supported.
    """
    centres = area_centres(layer).checkpoint(eager=True)
    spread = lambda c: F.max(c) - F.min(c)
    n, height, width = centres.agg(F.count(F.lit(1)), spread("lat"), spread("lon")).first()
    if not n:
        return centres.select("block_id", F.array().cast("array<bigint>").alias("neighbors"))
    # About k areas in a cell, if they were spread evenly.
    cell = max(math.sqrt(height * width * k / n), max(height, width) / 1024, 1e-6)
    waiting, done = centres, []
    while True:
        others = centres.select(
            F.col("block_id").alias("other"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"),
            F.floor(F.col("lat") / cell).alias("row"), F.floor(F.col("lon") / cell).alias("column"),
        )
        looking = waiting.withColumn("row", F.explode(_around(F.col("lat"), cell)))
        looking = looking.withColumn("column", F.explode(_around(F.col("lon"), cell)))
        met = looking.join(others, ["row", "column"], "left")
        distance = great_circle(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
        other = F.when(F.col("other") != F.col("block_id"), F.struct(distance.alias("distance"), F.col("other").alias("id")))
        near = met.groupBy("block_id", "lat", "lon").agg(F.slice(F.array_sort(F.collect_list(other)), 1, k).alias("near"))
        # Everything outside the cells is at least one cell's width away.
        reach = EARTH_RADIUS * F.asin(F.cos(F.radians("lat")) * math.sin(math.radians(min(cell, 90.0)))) * (1 - 1e-9)
        settled = F.lit(cell > max(height, width)) | F.coalesce(F.try_element_at("near", F.lit(k))["distance"] < reach, F.lit(False))
        near = near.withColumn("settled", settled).checkpoint(eager=True)
        done.append(near.filter("settled").select("block_id", F.col("near.id").alias("neighbors")))
        waiting = near.filter("not settled").select("block_id", "lat", "lon")
        if waiting.isEmpty():
            break
        cell *= 2
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def nearest_edge_join(points: DataFrame, layer: DataFrame, reach: float) -> DataFrame:
    """Add the area whose edge is nearest to each point, as ``block_id`` and ``distance_m``.

    ``points`` has ``lat`` and ``lon``. Edges of holes and further parts count too. Among areas
    as near as the nearest, to a millimetre, the smallest id wins; distances below that are 0.
    Points with no edge within ``reach`` metres stay, with nulls. Each distinct position is
    looked up once, however many points share it.
    """
    # Most edges are shorter than a cell, so they lie in few cells.
    high, wide = 4 * reach / METRES_PER_LAT, 4 * reach / METRES_PER_LON

    def cells(low: Column, top: Column, cell: float) -> Column:
        margin = cell / 4 * (1 + 1e-6)
        return F.explode(F.sequence(F.floor((low - margin) / cell), F.floor((top + margin) / cell)))

    edges = layer.select("block_id", F.explode(ring_edges(F.col("rings"))).alias("edge"))
    edges = edges.withColumn("row", cells(F.least("edge.ay", "edge.by"), F.greatest("edge.ay", "edge.by"), high))
    edges = edges.withColumn("column", cells(F.least("edge.ax", "edge.bx"), F.greatest("edge.ax", "edge.bx"), wide))
    spots = points.select("lat", "lon").distinct()
    placed = spots.withColumn("row", F.floor(F.col("lat") / high)).withColumn("column", F.floor(F.col("lon") / wide))
    met = placed.join(bounded_broadcast(edges), ["row", "column"])
    met = met.withColumn("distance", edge_distance(F.col("edge"), F.col("lon"), F.col("lat"))).filter(F.col("distance") <= reach)
    per_area = met.groupBy("lat", "lon", "block_id").agg(F.min("distance").alias("distance"))
    per_spot = per_area.groupBy("lat", "lon").agg(
        F.min("distance").alias("nearest"), F.collect_list(F.struct("block_id", "distance")).alias("areas")
    )
    tied = F.filter("areas", lambda a: a["distance"] <= F.col("nearest") + SAME_DISTANCE)
    found = per_spot.select(
        "lat", "lon",
        F.array_min(F.transform(tied, lambda a: a["block_id"])).alias("block_id"),
        F.when(F.col("nearest") < SAME_DISTANCE, 0.0).otherwise(F.col("nearest")).alias("distance_m"),
    )
    return points.join(found, ["lat", "lon"], "left")


def areas_within(left: DataFrame, right: DataFrame, metres: float) -> DataFrame:
    """Pairs ``a`` of ``left`` and ``b`` of ``right`` whose bounding boxes are at most ``metres`` apart.

    The distance is the straight one between the boxes' nearest points, 0 where they touch or
    overlap. Both sides have the layer's ``block_id`` and box columns, and may have ``group``
    columns of equal name, which must then agree. An area is not paired with itself.
    """
    groups = [c for c in left.columns if c in right.columns and c not in ("block_id", "min_x", "max_x", "min_y", "max_y")]
    # Cells as wide as most boxes keep the copies few.
    size = right.agg(F.percentile_approx(F.greatest((F.col("max_y") - F.col("min_y")) * METRES_PER_LAT, (F.col("max_x") - F.col("min_x")) * METRES_PER_LON), 0.9)).first()[0]
    side = max(metres, size or 0.0, 1.0)
    high, wide = side / METRES_PER_LAT, side / METRES_PER_LON

    def placed(areas: DataFrame, name: str, margin: float) -> DataFrame:
        cells = lambda low, top, cell, m: F.explode(F.sequence(F.floor((F.col(low) - m) / cell), F.floor((F.col(top) + m) / cell)))
        boxes = areas.select(*groups, F.col("block_id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("min_x", "max_x", "min_y", "max_y")])
        rows = boxes.withColumn("row", cells(f"{name}_min_y", f"{name}_max_y", high, margin / METRES_PER_LAT))
        return rows.withColumn("column", cells(f"{name}_min_x", f"{name}_max_x", wide, margin / METRES_PER_LON))

    met = placed(left, "a", metres * (1 + 1e-6)).join(placed(right, "b", 0.0), [*groups, "row", "column"])
    gap = lambda axis, unit: F.greatest(F.lit(0.0), F.col(f"a_min_{axis}") - F.col(f"b_max_{axis}"), F.col(f"b_min_{axis}") - F.col(f"a_max_{axis}")) * unit
    close = F.hypot(gap("x", METRES_PER_LON), gap("y", METRES_PER_LAT)) <= metres
    return met.filter(close & (F.col("a") != F.col("b"))).select(*groups, "a", "b").distinct()
