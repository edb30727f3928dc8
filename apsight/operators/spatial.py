"""Distributed point-in-polygon join on a uniform grid.

Each polygon is replicated to every grid cell its bounding box covers.  Large
polygons use coarser grids, so none covers more than a few dozen cells.  A
point falls in exactly one cell of each grid in use, so the join is an
equi-join on the cell and a point meets each candidate polygon once.  Candidates are then checked
against the bounding box and the exact even-odd test from
:mod:`apsight.functions.geometry`.  The result does not depend on the cell
size, which only trades replication against candidates per point.

When the replicated polygon table is provably small it is broadcast, so the
points are never shuffled.  Otherwise both sides shuffle on the cell and
adaptive execution splits hot cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apsight.functions.geometry import inside_by_edges, ring_edges
from apsight.session import BROADCAST_MAX_BYTES, bounded_broadcast

# Grid cells used when the layer gives no usable polygon size, in degrees.
FALLBACK_CELL = 0.01
# Coordinates beyond this magnitude cannot be geographic and get no cell.
MAX_ABS_COORD = 1.0e6


# Cell size as a fraction of the median polygon extent.  Half the median
# measured fastest on city blocks: about nine cells per polygon and one or
# two candidate polygons per point.
CELL_FRACTION = 0.5
# A polygon wider than this many cells moves to a grid whose cells are twice as wide, and so on.
CELLS_ACROSS = 8


def choose_cell_size(layer: DataFrame) -> float:
    """A cell size of half the median polygon extent, from one aggregate over the layer."""
    extent = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))
    median = layer.agg(F.percentile_approx(extent, 0.5, 1000).alias("m")).first()["m"]
    if median is None or not median > 0:
        return FALLBACK_CELL
    return float(median) * CELL_FRACTION


def with_level(layer: DataFrame, cell: float) -> DataFrame:
    """Add the polygon's grid ``_level``: cells there are ``cell * 2**_level`` wide."""
    extent = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))
    level = F.ceil(F.log2(extent / F.lit(cell * CELLS_ACROSS)))
    return layer.withColumn("_level", F.greatest(F.lit(0), level).cast("int"))


def polygon_cells(layer: DataFrame, cell: float) -> DataFrame:
    """Replicate each polygon to every cell of its grid that its bounding box covers."""
    sized = layer.withColumn("_size", F.lit(cell) * F.pow(F.lit(2.0), F.col("_level")))
    covered = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) / F.col("_size")), F.floor(F.col(high) / F.col("_size"))))
    return sized.withColumn("_gx", covered("min_x", "max_x")).withColumn("_gy", covered("min_y", "max_y"))


def edges_for_cell(edges: F.Column, gx: F.Column, gy: F.Column, size: F.Column) -> F.Column:
    """The edges that can matter for a point inside cell (gx, gy) of width ``size``.

    A rightward ray from a point in the cell can only cross, and the point can
    only lie on, an edge that overlaps the cell's latitude band and does not
    lie wholly left of the cell.  The band is widened by a small margin, so
    rounding in the cell assignment never drops a relevant edge; extra edges
    only cost time, the test itself stays exact.
    """
    margin = size * F.lit(1e-6)
    x0 = gx * size - margin
    y0 = gy * size - margin
    y1 = (gy + 1) * size + margin
    return F.filter(
        edges,
        lambda e: (F.greatest(e["ay"], e["by"]) >= y0)
        & (F.least(e["ay"], e["by"]) <= y1)
        & (F.greatest(e["ax"], e["bx"]) >= x0),
    )


def _check_crs(points: DataFrame, point_col: str, layer: DataFrame) -> None:
    point_crs = points.schema[point_col].metadata.get("crs")
    layer_crs = layer.schema["rings"].metadata.get("crs")
    if point_crs and layer_crs and point_crs != layer_crs:
        raise ValueError(
            f"points are labelled {point_crs} but polygons {layer_crs}; reproject one side first"
        )


def point_in_polygon_join(
    points: DataFrame,
    layer: DataFrame,
    point_col: str = "point",
    how: str = "inner",
    cell_size: float | None = None,
    attributes: tuple[str, ...] = ("block_id", "commune", "commune_code", "zone", "block"),
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Pair each point with every polygon that strictly contains it.

    ``points`` carries a ``struct<x, y>`` column ``point_col``; ``layer`` comes
    from :func:`apsight.sources.blocks.census_block_layer`.  With
    ``how='inner'`` unmatched points drop out; with ``how='left'`` they are
    kept once with null attributes; with ``how='left_anti'`` only those are
    returned, without attributes.  Points on an edge or vertex match nothing,
    and a point inside two overlapping polygons yields two rows.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError("how must be 'inner', 'left' or 'left_anti'")
    _check_crs(points, point_col, layer)
    cell = cell_size if cell_size else choose_cell_size(layer)
    poly_cols = [c for c in attributes if c in layer.columns]
    # Edges are built once per polygon, before replication, and shipped with
    # the cells; each candidate pair then only runs the crossing count.
    layer = with_level(layer, cell)
    # Few levels exist: each doubles the width of the polygons on it.
    levels = sorted(r[0] for r in layer.select("_level").distinct().collect()) or [0]
    polygons = layer.select(
        *poly_cols, ring_edges(F.col("rings")).alias("_edges"), "min_x", "max_x", "min_y", "max_y", "_level"
    )
    cells = polygon_cells(polygons, cell).select(
        *[F.col(c).alias(f"_p_{c}") for c in poly_cols],
        edges_for_cell(F.col("_edges"), F.col("_gx"), F.col("_gy"), F.col("_size")).alias("_edges"),
        F.col("min_x").alias("_min_x"),
        F.col("max_x").alias("_max_x"),
        F.col("min_y").alias("_min_y"),
        F.col("max_y").alias("_max_y"),
        "_level",
        "_gx",
        "_gy",
    )
    edge_bytes = F.size(F.col("_edges")) * F.lit(48) + F.lit(96)
    cells = bounded_broadcast(cells, max_bytes=max_broadcast_bytes, row_bytes=edge_bytes)

    def match(rows: DataFrame, grids: list[int], how: str) -> DataFrame:
        x, y = F.col(f"{point_col}.x"), F.col(f"{point_col}.y")
        usable = (F.abs(x) < F.lit(MAX_ABS_COORD)) & (F.abs(y) < F.lit(MAX_ABS_COORD))
        pts = rows.withColumn("_px", F.when(usable, x)).withColumn("_py", F.when(usable, y))
        place = [
            F.struct(
                F.lit(level).alias("level"),
                F.floor(F.col("_px") / F.lit(cell * 2.0**level)).alias("gx"),
                F.floor(F.col("_py") / F.lit(cell * 2.0**level)).alias("gy"),
            )
            for level in grids
        ]
        pts = pts.withColumn("_at", place[0] if len(grids) == 1 else F.explode(F.array(*place)))
        px, py, at = pts["_px"], pts["_py"], pts["_at"]
        cond = (
            (at["level"] == cells["_level"])
            & (at["gx"] == cells["_gx"])
            & (at["gy"] == cells["_gy"])
            & (px > cells["_min_x"])
            & (px < cells["_max_x"])
            & (py > cells["_min_y"])
            & (py < cells["_max_y"])
            & inside_by_edges(cells["_edges"], px, py)
        )
        found = [] if how == "left_anti" else [cells[f"_p_{c}"].alias(c) for c in poly_cols]
        return pts.join(cells, cond, how).select(*[pts[c] for c in rows.columns], *found)

    if how == "inner" or len(levels) == 1:
        return match(points, levels, how)
    # With several grids, a point is unmatched if no grid has a polygon for it.
    rest = points
    for level in levels:
        rest = match(rest, [level], "left_anti")
    if how == "left_anti":
        return rest
    return match(points, levels, "inner").unionByName(rest, allowMissingColumns=True)
