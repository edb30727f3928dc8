"""Points, rings and the exact point-in-polygon predicate as native expressions.

Polygons are ``array<array<struct<x: double, y: double>>>``: a list of rings,
outer rings and holes alike, with x = longitude and y = latitude.  The
predicate uses the even-odd rule over all rings, so holes exclude and extra
parts include, and it rejects points on any edge or vertex.  Everything is
built from higher-order functions, so it runs inside the JVM without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apsight.settings import DEFAULT_CRS

# Metres; the sphere that great-circle distances are measured on.
EARTH_RADIUS = 6_371_000.0
# Metres per degree around the city, for flat distances.
METRES_PER_LAT = 111_195.0
METRES_PER_LON = 92_760.0
# Counted for an edge that the point lies on: more than any polygon has crossings.
ON_EDGE = 1 << 40


def make_point(x: Column, y: Column, crs: str = DEFAULT_CRS) -> Column:
    """A ``struct<x, y>`` point labelled with its coordinate system (no reprojection)."""
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y")).alias(
        "point", metadata={"crs": crs}
    )


def point_wkt(x: Column, y: Column, digits: int = 6) -> Column:
    """``POINT (x y)`` with a fixed number of decimals.

    The JVM formatter rounds the shortest decimal text of each double half
    away from zero, so -70.6480145 gives -70.648015 and equal doubles give
    equal text.
    """
    pattern = f"POINT (%.{digits}f %.{digits}f)"
    return F.format_string(pattern, x, y)


def close_rings(rings: Column) -> Column:
    """Append a ring's first point when its last point differs, so every ring is closed."""
    return F.transform(
        rings,
        lambda r: F.when(
            F.size(r) > 0,
            F.when(
                F.try_element_at(r, F.lit(1)) == F.try_element_at(r, F.lit(-1)), r
            ).otherwise(F.concat(r, F.array(F.try_element_at(r, F.lit(1))))),
        ).otherwise(r),
    )


def rings_extent(rings: Column) -> dict[str, Column]:
    """Bounding-box expressions over all points of all rings."""
    pts = F.flatten(rings)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return {
        "min_x": F.array_min(xs),
        "max_x": F.array_max(xs),
        "min_y": F.array_min(ys),
        "max_y": F.array_max(ys),
    }


def ring_edges(rings: Column) -> Column:
    """All ring edges as ``struct<ax, ay, bx, by>``, consecutive points of closed rings."""

    def ring_edges(r: Column) -> Column:
        n = F.greatest(F.size(r) - 1, F.lit(0))
        return F.zip_with(
            F.slice(r, F.lit(1), n),
            F.slice(r, F.lit(2), n),
            lambda a, b: F.struct(
                a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")
            ),
        )

    return F.flatten(F.transform(rings, ring_edges))


def strictly_inside(rings: Column, px: Column, py: Column) -> Column:
    """True when (px, py) lies inside the polygon by the even-odd rule and on no edge."""
    return inside_by_edges(ring_edges(rings), px, py)


def inside_by_edges(edges: Column, px: Column, py: Column) -> Column:
    """The even-odd test over a precomputed edge list (see :func:`ring_edges`).

    For an edge a -> b, ``cross = (bx - ax)(py - ay) - (px - ax)(by - ay)``.
    The edge crosses the ray to the right of the point when the point's y lies
    between the end points (half-open) and ``cross > 0`` agrees with the edge
    going up; a zero cross product inside the edge's box means the point is on
    the edge.  No division, so horizontal edges are safe.  Most edges neither
    straddle the point's y nor end on it and need no product.
    """

    none, one, touching = F.lit(0).cast("long"), F.lit(1).cast("long"), F.lit(ON_EDGE).cast("long")

    def crossings(e: Column) -> Column:
        cross = (e["bx"] - e["ax"]) * (py - e["ay"]) - (px - e["ax"]) * (e["by"] - e["ay"])
        straddles = (e["ay"] > py) != (e["by"] > py)
        on_edge = (cross == 0) & (px >= F.least(e["ax"], e["bx"])) & (px <= F.greatest(e["ax"], e["bx"]))
        ends_level = F.greatest(e["ay"], e["by"]) == py
        return (
            F.when(straddles, F.when(on_edge, touching).when((cross > 0) == (e["by"] > e["ay"]), one).otherwise(none))
            .when(ends_level & on_edge, touching)
            .otherwise(none)
        )

    odd = lambda n: (n < touching) & (n % 2 == 1)
    return F.aggregate(edges, none, lambda n, e: n + crossings(e), odd)


def great_circle(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres between two places on a sphere, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def edge_distance(edge: Column, x: Column, y: Column) -> Column:
    """Flat distance in metres from (x, y) to the nearest point of an edge, its ends included."""
    dx, dy = (edge["bx"] - edge["ax"]) * METRES_PER_LON, (edge["by"] - edge["ay"]) * METRES_PER_LAT
    px, py = (x - edge["ax"]) * METRES_PER_LON, (y - edge["ay"]) * METRES_PER_LAT
    length = dx * dx + dy * dy
    # How far along the edge the nearest point lies, from 0 to 1.
    along = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (px * dx + py * dy) / length))).otherwise(0.0)
    return F.hypot(px - along * dx, py - along * dy)
