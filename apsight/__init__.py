"""Distributed analytics over geolocated Wi-Fi access-point snapshots.

The package loads yearly access-point dumps, resolves each device's vendor from
its MAC prefix, places it in census blocks with a grid-indexed point-in-polygon
join, derives vendor counts, shares and changes at every area level, and turns
them into training tables for gradient-boosted trees.  Every step is a
DataFrame or Spark ML operation that runs on the executors.
"""

__version__ = "0.1.0"
