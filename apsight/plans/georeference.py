"""Georeferencing: box filter, MAC split, vendor join and point-in-polygon join.

One lazy Spark plan instead of a single-machine spatial join: typed observations are clipped to the city box, split into
prefix and device part, joined to the vendor lookup (broadcast) and to the
census blocks (grid equi-join plus exact test).  No fact row leaves the
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apsight.functions.geometry import make_point, point_wkt
from apsight.operators.spatial import point_in_polygon_join
from apsight.operators.vendors import split_mac, vendor_join
from apsight.plans.inputs import Dataset
from apsight.settings import CITY_BOX, DEFAULT_CRS, BoundingBox
from apsight.sources.dumps import bbox_filter, snapshot_ingest

GEOREFERENCE_COLUMNS = (
    "snapshot", "id", "bssid", "lat", "lon", "oui", "nic", "vendor",
    "block_id", "commune", "zone", "block", "wkt",
)


def georeference_rows(
    observations: DataFrame,
    lookup: DataFrame,
    layer: DataFrame,
    box: BoundingBox = CITY_BOX,
    crs: str = DEFAULT_CRS,
    cell_size: float | None = None,
) -> DataFrame:
    """Attach vendor and containing census block(s) to typed observations.

    Keeps every column of ``observations`` and adds ``oui``, ``nic``,
    ``vendor``, ``block_id``, ``commune``, ``commune_code``, ``zone``,
    ``block`` and ``wkt``.  Both joins are inner: unknown prefixes and points
    outside every block drop out; a point in two blocks yields two rows.
    """
    in_city = split_mac(bbox_filter(observations, box))
    layer = layer.filter(
        (F.col("max_x") >= box.lon_min) & (F.col("min_x") <= box.lon_max)
        & (F.col("max_y") >= box.lat_min) & (F.col("min_y") <= box.lat_max)
    )
    with_vendor = vendor_join(in_city, lookup)
    pointed = with_vendor.withColumn("point", make_point(F.col("lon"), F.col("lat"), crs))
    placed = point_in_polygon_join(pointed, layer, "point", "inner", cell_size)
    return placed.drop("point").withColumn("wkt", point_wkt(F.col("lon"), F.col("lat")))


def georeference(ds: Dataset, snapshots: tuple[int, ...] | None = None) -> DataFrame:
    """Georeferenced rows of the dataset's dumps, repeated rows kept."""
    observations, _ = snapshot_ingest(ds.spark, ds.dumps(snapshots))
    return georeference_rows(observations, ds.lookup(), ds.layer())
