"""Observations stored by place, so that a query for a small box skips most of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apsight.functions.coords import in_box
from apsight.settings import CITY_BOX, BoundingBox

# The box is cut into 2**16 rows and columns.
BITS = 16
ROW_GROUP_BYTES = 16 << 20


def _spread(value: Column) -> Column:
    """The bits of a 16-bit number with a gap before each."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask).cast("long"))
    return value


def place_key(lat: Column, lon: Column, box: BoundingBox = CITY_BOX) -> Column:
    """A number that is close for places near each other (Z-order), and -1 outside the box."""
    step = lambda v, low, high: F.least(F.floor((v - low) / (high - low) * 2**BITS), F.lit(2**BITS - 1)).cast("long")
    key = _spread(step(lat, box.lat_min, box.lat_max)) * 2 + _spread(step(lon, box.lon_min, box.lon_max))
    return F.when(in_box(lat, lon, box), key).otherwise(F.lit(-1))


def store_by_place(observations: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write observations in the order of :func:`place_key` to a new folder.

    Each row group then covers a small part of the map, and its statistics let readers skip it.
    Rows with equal places may be dealt over several files.
    """
    keyed = observations.withColumn("__place", place_key(F.col("lat"), F.col("lon")))
    # The second key splits a place that holds a large part of all rows.
    order = ["__place", F.xxhash64("snapshot", "id", "bssid", "updated")]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions("__place").drop("__place")
    ordered.write.option("parquet.block.size", row_group_bytes).parquet(path)


def read_box(stored: DataFrame, box: BoundingBox) -> DataFrame:
    """The stored observations inside a box, edges included."""
    return stored.filter(in_box(F.col("lat"), F.col("lon"), box))
