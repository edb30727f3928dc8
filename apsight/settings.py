"""Defaults shared by the jobs: the city box, the tracked vendors and column names."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude/longitude box, in degrees."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# Santiago's bounding box: lat in [-33.65, -33.28], lon in [-70.81, -70.50].
CITY_BOX = BoundingBox(lat_min=-33.65, lat_max=-33.28, lon_min=-70.81, lon_max=-70.50)

# A hundredth of that box, in the city's centre.
CENTRE_BOX = BoundingBox(lat_min=-33.465, lat_max=-33.428, lon_min=-70.655, lon_max=-70.624)

# Coordinate reference label carried by points and polygons (no reprojection).
DEFAULT_CRS = "EPSG:4674"


@dataclass(frozen=True)
class TrackedVendor:
    """A vendor followed by the row-level features.

    ``name`` is matched exactly against the registry name.  ``stem`` names the
    flag and share columns (``q_<stem>``, ``p<year>_<stem>``); ``tagged_stem``
    names the year-tagged count flag (``q<year>_<tagged_stem>``), which keeps
    the historical spelling of the row-level feature tables.
    """

    name: str
    stem: str
    tagged_stem: str


# The three tracked vendors, spelled exactly as in the registry, with the
# column stems of the row-level feature tables.
TRACKED_VENDORS = (
    TrackedVendor("ARRIS Group, Inc.", "ARRIS_Group", "Arris_Group"),
    TrackedVendor("Cisco Systems, Inc", "Cisco_Systems_Inc", "Cisco_Systems_Inc"),
    TrackedVendor("Technicolor CH USA Inc.", "Technicolor", "Technicolor"),
)

# The vendor whose change the models predict.
FOCUS_VENDOR = "Cisco Systems, Inc"

# Snapshots compared by the change and difference jobs.
BEFORE = 2018
AFTER = 2019
