"""Area operators on a few georeferenced rows made up for the tests, with results worked out by hand."""

from __future__ import annotations

import math

import pytest
from apsight.operators import areas as ops

CISCO, ARRIS, TECH, OTHER = "Cisco Systems, Inc", "ARRIS Group, Inc.", "Technicolor CH USA Inc.", "Other"
# snapshot, bssid, vendor, block; the first digit of a block is its commune and zone.
ROWS = [
    (2018, "a", CISCO, 11), (2018, "a", CISCO, 11), (2018, "b", ARRIS, 11), (2018, "c", OTHER, 12), (2018, "d", CISCO, 21),
    (2019, "a", CISCO, 12), (2019, "b", ARRIS, 11), (2019, "e", CISCO, 11), (2019, "f", OTHER, 21),
]
PLACES = {"a": (0.0, 0.0), "b": (2.0, 4.0)}


@pytest.fixture(scope="module")
def georef(spark):
    rows = [
        (s, m, v, v[:3], b, f"C{b // 10}", b // 10, b // 10, b, *PLACES.get(m, (1.0, 1.0)))
        for s, m, v, b in ROWS
    ]
    schema = (
        "snapshot int, bssid string, vendor string, oui string, block_id long, commune string, "
        "commune_code long, zone long, block long, lat double, lon double"
    )
    return spark.createDataFrame(rows, schema)


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_commune_vendor_change(georef):
    got = _rows(
        ops.commune_vendor_change(georef), "commune_code", "vendor", "count_2018", "count_2019",
        "total_2018", "total_2019", "share_2018", "share_2019", "count_change", "share_change",
    )
    assert got == [
        (1, ARRIS, 1, 1, 3, 3, 1 / 3, 1 / 3, 0, 0.0),
        (1, CISCO, 1, 2, 3, 3, 1 / 3, 2 / 3, 1, 1 / 3),
        (1, TECH, 0, 0, 3, 3, 0.0, 0.0, 0, 0.0),
        (2, ARRIS, 0, 0, 1, 1, 0.0, 0.0, 0, 0.0),
        (2, CISCO, 1, 0, 1, 1, 1.0, 0.0, -1, -1.0),
        (2, TECH, 0, 0, 1, 1, 0.0, 0.0, 0, 0.0),
    ]


def test_zone_share_change(georef):
    got = _rows(ops.area_share_change(georef), "zone", "vendor", "n_before", "n_after", "total_before", "total_after", "share_change")
    assert got == [
        (1, ARRIS, 1, 1, 3, 3, 0.0), (1, CISCO, 1, 2, 3, 3, 1 / 3), (1, OTHER, 1, 0, 3, 3, -1 / 3),
        (2, CISCO, 1, 0, 1, 1, -1.0), (2, OTHER, 0, 1, 1, 1, 1.0),
    ]


def test_top_vendor_ties_go_by_name(georef):
    got = _rows(ops.top_vendors_per_area(georef, ["commune_code"], 1), "snapshot", "commune_code", "rank", "vendor", "n_networks", "share")
    assert got == [
        (2018, 1, 1, ARRIS, 1, 1 / 3), (2018, 2, 1, CISCO, 1, 1.0), (2019, 1, 1, CISCO, 2, 2 / 3), (2019, 2, 1, OTHER, 1, 1.0),
    ]


def test_moved_devices(georef):
    assert _rows(ops.moved_devices(georef), "bssid", "vendor", "blocks_2018", "blocks_2019") == [("a", CISCO, [11], [12])]
