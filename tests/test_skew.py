"""A device holding a third of all rows: results stay exact and aggregation starts map-side."""

from __future__ import annotations

import contextlib
import io
import random

from pyspark.sql import functions as F

from apsight.operators.areas import area_rollup, area_vendor_count
from apsight.plans.georeference import georeference_rows
from apsight.settings import BoundingBox
from apsight.sources.blocks import BLOCKS_SCHEMA, census_block_layer

BOX = BoundingBox(lat_min=0.0, lat_max=10.0, lon_min=0.0, lon_max=10.0)


def _grid_blocks(spark, n=5):
    rows = []
    for i in range(n):
        for j in range(n):
            x0, y0 = float(i * 2), float(j * 2)
            ring = [(x0, y0), (x0, y0 + 2), (x0 + 2, y0 + 2), (x0 + 2, y0), (x0, y0)]
            bid = i * n + j + 1
            rows.append((bid, 1, "R", 1, "P", i, f"C{i}", 1, j, bid, [[{"x": x, "y": y} for x, y in ring]]))
    return spark.createDataFrame(rows, BLOCKS_SCHEMA)


def test_hot_device_counts_once_per_block(spark):
    rnd = random.Random(11)
    # Made-up observations: one mobile router ("AABBCC000001") is a third of the rows.
    rows = []
    for k in range(3000):
        hot = k % 3 == 0
        bssid = "AABBCC000001" if hot else f"{rnd.choice(['AABBCC', 'DDEEFF'])}{rnd.randint(0, 400):06d}"
        lat, lon = rnd.uniform(0.01, 9.99), rnd.uniform(0.01, 9.99)
        rows.append((2018, k, bssid, lat, lon))
    obs = spark.createDataFrame(rows, "snapshot int, id long, bssid string, lat double, lon double")
    lookup = spark.createDataFrame([("AABBCC", "Vendor A"), ("DDEEFF", "Vendor D")], "oui string, vendor string")
    layer, _ = census_block_layer(_grid_blocks(spark))
    georef = georeference_rows(obs, lookup, layer, BOX)

    counts = {(r.block_id, r.vendor): r.n_networks for r in area_vendor_count(georef).collect()}
    expected: dict = {}
    for _, _, bssid, lat, lon in rows:
        if lat % 2 == 0 or lon % 2 == 0:
            continue
        block = int(lon // 2) * 5 + int(lat // 2) + 1
        vendor = "Vendor A" if bssid.startswith("AABBCC") else "Vendor D"
        expected.setdefault((block, vendor), set()).add(bssid)
    assert counts == {k: len(v) for k, v in expected.items()}

    city = area_rollup(georef).filter(F.col("level") == "city").collect()
    all_a = {b for (_, v), s in expected.items() if v == "Vendor A" for b in s}
    assert {r.vendor: r.n_networks for r in city}["Vendor A"] == len(all_a)


def test_distinct_counts_aggregate_before_the_shuffle(spark):
    obs = spark.createDataFrame(
        [(2018, 1, "AABBCC000001", 1.0, 1.0)], "snapshot int, id long, bssid string, lat double, lon double"
    )
    lookup = spark.createDataFrame([("AABBCC", "Vendor A")], "oui string, vendor string")
    layer, _ = census_block_layer(_grid_blocks(spark))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        area_vendor_count(georeference_rows(obs, lookup, layer, BOX)).explain()
    plan = out.getvalue()
    # The first aggregate over the fact rows is partial (map-side), keyed with bssid.
    first_agg = plan[plan.rfind("HashAggregate"):]
    assert "bssid" in first_agg.split("\n")[0]
    assert "Window" not in plan
