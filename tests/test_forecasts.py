"""The block map, the parameter search and the forecast of networks that will be gone."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql import functions as F
from apsight.plans import areas
from apsight.plans.georeference import georeference
from apsight.plans.inputs import Dataset


def square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


def turn(ring):
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:]))


def test_block_map(spark, small, tmp_path):
    rows = areas.block_map_export(spark, small, str(tmp_path / "map")).collect()
    layer = {r.block_id: r for r in Dataset(spark, small).layer().collect()}
    assert {r.block_id for r in rows} == layer.keys() and len(rows) == len(layer)
    cisco = georeference(Dataset(spark, small), (2018, 2019)).filter("vendor = 'Cisco Systems, Inc'")
    counts = {(r.block_id, r.snapshot): r.n for r in cisco.groupBy("block_id", "snapshot").agg(F.countDistinct("bssid").alias("n")).collect()}
    for r in rows:
        assert (r.count_2018, r.count_2019) == (counts.get((r.block_id, 2018), 0), counts.get((r.block_id, 2019), 0))
        assert r.count_change == r.count_2019 - r.count_2018
        points = {tuple(p) for part in json.loads(r.geometry)["coordinates"] for ring in part for p in ring}
        assert points == {(p.x, p.y) for ring in layer[r.block_id].rings for p in ring}
    features = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "map")).collect()]
    assert {f["properties"]["block_id"] for f in features} == layer.keys() and {f["type"] for f in features} == {"Feature"}


@pytest.fixture(scope="module")
def board(spark):
    draw = random.Random(3)
    rows = [([draw.random(), draw.random()], draw.choice(["train", "train", "validation", "test"])) for _ in range(400)]
    rows = [(f, float(f[0] + draw.random() / 3 > 0.6), s) for f, s in rows]
    return spark.createDataFrame(rows, "features array<double>, label double, split string").checkpoint()
