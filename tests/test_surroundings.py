"""Neighbour, region, overlap, share and storage jobs against plain versions on the smallest dataset."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from apsight.functions.geometry import METRES_PER_LAT, METRES_PER_LON
from apsight.operators import shares
from apsight.operators.areas import mobile_networks
from apsight.operators.neighbors import area_centres, areas_within, nearest_areas, nearest_edge_join
from apsight.operators.regions import connected
from apsight.plans import area_model, areas, ingest
from apsight.plans.georeference import georeference
from apsight.plans.inputs import Dataset
from apsight.settings import CENTRE_BOX, FOCUS_VENDOR
from apsight.sources.by_place import read_box, store_by_place

PAIRS = ((2017, 2018), (2018, 2019), (2017, 2019))


@pytest.fixture(scope="module")
def rows(spark, small):
    """Distinct (snapshot, bssid, vendor, commune_code, zone, block_id) of the georeferenced rows."""
    found = georeference(Dataset(spark, small))
    return found.select("snapshot", "bssid", "vendor", "commune_code", "zone", "block_id").distinct().collect()


@pytest.fixture(scope="module")
def layer(spark, small):
    return Dataset(spark, small).layer()


def plan_of(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_networks_are_not_copied_for_every_level(spark, small):
    copies = [line for line in plan_of(areas.area_rollup(spark, small)).splitlines() if "Expand" in line]
    assert copies and not any("bssid" in line for line in copies)


def test_blocks_are_counted_in_all_shuffle_partitions(spark, small):
    moved = [line for line in plan_of(areas.area_rollup(spark, small)).splitlines() if "Repartition" in line]
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    assert any("vendor" in line and "bssid" not in line and line.endswith(f", {parts}") for line in moved)


def test_changes_between_dumps_come_from_one_table_of_counts(spark, small):
    plan = plan_of(areas.vendor_change_between_dumps(spark, small))
    assert "Union" not in plan.split("Expand")[0] and "Generate inline" in plan


def test_networks_of_one_block_are_counted_before_neighbors_are_told(spark, small):
    told = plan_of(areas.area_neighbor_features(spark, small)).split("Join", 1)
    assert "bssid" not in told[0] and "count(1)" in told[1]


def haversine(a, b):
    (y1, x1), (y2, x2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1.0, h)))


def areas_of(r):
    """The row's area at every level, as (level, commune, zone, block)."""
    c, z, b = r.commune_code, r.zone, r.block_id
    return [("city", None, None, None), ("commune", c, None, None), ("zone", c, z, None), ("block", c, z, b)]


@pytest.mark.parametrize("k", [1, 8, 10_000])
def test_nearest_areas_equal_all_pairs(spark, layer, k):
    centres = {r.block_id: (r.lat, r.lon) for r in area_centres(layer).collect()}
    if k > 8:
        centres = dict(sorted(centres.items())[:40])
        layer = layer.filter(F.col("block_id").isin(*centres))
    expected = {
        a: [b for _, b in sorted((haversine(centres[a], centres[b]), b) for b in centres if b != a)[:k]] for a in centres
    }
    found = {r.block_id: r.neighbors for r in nearest_areas(layer, k).collect()}
    assert found.keys() == expected.keys()
    for a, near in found.items():
        # Mirrored blocks may differ in the last bits only.
        assert [round(haversine(centres[a], centres[b]), 5) for b in near] == [round(haversine(centres[a], centres[b]), 5) for b in expected[a]]


def test_no_areas_have_no_neighbors(layer):
    assert nearest_areas(layer.limit(0)).collect() == []
    assert nearest_areas(layer.limit(1)).collect()[0].neighbors == []


def test_neighbor_features_count_networks_around_a_block(spark, small, layer, rows):
    near = {r.block_id: set(r.neighbors) for r in nearest_areas(layer).collect()}
    found = areas.area_neighbor_features(spark, small).collect()
    assert {(r.snapshot, r.block_id) for r in found} == {(r.snapshot, r.block_id) for r in rows}
    for f in found[::5]:
        around = [r for r in rows if r.snapshot == f.snapshot and r.block_id in near[f.block_id]]
        focus = [r for r in around if r.vendor == FOCUS_VENDOR]
        assert f.neighbor_networks == len({r.bssid for r in around}) and f.neighbor_focus == len({r.bssid for r in focus})
        assert f.n_focus_neighbors == len({r.block_id for r in focus})
        assert f.neighbor_focus_share == (f.neighbor_focus / f.neighbor_networks if around else None)


def test_mobile_networks_span_a_known_distance(spark):
    """One degree of latitude is 6,371,000 * pi / 180 metres."""
    seen = [(2018, "A", -33.0, -70.0), (2018, "A", -33.0, -70.0), (2018, "A", -34.0, -70.0), (2019, "A", -33.0, -70.0)]
    seen += [(2018, "B", -33.0, -70.0), (2018, "B", -33.0, -70.01), (2018, None, 0.0, 0.0), (2018, None, 9.0, 0.0)]
    found = mobile_networks(spark.createDataFrame(seen, "snapshot int, bssid string, lat double, lon double")).collect()
    assert [(r.snapshot, r.bssid, r.n_rows, r.n_positions) for r in found] == [(2018, "A", 3, 2)]
    assert math.isclose(found[0].span_m, 6_371_000 * math.pi / 180)


def plain_edge_distance(x, y, a, b):
    dx, dy = (b["x"] - a["x"]) * METRES_PER_LON, (b["y"] - a["y"]) * METRES_PER_LAT
    px, py = (x - a["x"]) * METRES_PER_LON, (y - a["y"]) * METRES_PER_LAT
    t = 0 if dx == dy == 0 else max(0, min(1, (px * dx + py * dy) / (dx * dx + dy * dy)))
    return math.hypot(px - t * dx, py - t * dy)


def test_nearest_edges_equal_all_pairs(spark, small, layer):
    blocks = layer.select("block_id", "rings").collect()
    edges = [(r.block_id, a, b) for r in blocks for ring in r.rings for a, b in zip(ring, ring[1:])]
    found = ingest.nearest_block_join(spark, small).collect()
    outside = ingest.unmatched_observations(spark, small).filter("reason = 'outside_blocks'").count()
    assert len(found) == outside and any(r.block_id for r in found) and any(r.block_id is None for r in found)
    for r in found[::7]:
        near = sorted((plain_edge_distance(r.lon, r.lat, a, b), block) for block, a, b in edges)
        least = near[0][0]
        if least > 50:
            assert (r.block_id, r.distance_m) == (None, None)
        else:
            assert r.block_id == min(block for d, block in near if d <= least + 0.001)
            assert math.isclose(r.distance_m, least if least >= 0.001 else 0.0, abs_tol=1e-6)


def test_a_corner_is_at_distance_zero(spark, layer):
    corner = layer.select(F.col("rings")[0][0].alias("p")).first().p
    found = nearest_edge_join(spark.createDataFrame([(corner["y"], corner["x"]), (0.0, 0.0)], "lat double, lon double"), layer, 50.0)
    assert {r.distance_m for r in found.collect()} == {0.0, None}


def box_gap(a, b):
    side = lambda axis, unit: max(0.0, a[f"min_{axis}"] - b[f"max_{axis}"], b[f"min_{axis}"] - a[f"max_{axis}"]) * unit
    return math.hypot(side("x", METRES_PER_LON), side("y", METRES_PER_LAT))


@pytest.fixture(scope="module")
def boxes(layer):
    return {r.block_id: r for r in layer.select("block_id", "min_x", "max_x", "min_y", "max_y").collect()}


@pytest.mark.parametrize("metres", [0.0, 200.0, 1500.0])
def test_close_boxes_equal_all_pairs(layer, boxes, metres):
    frame = layer.select("block_id", "min_x", "max_x", "min_y", "max_y")
    found = {(r.a, r.b) for r in areas_within(frame, frame, metres).collect()}
    assert found == {(a, b) for a, b in product(boxes, boxes) if a != b and box_gap(boxes[a], boxes[b]) <= metres}


def test_a_long_chain_is_one_region(spark):
    chain = [("v", i, i + 1) for i in range(60)] + [("w", 5, 6)]
    links = spark.createDataFrame([x for v, a, b in chain for x in ((v, a, b), (v, b, a))], "vendor string, a long, b long")
    nodes = spark.createDataFrame([("v", i) for i in range(62)] + [("w", i) for i in (5, 6, 7)], "vendor string, block_id long")
    found = {(r.vendor, r.block_id): r.region_id for r in connected(nodes, links, ["vendor"]).collect()}
    assert found == {("v", i): 0 if i < 61 else 61 for i in range(62)} | {("w", 5): 5, ("w", 6): 5, ("w", 7): 7}


def test_the_estimated_size_of_regions_stays_a_short_number(spark):
    links = spark.range(200).selectExpr("'v' AS vendor", "id AS a", "id + 1 AS b")
    links = links.union(links.select("vendor", "b", "a"))
    found = connected(spark.range(201).selectExpr("'v' AS vendor", "id AS block_id"), links, ["vendor"])
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 256
    assert found.filter("region_id != 0").isEmpty()


def test_regions_equal_a_graph_search(spark, small, rows, boxes):
    networks = defaultdict(set)
    for r in rows:
        for key in ((r.snapshot, None, "city"), (r.snapshot, r.vendor, "city"), (r.snapshot, None, r.block_id), (r.snapshot, r.vendor, r.block_id)):
            networks[key].add(r.bssid)
    expected = set()
    for snapshot, vendor in product((2017, 2018, 2019), areas.TRACKED):
        size = lambda v, area: len(networks.get((snapshot, v, area), ()))
        blocks = {r.block_id for r in rows if r.snapshot == snapshot}
        strong = {b for b in blocks if 2 * size(vendor, b) * size(None, "city") > 3 * size(vendor, "city") * size(None, b)}
        while strong:
            region, reached = set(), {min(strong)}
            while reached:
                region |= reached
                reached = {b for b in strong - region if any(box_gap(boxes[a], boxes[b]) <= 200 for a in reached)}
            strong -= region
            found = set().union(*(networks[snapshot, vendor, b] for b in region))
            expected |= {(snapshot, vendor, b, min(region), len(region), len(found)) for b in region}
    assert {tuple(r) for r in areas.vendor_regions(spark, small).collect()} == expected


def test_buffer_keeps_training_blocks_away(spark, small, boxes):
    before = {r.block_id: r.split for r in area_model.commune_holdout_split(spark, small).collect()}
    held = [b for b, s in before.items() if s != "train"]
    expected = {
        b: "buffer" if s == "train" and any(box_gap(boxes[b], boxes[h]) <= 500 for h in held) else s for b, s in before.items()
    }
    assert {r.block_id: r.split for r in area_model.buffered_holdout_split(spark, small).collect()} == expected
    assert "buffer" in expected.values()


def test_changes_between_all_dumps(spark, small, rows):
    networks = defaultdict(set)
    for r in rows:
        for area in areas_of(r):
            networks[r.snapshot, area, r.vendor].add(r.bssid)
            networks[r.snapshot, area, None].add(r.bssid)
    size = lambda *key: len(networks.get(key, ()))
    expected = {}
    for (b, a), (_, area, vendor) in product(PAIRS, list(networks)):
        n = size(b, area, vendor), size(a, area, vendor)
        if vendor is not None and any(n):
            expected[b, a, *area, vendor] = (*n, size(b, area, None), size(a, area, None))
    found = areas.vendor_change_between_dumps(spark, small).collect()
    assert {tuple(r)[:7]: tuple(r)[7:11] for r in found} == expected and len(found) == len(expected)
    for r in found:
        assert r.count_change == r.n_after - r.n_before
        assert r.share_after == (r.n_after / r.total_after if r.total_after else None)


def test_overlaps_of_small_areas_are_exact(spark, small, rows):
    networks = defaultdict(set)
    for r in rows:
        for area in areas_of(r):
            networks[r.snapshot, area].add(r.bssid)
    expected = {}
    for (b, a), (_, area) in product(PAIRS, list(networks)):
        old, new = networks.get((b, area), set()), networks.get((a, area), set())
        if old | new:
            expected[b, a, *area] = tuple(map(float, (len(old), len(new), len(old & new), len(new - old), len(old - new))))
    assert {tuple(r)[:6]: tuple(r)[6:] for r in areas.network_overlap_estimates(spark, small).collect()} == expected


def test_chance_of_split_equals_the_exact_count():
    for total_new, total_gone, drawn in ((4, 6, 5), (1, 9, 3), (7, 0, 2), (12, 12, 12)):
        weight = {k: math.comb(total_new, k) * math.comb(total_gone, drawn - k) for k in range(drawn + 1) if k <= total_new and drawn - k <= total_gone}
        for k in weight:
            low, high = sum(w for i, w in weight.items() if i <= k), sum(w for i, w in weight.items() if i >= k)
            assert math.isclose(shares.chance_of_split(k, drawn, total_new, total_gone), min(1, 2 * min(low, high) / sum(weight.values())))


@pytest.mark.parametrize("together", [1_000_000, 3])
def test_adjusted_chances_equal_their_definition(spark, monkeypatch, together):
    monkeypatch.setattr(shares, "RANKED_TOGETHER", together)
    values = [0.001, 0.2, 0.2, 0.03, 0.01, 0.011, 0.012, 1.0, 0.5, 0.04, 0.2]
    found = shares.adjusted_chances(spark.createDataFrame([(i, p) for i, p in enumerate(values)], "i int, p_value double"))
    for r in found.collect():
        least = min(p * len(values) / sum(q <= p for q in values) for p in values if p >= r.p_value)
        assert math.isclose(r.adjusted_p, least)
    assert found.count() == len(values)


def test_significant_changes_count_gone_and_new_networks(spark, small, rows):
    seen = defaultdict(set)
    for r in rows:
        seen[r.commune_code, r.zone, r.vendor, r.bssid].add(r.snapshot)
    gone, new = defaultdict(int), defaultdict(int)
    for (c, z, v, _), when in seen.items():
        when &= {2018, 2019}
        for counts, year in ((gone, 2018), (new, 2019)):
            if when == {year}:
                counts[c, z, v] += 1
                counts[c, z] += 1
    found = {tuple(r)[:3]: tuple(r)[3:7] for r in areas.significant_vendor_changes(spark, small).collect()}
    assert found == {k: (gone[k], new[k], gone[k[:2]], new[k[:2]]) for k in [*gone, *new] if len(k) == 3}


def test_smoothed_shares_equal_a_plain_version(spark, small, rows):
    networks = defaultdict(set)
    for r in rows:
        for area in areas_of(r):
            networks[r.snapshot, area, r.vendor].add(r.bssid)
            networks[r.snapshot, area, None].add(r.bssid)
    found = {(r.snapshot, r.block_id, r.vendor): r for r in areas.smoothed_vendor_shares(spark, small).collect()}
    n_rows = 0
    for snapshot, vendor in product((2017, 2018, 2019), areas.TRACKED):
        size = lambda area, v: len(networks.get((snapshot, area, v), ()))
        city = ("city", None, None, None)
        smoothed = {city: size(city, vendor) / size(city, None)}
        for level, depth in (("commune", 1), ("zone", 2), ("block", 3)):
            here = [a for s, a, v in networks if s == snapshot and v is None and a[0] == level]
            parent = lambda a: (("city", "commune", "zone")[depth - 1], *a[1:depth], *[None] * (4 - depth))
            spread = chance = 0.0
            for a in here:
                n, total, m = size(a, vendor), size(a, None), smoothed[parent(a)]
                spread += total * (n / total - m) ** 2 - m * (1 - m)
                chance += m * (1 - m) * (total - 1)
            weight = max(0.0, min(1.0, spread / chance)) if chance else 0.0
            for a in here:
                smoothed[a] = (weight * size(a, vendor) + (1 - weight) * smoothed[parent(a)]) / (weight * size(a, None) + 1 - weight)
        for a in here:
            r = found[snapshot, a[3], vendor]
            n_rows += 1
            assert (r.n_networks, r.n_area) == (size(a, vendor), size(a, None))
            assert math.isclose(r.zone_share, smoothed[parent(a)], abs_tol=1e-12) and math.isclose(r.smoothed_share, smoothed[a], abs_tol=1e-12)
    assert n_rows == len(found)


def test_box_is_read_from_few_row_groups(spark, medium, tmp_path):
    """The table is repeated for the test, so that small row groups hold enough rows."""
    import pyarrow.parquet as pq

    table = ingest.bbox_filter(spark, medium)
    many = table.withColumn("id", F.explode(F.sequence(F.lit(1), F.lit(12))))
    store_by_place(many, str(tmp_path / "t"), row_group_bytes=100_000)
    groups = [g for f in (tmp_path / "t").glob("*.parquet") for g in [pq.read_metadata(f).row_group(i) for i in range(pq.read_metadata(f).num_row_groups)]]
    box, kept = CENTRE_BOX, 0
    for g in groups:
        stats = {c.path_in_schema: c.statistics for c in map(g.column, range(g.num_columns))}
        kept += stats["lat"].max >= box.lat_min and stats["lat"].min <= box.lat_max and stats["lon"].max >= box.lon_min and stats["lon"].min <= box.lon_max
    assert len(groups) >= 100 and kept < len(groups) / 10
    found = read_box(spark.read.parquet(str(tmp_path / "t")), box)
    assert found.count() == read_box(many, box).count() > 0


def test_stored_box_equals_the_filter(spark, medium):
    expected = read_box(ingest.bbox_filter(spark, medium), CENTRE_BOX)
    found = ingest.stored_box_query(spark, medium)
    assert found.columns == expected.columns and found.count() == expected.count() > 0
    assert found.exceptAll(expected).isEmpty()
