"""Operators on small tables built by the tests, including odd rows."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from apsight.functions.geometry import make_point
from apsight.operators import encoding, splits
from apsight.operators.row_features import (
    difference_columns,
    difference_table_columns,
    fill_nulls,
    snapshot_except,
    snapshot_features,
    union_by_name,
)
from apsight.operators.spatial import CELLS_ACROSS, point_in_polygon_join, polygon_cells, with_level
from apsight.operators.state import dump_state, merge_state, state_view
from apsight.sources.blocks import BLOCKS_SCHEMA, census_block_layer
from apsight.sources.registry import (
    registry_last_wins,
    registry_line_split,
    scan_vendor_csv,
    scan_vendor_registry,
    sink_vendor_csv,
    vendor_lookup,
)


def _square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [[(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]]


def _blocks(spark, shapes):
    rows = [
        (bid, 13, "R", 131, "P", 13101, f"C{bid % 2} ", 1, 1, bid, [[{"x": x, "y": y} for x, y in r] for r in rings] if rings else None)
        for bid, rings in shapes
    ]
    return spark.createDataFrame(rows, BLOCKS_SCHEMA)


def _points(spark, pts):
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "id long, x double, y double")
    return df.withColumn("point", make_point(F.col("x"), F.col("y")))


def test_block_layer_side_output_and_trim(spark):
    layer, rejected = census_block_layer(_blocks(spark, [(1, _square(0, 0, 1, 1)), (2, None), (3, [])]))
    assert [r.block_id for r in rejected.collect()] == [2, 3]
    row = layer.first()
    assert row.commune == "C1" and (row.min_x, row.max_x, row.min_y, row.max_y) == (0.0, 1.0, 0.0, 1.0)


@pytest.mark.parametrize("cell", [0.05, 0.3, 1.0, 7.0])
def test_spatial_join_independent_of_cell_size(spark, cell):
    shapes = [(1, _square(0, 0, 2, 2)), (2, _square(1, 1, 3, 3)), (3, _square(5, 5, 6, 6))]
    layer, _ = census_block_layer(_blocks(spark, shapes))
    pts = [(0.5, 0.5), (1.5, 1.5), (2.5, 2.5), (2.0, 1.0), (4.0, 4.0), (5.5, 5.5), (6.0, 5.5), (None, 1.0)]
    out = point_in_polygon_join(_points(spark, pts), layer, cell_size=cell, attributes=("block_id",))
    got = sorted((r.id, r.block_id) for r in out.collect())
    # (1.5, 1.5) lies in the overlap and matches both blocks; edge points match none.
    assert got == [(0, 1), (1, 1), (1, 2), (2, 2), (5, 3)]


def test_spatial_left_join_keeps_unmatched_once(spark):
    layer, _ = census_block_layer(_blocks(spark, [(1, _square(0, 0, 2, 2)), (2, _square(1, 1, 3, 3))]))
    out = point_in_polygon_join(_points(spark, [(1.5, 1.5), (9.0, 9.0)]), layer, how="left", attributes=("block_id",))
    got = sorted((r.id, r.block_id) for r in out.collect())
    assert got == [(0, 1), (0, 2), (1, None)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_polygon_covers_few_cells(spark, how):
    shapes = [(0, _square(0, 0, 1000, 1000)), *((i, _square(i, i, i + 1, i + 1)) for i in range(1, 20))]
    layer, _ = census_block_layer(_blocks(spark, shapes))
    cells = polygon_cells(with_level(layer, 0.5), 0.5).groupBy("block_id").count()
    assert max(r["count"] for r in cells.collect()) <= (CELLS_ACROSS + 1) ** 2
    points = _points(spark, [(5.5, 5.5), (500.0, 3.0), (-1.0, 5.0), (None, 1.0)])
    out = point_in_polygon_join(points, layer, how=how, attributes=("block_id",))
    lost = [(2, None), (3, None)] if how == "left" else []
    assert sorted(((r.id, r.block_id) for r in out.collect()), key=str) == [(0, 0), (0, 5), (1, 0), *lost]


def test_spatial_join_refuses_other_crs(spark):
    layer, _ = census_block_layer(_blocks(spark, [(1, _square(0, 0, 2, 2))]), crs="EPSG:4326")
    with pytest.raises(ValueError):
        point_in_polygon_join(_points(spark, [(1.0, 1.0)]), layer)


REGISTRY = [
    (1, "OUI/MA-L\t\tOrganization"),
    (2, "00-10-14   (hex)\t\tCisco Systems, Inc"),
    (3, "001014     (base 16)\t\tCisco Systems, Inc"),
    (4, "\t\t\t\t170 West Tasman Dr. base 16 street"),
    (5, "AABBCC     (base 16)\t\tJSC \"X\", Ltd\r"),
    (6, "AABBCC     (base 16)\t\tÉlectronique Générale  \t"),
    (7, "DDEEFF\t(base 16)\t\tName with (base 16) inside"),
    (8, ""),
]


def test_registry_split_and_last_wins(spark):
    lines = spark.createDataFrame(REGISTRY, "line_no long, line string")
    split = registry_line_split(scan_vendor_registry(lines))
    assert [tuple(r) for r in split.orderBy("line_no").collect()] == [
        (3, "001014", "Cisco Systems, Inc"),
        (5, "AABBCC", 'JSC "X", Ltd'),
        (6, "AABBCC", "Électronique Générale"),
        (7, "DDEEFF", "Name with (base 16) inside"),
    ]
    last = {r.oui: (r.vendor, r.line_no) for r in registry_last_wins(split).collect()}
    assert last["AABBCC"] == ("Électronique Générale", 6)


def test_registry_last_wins_ignores_partitioning(spark):
    lines = spark.createDataFrame(REGISTRY, "line_no long, line string")
    a = sorted(tuple(r) for r in vendor_lookup(lines.repartition(5)).collect())
    b = sorted(tuple(r) for r in vendor_lookup(lines.coalesce(1)).collect())
    assert a == b


def test_vendor_csv_round_trip(spark):
    lookup = spark.createDataFrame(
        [("AABBCC", 'JSC "X", Ltd'), ("001014", "Cisco Systems, Inc"), ("112233", "Ñandú, S.A."), ("", "")],
        "oui string, vendor string",
    )
    path = os.path.join(tempfile.mkdtemp(), "vendors")
    sink_vendor_csv(lookup, path)
    sink_vendor_csv(lookup, path)
    back = sorted(tuple(r) for r in scan_vendor_csv(spark, path).collect())
    assert back == sorted(tuple(r) for r in lookup.collect())


def test_minmax_scaling(spark):
    df = spark.createDataFrame([(0, 7, None), (1, 7, 2.0), (2, 7, 4.0)], "a long, b long, c double")
    out = encoding.minmax_scale(df, ["a", "b", "c"]).orderBy("a").collect()
    assert [r.a_Scaled for r in out] == [0.0, 0.5, 1.0]
    assert [r.b_Scaled for r in out] == [0.5, 0.5, 0.5]
    assert [r.c_Scaled for r in out] == [None, 0.0, 1.0]


def test_frequency_index_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("z",), ("z",), ("B",), (None,)], "v string")
    out = encoding.index_categories(df, {"v": "vi"})
    got = [(r.v, r.vi) for r in out.collect()]
    assert sorted(got, key=lambda t: (t[0] is None, t[0] or "")) == [
        ("B", 1.0), ("a", 2.0), ("b", 3.0), ("z", 0.0), ("z", 0.0), (None, None)
    ]


def test_frequency_index_matches_brute_force_across_partitions(spark):
    import random

    rnd = random.Random(3)
    values = [f"v{rnd.randint(0, 400)}" for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(7)
    got = {r.v: r.vi for r in encoding.frequency_index(df, "v", "vi").collect()}
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    expected = {v: float(i) for i, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v)))}
    assert got == expected


def test_hash_splits_are_stable_and_balanced(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    a = splits.three_way_split(df, ["k"], (0.6, 0.2, 0.2), seed=0)
    b = splits.three_way_split(df.repartition(11), ["k"], (0.6, 0.2, 0.2), seed=0)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    frac = {r.split: r["count"] / 20000 for r in a.groupBy("split").count().collect()}
    assert abs(frac["train"] - 0.6) < 0.02 and abs(frac["test"] - 0.2) < 0.02


def test_state_merge_is_idempotent_and_order_free(spark):
    schema = "snapshot int, id long, bssid string, lat double, lon double"
    d17 = spark.createDataFrame([(2017, 5, "A", -33.1, -70.1), (2017, 6, "B", -33.2, -70.2), (2017, 1, None, 0.0, 0.0)], schema)
    d18 = spark.createDataFrame([(2018, 4, "A", -33.3, -70.3), (2018, 4, "A", -33.4, -70.0), (2018, 4, "A", -33.4, -70.5)], schema)

    def run(order):
        state = None
        for d in order:
            state = merge_state(state, dump_state(d))
        return sorted(tuple(r) for r in state_view(state).collect())

    once = run([d17, d18])
    assert once == [("A", 2017, 2018, 2, 4, -33.4, -70.5), ("B", 2017, 2017, 1, 6, -33.2, -70.2)]
    assert run([d17, d18, d18]) == once
    assert run([d18, d17]) == once


def _georef_rows(spark, rows):
    schema = (
        "id long, oui string, nic string, vendor string, block_id long, commune string, "
        "zone long, block long, wkt string"
    )
    return spark.createDataFrame(
        [(i, "O", "N", v, 1, "C", 1, 1, f"POINT ({i} 0)") for i, v in rows], schema
    )


CISCO, ARRIS, TECH = "Cisco Systems, Inc", "ARRIS Group, Inc.", "Technicolor CH USA Inc."


@pytest.mark.parametrize("as_coded", [True, False])
def test_hand_traced_row_differences(spark, as_coded):
    """Two snapshots of one block traced by hand (vendors: Cisco, ARRIS, Technicolor, other)."""
    before = snapshot_features(_georef_rows(spark, [(1, CISCO), (2, ARRIS), (3, "Other"), (4, CISCO)]), 2018)
    after = snapshot_features(
        _georef_rows(spark, [(1, CISCO), (2, ARRIS), (3, "Other"), (5, CISCO), (6, TECH), (7, "Other"), (8, "Other")]),
        2019,
    )
    new = snapshot_except(after, before)
    assert sorted(r.id for r in new.collect()) == [1, 2, 5, 6, 7, 8]
    stacked = fill_nulls(union_by_name(new, before, 2019, 2018))
    out = difference_columns(stacked, 2018, 2019, as_coded).select(*difference_table_columns(2018, 2019))
    rows = {(r.side, r.id): r for r in out.collect()}
    assert len(rows) == 10
    a19, d18 = rows[(2019, 1)], rows[(2018, 4)]
    assert (a19.q2019_Cisco_Systems_Inc, a19.p2019_Cisco_Systems_Inc, a19.difq_Cisco_Systems_Inc) == (1, 0.25, 1.0)
    assert (d18.q2019_Cisco_Systems_Inc, d18.q2018_Cisco_Systems_Inc, d18.difq_Cisco_Systems_Inc) == (1, 1, 0.0)
    assert d18.p2018_Cisco_Systems_Inc == pytest.approx(1 / 3)
    expected = -0.75 if as_coded else 0.25 - 1 / 3
    assert d18.difp_Cisco_Systems_Inc == pytest.approx(expected)
    assert rows[(2019, 7)].difq_Cisco_Systems_Inc == 0.0


def test_preview_is_ordered_top_k(spark):
    from apsight.operators.preview import preview

    df = spark.range(1000).repartition(7).withColumnRenamed("id", "k")
    assert [r.k for r in preview(df, ["k"], 5).collect()] == [0, 1, 2, 3, 4]


def test_scaling_agrees_with_spark_ml(spark):
    from pyspark.ml.feature import MinMaxScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = [(float(i % 7) * 1.5 - 3, float(i % 5)) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, b double")
    ours = encoding.minmax_scale(df, ["a", "b"]).select("a_Scaled", "b_Scaled").collect()
    vec = VectorAssembler(inputCols=["a", "b"], outputCol="v").transform(df)
    ml = MinMaxScaler(inputCol="v", outputCol="s").fit(vec).transform(vec)
    theirs = ml.select(vector_to_array("s").alias("s")).collect()
    for o, t in zip(ours, theirs):
        assert o.a_Scaled == pytest.approx(t.s[0]) and o.b_Scaled == pytest.approx(t.s[1])


def test_indexing_agrees_with_spark_ml(spark):
    from pyspark.ml.feature import StringIndexer

    values = ["b", "a", "z", "z", "B", "q", "q", "a", "Ω", "é"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    ours = {r.v: r.vi for r in encoding.index_categories(df, {"v": "vi"}).collect()}
    ml = StringIndexer(inputCol="v", outputCol="vi", stringOrderType="frequencyDesc").fit(df).transform(df)
    assert ours == {r.v: r.vi for r in ml.collect()}


def test_registry_text_lines_numbered_in_file_order(spark, tmp_path):
    from apsight.sources.registry import read_registry_text

    # Made-up registry text with tabs, a carriage return and repeated prefixes.
    lines = []
    for i in range(3000):
        lines.append(f"{i % 700:06X}     (base 16)\t\tVendor {i}" + ("\r" if i % 97 == 0 else ""))
        lines.append(f"\t\t\t\tStreet {i}")
        lines.append("")
    path = tmp_path / "oui.txt"
    path.write_text("\n".join(lines) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    # The file is read in many splits, so numbering has to follow file order across them.
    assert session.read.option("lineSep", "\n").text(str(path)).rdd.getNumPartitions() > 1
    df = read_registry_text(session, str(path))
    got = [(r.line_no, r.line) for r in df.orderBy("line_no").collect()]
    assert got == list(enumerate(lines, start=1))
    last = {r.oui: r.vendor for r in vendor_lookup(df).collect()}
    assert last["000000"] == "Vendor 2800"
