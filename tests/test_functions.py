"""Column expressions and small operators, on rows built by the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from apsight.functions.coords import parse_decimal
from apsight.functions.geometry import close_rings, point_wkt, strictly_inside
from apsight.functions.mac import mac_prefix, mac_suffix
from apsight.functions.rounding import round_half_up
from apsight.sources.dumps import bbox_filter, validate_coordinates


def test_mac_split_keeps_text_as_stored(spark):
    df = spark.createDataFrame(
        [("0000CA112233",), ("CA112233",), ("ABC",), (None,), ("aa:bb:cc:dd:ee:ff",)], "bssid string"
    )
    rows = df.select(mac_prefix(F.col("bssid")).alias("o"), mac_suffix(F.col("bssid")).alias("n")).collect()
    assert [tuple(r) for r in rows] == [
        ("0000CA", "112233"),
        ("CA", "33"),
        ("", ""),
        (None, None),
        ("aa:bb:cc:dd", "cc:dd:ee:ff"),
    ]


def test_coordinate_validation(spark):
    values = ["-33.45", " -33.45 ", "-33,45", "NaN", "null", "-", "0", "s/n", "-33.4.5", "?", "", "   ", None, "1e-3", "+5."]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()]
    assert got == [-33.45, -33.45, None, None, None, None, 0.0, None, None, None, None, None, None, 0.001, 5.0]


def test_point_wkt_rounds_shortest_decimal_half_up(spark):
    df = spark.createDataFrame([(-70.6480145, -33.5), (-70.5, -33.28)], "x double, y double")
    got = [r[0] for r in df.select(point_wkt(F.col("x"), F.col("y"))).collect()]
    assert got == ["POINT (-70.648015 -33.500000)", "POINT (-70.500000 -33.280000)"]


def test_round_half_up(spark):
    df = spark.createDataFrame([(0.03125,), (0.00015,), (0.00025,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up(F.col("x"), 4)).collect()]
    # floor(x * 10^4 + 0.5) / 10^4 on the binary value: 0.00015 is just below the tie.
    assert got == [0.0313, 0.0001, 0.0003, None]


SQUARE_WITH_HOLE = [
    [(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0), (0.0, 0.0)],
    [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)],
]


def _rings_literal(rings):
    return F.array(
        *[F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in ring]) for ring in rings]
    )


def _inside_py(rings, px, py) -> bool:
    """Brute-force even-odd test with boundary exclusion, for comparison."""
    crossings = 0
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            cross = (bx - ax) * (py - ay) - (px - ax) * (by - ay)
            if cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
                return False
            if (ay > py) != (by > py) and ((cross > 0) == (by > ay)):
                crossings += 1
    return crossings % 2 == 1


def test_square_with_hole(spark):
    points = [(3.0, 3.0), (0.5, 1.0), (1.5, 1.5), (0.0, 2.0), (4.0, 4.0), (1.0, 1.5), (5.0, 5.0)]
    df = spark.createDataFrame(points, "x double, y double")
    got = [
        r[0]
        for r in df.select(strictly_inside(_rings_literal(SQUARE_WITH_HOLE), F.col("x"), F.col("y"))).collect()
    ]
    assert got == [True, True, False, False, False, False, False]


def test_inside_matches_brute_force_on_random_points(spark):
    rnd = random.Random(7)
    star = [[(2 + 2 * ((i % 2) + 0.5) * (1 if i % 4 < 2 else -1) * 0.5, 2 + (i - 4) * 0.4) for i in range(9)]]
    star[0].append(star[0][0])
    pts = [(rnd.uniform(-1, 5), rnd.uniform(-1, 5)) for _ in range(400)] + [p for p in star[0]]
    df = spark.createDataFrame(pts, "x double, y double")
    got = [r[0] for r in df.select(strictly_inside(_rings_literal(star), F.col("x"), F.col("y"))).collect()]
    assert got == [_inside_py(star, x, y) for x, y in pts]


def test_close_rings_appends_first_point(spark):
    open_ring = [[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0)]]
    df = spark.range(1).select(close_rings(_rings_literal(open_ring)).alias("r"))
    ring = df.first()["r"][0]
    assert [(p["x"], p["y"]) for p in ring] == [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]


def test_coordinate_text_is_matched_once_per_row(spark, capsys):
    rows = spark.createDataFrame([(" -33.401 ", "-70.6"), ("-33,4", "-70.6"), ("-10", "-70.6")], "lat string, lon string")
    valid, _ = validate_coordinates(rows)
    placed = bbox_filter(valid)
    assert [(r.lat, r.lon) for r in placed.collect()] == [(-33.401, -70.6)]
    capsys.readouterr()
    placed.explain("cost")
    plan = capsys.readouterr().out.split("== Physical Plan ==")[0]
    assert plan.count("RLIKE") == 2
