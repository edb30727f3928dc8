"""CSV records that span lines, read in splits of any size. All values are made up."""

from __future__ import annotations

import csv
import random

import pytest

from apsight.sources.csv_records import read_csv

draw = random.Random(2)
PIECES = ["a", ",", '"', "\\", "\n", "\r\n", " ", "é", "null", "NaN", "'", "\n\n", "x" * 30]


@pytest.mark.parametrize("split", ["200", "1k", "128m"])
def test_records_survive_whatever_the_splits(spark, tmp_path, split):
    rows = [tuple("".join(draw.choices(PIECES, k=draw.randint(0, 6))) for _ in range(3)) for _ in range(300)]
    rows.append(("long", "\n" * 3000, "end"))
    for part in (0, 1):
        with open(tmp_path / f"{part}.csv", "w", newline="") as out:
            csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator=("\n", "\r\n")[part]).writerows([("b", "a", "c d"), *rows[part::2]])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "10")
        table = read_csv(spark, str(tmp_path))
        found = sorted((tuple(r) for r in table.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])
    assert table.columns == ["b", "a", "c d"]
    assert found == sorted((tuple(v or None for v in r) for r in rows), key=repr)


def test_a_header_alone_gives_no_rows(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,name")
    assert read_csv(spark, str(tmp_path / "t.csv")).collect() == []
