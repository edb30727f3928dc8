"""Rejected rows, blocks without polygons, previews and repeats, on small made-up dumps."""

from __future__ import annotations

import pytest

from apsight.plans import ingest
from apsight.plans.inputs import Dataset


@pytest.fixture(scope="module")
def folder(spark, small, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("dumps"))
    old = "id long, data_source string, bssid string, lat string, lon string, range string, created string, updated string"
    new = "id long, bssid string, lat string, lon string, updated string, data string"
    bssid = "00AA11223344"
    legacy = [(1, "a", bssid, "-33.5", "-70.6", "5", None, None), (1, "a", bssid, "-33.5", "-70.6", "9", None, None)]
    legacy += [(2, "a", bssid, "-33,5", "x", "5", None, None)] * 2
    later = [(3, bssid, "-33.5\n", " -70.6 ", None, None), (4, bssid, None, "-70.6", "now", "b")]
    for year, rows, schema in ((2017, legacy, old), (2018, later, new), (2019, later[:1], new)):
        spark.createDataFrame(rows, schema).write.parquet(f"{target}/ap_dump_{year}.parquet")
    for table in ("oui_registry", "census_blocks"):
        spark.read.parquet(f"{small}/{table}.parquet").write.parquet(f"{target}/{table}.parquet")
    return target


def test_quarantine_keeps_texts_and_repeats(spark, folder):
    found = sorted(tuple(r) for r in ingest.snapshot_ingest_quarantine(spark, folder).collect() if r.id != 4)
    assert found == [(2017, 2, "-33,5", "x", "both")] * 2 + [(y, 3, "-33.5\n", " -70.6 ", "lat") for y in (2018, 2019)]


def test_only_whole_rows_count_as_repeats(spark, folder):
    report = {r.snapshot: r for r in ingest.ingest_quality_report(spark, folder).collect()}
    assert (report[2017].n_rows, report[2017].n_repeated, report[2017].n_invalid_coord) == (4, 1, 2)
    assert report[2018].n_repeated == 0


def test_preview_has_distinct_rows(spark, folder):
    rows = ingest.preview(spark, folder).collect()
    assert len(rows) == len(set(rows)) == 4


def test_every_block_has_a_polygon_or_is_listed(spark, small):
    listed = {r.block_id for r in ingest.blocks_without_geometry(spark, small).collect()}
    layer = {r.block_id for r in ingest.census_block_layer(spark, small).collect()}
    assert not listed & layer
    assert listed | layer == {r.manzent for r in Dataset(spark, small).blocks().collect()}
