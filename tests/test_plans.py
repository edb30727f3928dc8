"""Physical-plan checks: the heavy jobs stay equi-joins and JVM-side expressions."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from apsight.operators import row_features
from apsight.plans import areas, ingest, row_flow
from apsight.plans.inputs import Dataset

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _explain(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        ingest.vendor_join,
        ingest.point_in_polygon_join,
        ingest.georeference,
        areas.area_vendor_count,
        areas.area_rollup,
        areas.area_count_change,
        areas.area_share_change,
        areas.commune_vendor_change,
    ],
)
def test_no_cartesian_or_python_in_plan(spark, small, job):
    plan = _explain(job(spark, small))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_dimensions_are_broadcast_and_scans_pruned(spark, small):
    plan = _explain(ingest.georeference(spark, small))
    assert plan.count("BroadcastHashJoin") >= 2
    # Dump scans skip the provenance columns; the block scan reads only what the output needs.
    assert "ReadSchema: struct<id:bigint,bssid:string,lat:string,lon:string>" in plan
    assert "ReadSchema: struct<manzent:bigint,des_comu:string,cod_zon:bigint,cod_ent:bigint,rings" in plan
    # The registry scan pushes the assignment-marker filter down.
    assert "StringContains(line,(base 16))" in plan


def test_new_rows_are_found_without_a_join(spark):
    columns = "id long, vendor string, {} double"
    after = spark.createDataFrame([(1, None, 0.5), (1, None, 0.5), (2, "A", None), (3, "A", 1.0), (3, "A", 1.0)], columns.format("p_after"))
    before = spark.createDataFrame([(1, None, 0.5), (2, "A", 0.0), (4, "A", 1.0)], columns.format("p_before"))
    new = row_features.snapshot_except(after, before)
    assert new.columns == after.columns
    assert sorted(map(tuple, new.collect())) == [(2, "A", None), (3, "A", 1.0)]
    assert "Join" not in _explain(new, "simple")


def test_flags_are_added_after_repeats_are_removed(spark):
    row = (1, "O", "N", "Cisco Systems, Inc", 1, "C", 1, 1, "POINT (0 0)")
    columns = "id long, oui string, nic string, vendor string, block_id long, commune string, zone long, block long, wkt string"
    rows = spark.createDataFrame([row, row], columns)
    features = row_features.snapshot_features(rows, 2018)
    # The share counts repeated rows, the table holds them once.
    assert [(r.id, r.q2018_Cisco_Systems_Inc, r.p2018_Cisco_Systems_Inc) for r in features.collect()] == [(1, 1, 0.5)]
    assert not [keys for keys in re.findall(r"keys=\[(.*?)\]", _explain(features, "simple")) if "Cisco" in keys]


def test_compared_rows_are_placed_once(spark, small):
    ds = Dataset(spark, small)
    pair = row_flow.georeferenced_pair(ds)
    assert row_flow.georeferenced_pair(ds) is pair
    assert pair.columns == ["snapshot", *row_features.ROW_KEY_COLUMNS]


def test_comparison_totals_are_summed_once(spark, small):
    assert "ubquery" not in _explain(row_flow.difference_table(Dataset(spark, small)), "simple")


def test_model_table_keeps_only_what_it_returns(spark, small):
    table = row_flow.model_table_full(Dataset(spark, small))
    stored = table._jdf.queryExecution().optimizedPlan().collectLeaves().head().output().size()
    assert stored == len(row_flow.model_table_columns())
