"""Jobs over the dataset folders: reference statements and laws the results obey."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from apsight.plans import area_model, areas, ingest, row_flow, state, streams
from tests.conftest import _close, rows_of_spark

JOB_MODULES = (areas, ingest, row_flow, area_model, state, streams)


def job(name):
    for mod in JOB_MODULES:
        fn = getattr(mod, name, None)
        if fn is not None and fn.__module__ == mod.__name__:
            return fn
    raise KeyError(name)


def test_shares_sum_to_one(spark, small):
    df = areas.area_vendor_share(spark, small)
    sums = df.groupBy("snapshot", "block_id").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)
    assert df.filter((F.col("share") <= 0) | (F.col("share") > 1)).count() == 0


def test_rollup_levels_and_shares(spark, small):
    df = areas.area_rollup(spark, small)
    levels = {r.level for r in df.select("level").distinct().collect()}
    assert levels == {"city", "commune", "zone", "block"}
    bad = (
        df.groupBy("level", "snapshot", "commune_code", "zone", "block_id")
        .agg(F.sum("share").alias("s"))
        .filter(F.abs(F.col("s") - 1) > 1e-9)
    )
    assert bad.count() == 0
    city = df.filter(F.col("level") == "city")
    assert city.filter(F.col("commune_code").isNotNull() | F.col("block_id").isNotNull()).count() == 0


def test_swapping_snapshots_negates_change(spark, small):
    from apsight.operators.areas import area_count_change
    from apsight.plans.georeference import georeference
    from apsight.plans.inputs import Dataset

    g = georeference(Dataset(spark, small), (2018, 2019))
    fwd = {(r.block_id, r.vendor): r.change for r in area_count_change(g, 2018, 2019).collect()}
    back = {(r.block_id, r.vendor): r.change for r in area_count_change(g, 2019, 2018).collect()}
    assert fwd and fwd == {k: -v for k, v in back.items()}


def test_quality_report_buckets_sum_to_rows(spark, small):
    for r in ingest.ingest_quality_report(spark, small).collect():
        assert r.n_invalid_coord + r.n_outside_box + r.n_unknown_vendor + r.n_outside_blocks + r.n_matched == r.n_rows


def test_unmatched_plus_matched_is_in_box(spark, small):
    boxed = ingest.bbox_filter(spark, small).count()
    lost = ingest.unmatched_observations(spark, small).count()
    matched = ingest.point_in_polygon_join(spark, small)
    vendor = ingest.vendor_join(spark, small)
    placed = (
        vendor.join(matched.select("snapshot", "id", "bssid", "lat", "lon").distinct(),
                    ["snapshot", "id", "bssid", "lat", "lon"], "left_semi")
        .count()
    )
    assert placed + lost == boxed


def test_normalized_join_contains_exact_join(spark, small):
    exact = ingest.vendor_join(spark, small).select("snapshot", "id", "bssid", "vendor")
    norm = ingest.normalized_vendor_join(spark, small).select("snapshot", "id", "bssid", "vendor")
    assert exact.exceptAll(norm).count() == 0
    assert norm.count() >= exact.count()


def test_approximate_counts_within_error(spark, medium):
    approx = areas.approx_distinct_networks_by_commune(spark, medium)
    exact = areas.area_rollup(spark, medium).filter(F.col("level") == "commune").select(
        "snapshot", "commune_code", "n_area"
    ).distinct()
    joined = approx.join(exact, ["snapshot", "commune_code"]).collect()
    assert joined and all(abs(r.approx_networks - r.n_area) <= 0.08 * r.n_area for r in joined)


def test_stream_ingest_equals_batch_ingest(spark, small):
    batch = ingest.snapshot_ingest(spark, small)
    stream = streams.dump_stream_ingest(spark, small)
    assert sorted(rows_of_spark(stream), key=repr) == sorted(rows_of_spark(batch), key=repr)


def test_stream_ingest_resumes_from_checkpoint(spark, small, tmp_path):
    """Files arrive in two rounds; the restarted query adds only the new files."""
    import shutil

    from apsight.streaming.dumps import StreamInput, read_ingested, start_ingest

    inputs = []
    for year, legacy in ((2017, True), (2018, False), (2019, False)):
        d = tmp_path / f"in{year}"
        d.mkdir()
        inputs.append((year, legacy, d))
    shutil.copy(os.path.join(small, "ap_dump_2017.parquet"), inputs[0][2] / "part-0.parquet")
    streams_in = [StreamInput(y, str(d), legacy) for y, legacy, d in inputs]
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for q in start_ingest(spark, streams_in, out, ck):
        q.awaitTermination()
    first = read_ingested(spark, out).count()
    for year, _, d in inputs[1:]:
        shutil.copy(os.path.join(small, f"ap_dump_{year}.parquet"), d / "part-0.parquet")
    for q in start_ingest(spark, streams_in, out, ck):
        q.awaitTermination()
    for q in start_ingest(spark, streams_in, out, ck):
        q.awaitTermination()
    final = read_ingested(spark, out)
    batch = ingest.snapshot_ingest(spark, small)
    assert 0 < first < final.count()
    assert sorted(rows_of_spark(final), key=repr) == sorted(rows_of_spark(batch), key=repr)


def test_stream_counts_equal_batch_counts(spark, small):
    stream = streams.stream_block_vendor_counts(spark, small)
    batch = areas.area_vendor_count(spark, small).select("snapshot", "block_id", "vendor", "n_networks")
    assert sorted(rows_of_spark(stream)) == sorted(rows_of_spark(batch))


def test_state_merge_matches_direct_aggregate(spark, small):
    merged = state.access_point_state_merge(spark, small)
    obs = ingest.snapshot_ingest(spark, small).filter(F.col("bssid").isNotNull())
    assert merged.count() == obs.select("bssid").distinct().count()
    r = merged.orderBy(F.desc("n_snapshots"), "bssid").first()
    rows = obs.filter((F.col("bssid") == r.bssid) & (F.col("snapshot") == r.last_seen))
    best = rows.orderBy(F.desc("id"), "lat", "lon").first()
    assert (best.id, best.lat, best.lon) == (r.id, r.lat, r.lon)


def test_splits_are_disjoint_and_complete(spark, small):
    split = row_flow.train_test_split(spark, small)
    table = row_flow.model_table(spark, small)
    assert split.count() == table.count()
    holdout = area_model.commune_holdout_split(spark, small)
    per_commune = holdout.groupBy("commune_code").agg(F.count_distinct("split").alias("k"))
    assert per_commune.filter(F.col("k") > 1).count() == 0


def test_model_table_values_in_unit_interval(spark, small):
    table = row_flow.model_table(spark, small)
    scaled = [c for c in table.columns if c.endswith("_Scaled")]
    assert len(scaled) == 23
    for c in scaled:
        lo, hi = table.agg(F.min(c), F.max(c)).first()
        assert 0.0 <= lo <= hi <= 1.0


ODD_CHECKS = [
    "snapshot_ingest", "registry_last_wins", "georeference", "unmatched_observations",
    "ingest_quality_report", "area_rollup", "commune_vendor_change", "row_differences",
    "model_table", "access_point_state_merge", "moved_access_points",
]


def test_level_change_block_rows_equal_block_count_change(spark, small):
    levels = areas.area_level_change(spark, small)
    blocks = levels.filter(F.col("level") == "block").select("block_id", "vendor", "n_before", "n_after", "count_change")
    direct = areas.area_count_change(spark, small).select(
        "block_id", "vendor", "n_before", "n_after", F.col("change").alias("count_change")
    )
    assert sorted(rows_of_spark(blocks)) == sorted(rows_of_spark(direct))


def test_reingesting_a_dump_replaces_its_partition(spark, small, tmp_path):
    from apsight.plans.inputs import Dataset
    from apsight.sources.dumps import read_observations, snapshot_ingest, write_observations

    ds = Dataset(spark, small)
    path = str(tmp_path / "observations")
    d2018, d2019 = ds.dumps((2018, 2019))
    for dump in (d2018, d2019, d2018):
        valid, _ = snapshot_ingest(spark, [dump])
        write_observations(valid, path)
    stored = read_observations(spark, path)
    expected, _ = snapshot_ingest(spark, [d2018, d2019])
    assert sorted(rows_of_spark(stored), key=repr) == sorted(rows_of_spark(expected), key=repr)


def test_row_model_report_laws(spark, small):
    report = row_flow.train_and_evaluate(spark, small).first()
    n_rows = row_flow.model_table(spark, small).count()
    assert report.n_train + report.n_test == n_rows
    assert report.tn + report.fp + report.fn + report.tp == report.n_test
    assert report.accuracy == report.test_score
    # The label is the difference of two features, so the trees recover it.
    assert report.test_score >= 0.99


def test_block_model_report_laws(spark, small):
    report = {r.split: r for r in area_model.area_model_train_evaluate(spark, small).collect()}
    features = area_model.area_extra_features(spark, small)
    assert sum(r.n_rows for r in report.values()) == features.count()
    for r in report.values():
        assert 0.0 <= r.accuracy <= 1.0 and 0.5 <= r.majority_rate <= 1.0
        assert 0 <= r.n_positive <= r.n_rows


def test_row_model_jobs_agree_with_the_report(spark, small, monkeypatch):
    few_rounds = row_flow.model.BoostingParams(max_iter=3)
    monkeypatch.setattr(row_flow.model, "BoostingParams", lambda: few_rounds)
    report = row_flow.train_and_evaluate(spark, small).first()
    importances = [r.importance for r in row_flow.gbt_train(spark, small).collect()]
    assert len(importances) == 22 and min(importances) >= 0 and sum(importances) == pytest.approx(1)
    predicted = row_flow.gbt_predict(spark, small)
    assert predicted.count() == report.n_test
    assert predicted.filter("probability < 0 OR probability > 1 OR (probability > 0.5) != (prediction = 1)").count() == 0
    assert tuple(row_flow.predicted_positives(spark, small).first()) == (report.predicted_positives, report.n_test)
    assert row_flow.accuracy(spark, small).first().accuracy == pytest.approx(report.accuracy)
    cells = {(r.label, r.prediction): r.n for r in row_flow.confusion_matrix(spark, small).collect()}
    assert cells == {(0.0, 0.0): report.tn, (0.0, 1.0): report.fp, (1.0, 0.0): report.fn, (1.0, 1.0): report.tp}
    scores = {r.split: r for r in row_flow.split_scores(spark, small).collect()}
    assert (scores["train"].n_rows, scores["test"].n_rows) == (report.n_train, report.n_test)


def copy_tables(source: str, folder) -> None:
    """Copy a dataset's files without their permissions, which may be read-only."""
    import os
    import shutil

    folder.mkdir()
    for name in os.listdir(source):
        if name.endswith(".parquet"):
            shutil.copyfile(os.path.join(source, name), folder / name)


def test_streams_start_afresh_when_a_dump_is_replaced(spark, small, tmp_path):
    """The 2018 dump is replaced by its first half; both streams then equal the batch jobs."""
    import pyarrow.parquet as pq

    folder = tmp_path / "data"
    copy_tables(small, folder)
    streams.dump_stream_ingest(spark, str(folder))
    streams.stream_block_vendor_counts(spark, str(folder))
    table = pq.read_table(folder / "ap_dump_2018.parquet")
    pq.write_table(table.slice(0, len(table) // 2), folder / "ap_dump_2018.parquet")
    spark.catalog.clearCache()
    for _ in range(2):
        found = streams.dump_stream_ingest(spark, str(folder))
        expected = ingest.snapshot_ingest(spark, str(folder))
        assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()
    counts = streams.stream_block_vendor_counts(spark, str(folder))
    batch = areas.area_vendor_count(spark, str(folder)).select(counts.columns)
    assert sorted(rows_of_spark(counts)) == sorted(rows_of_spark(batch))


def test_stream_counts_take_only_new_files(spark, small, tmp_path):
    """A late file of the 2018 dump, here a copy of the 2019 rows, adds its networks to the counts."""
    import shutil

    from apsight.plans.georeference import georeference
    from apsight.plans.inputs import Dataset

    folder = tmp_path / "data"
    copy_tables(small, folder)
    first = streams.stream_block_vendor_counts(spark, str(folder)).filter("snapshot = 2018").agg(F.sum("n_networks")).first()[0]
    shutil.copyfile(folder / "ap_dump_2019.parquet", folder / "ap_dump_2018_late.parquet")
    again = streams.stream_block_vendor_counts(spark, str(folder)).filter("snapshot = 2018")
    both = georeference(Dataset(spark, small), (2018, 2019)).groupBy("block_id", "vendor").agg(F.count_distinct("bssid").alias("n"))
    assert sorted(rows_of_spark(again.select("block_id", "vendor", "n_networks"))) == sorted(rows_of_spark(both))
    assert again.agg(F.sum("n_networks")).first()[0] > first


def test_csv_dumps_equal_parquet_dumps(spark, small, tmp_path):
    from apsight.plans.inputs import Dataset
    from apsight.sources.dumps import read_dump

    parquet = Dataset(spark, small)
    text = Dataset(spark, str(tmp_path), dump_names="ap_dump_{snapshot}.csv")
    no_empty = lambda rows: sorted((tuple(None if v == "" else v for v in r) for r in rows), key=repr)
    for a, b in zip(parquet.dumps(), text.dumps()):
        # Spaces around coordinates are part of the text.
        read_dump(spark, a).write.csv(
            b.path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
        assert no_empty(rows_of_spark(read_dump(spark, b))) == no_empty(rows_of_spark(read_dump(spark, a)))


def test_change_between_any_two_dumps(spark, small):
    counts = {(r.snapshot, r.block_id, r.vendor): r.n_networks for r in areas.area_vendor_count(spark, small).collect()}
    found = areas.area_count_change(spark, small, 2017, 2019).collect()
    assert found and all(
        (r.n_before, r.n_after) == (counts.get((2017, r.block_id, r.vendor), 0), counts.get((2019, r.block_id, r.vendor), 0)) for r in found
    )


def test_null_features_are_listed(spark, small):
    """Accepted and rejected rows together are the model table."""
    table = row_flow.model_table(spark, small).collect()
    rejected = row_flow.rejected_feature_rows(spark, small).collect()
    nulls = lambda r: [c for c in row_flow.MODEL_FEATURES if r[c] is None]
    key = lambda r, found: (r.side, r.id, r.block_id, found)
    assert sorted(key(r, r.null_features) for r in rejected) == sorted(key(r, nulls(r)) for r in table if nulls(r))
    assert row_flow.assemble_vector(spark, small).count() + len(rejected) == len(table)


def test_training_board_gathers_the_feature_jobs(spark, small):
    board = {r.block_id: r.asDict() for r in area_model.area_training_board(spark, small).collect()}
    jobs = (areas.area_size_mix_features, areas.area_position_features, areas.area_parent_features, areas.area_turnover_features)
    tables = [{r.block_id: r.asDict() for r in job(spark, small).collect() if r.asDict().get("snapshot", 2018) == 2018} for job in jobs]
    label = {r.block_id: r.label for r in areas.area_label(spark, small).collect()}
    split = {r.block_id: r.split for r in area_model.commune_holdout_split(spark, small).collect()}
    counts = areas.area_vendor_count(spark, small).filter("snapshot < 2019").select("block_id", "commune_code").distinct().collect()
    assert {(b, r["commune_code"]) for b, r in board.items()} == {tuple(r) for r in counts}
    for block, row in board.items():
        for table in tables:
            features = [c for c in next(iter(table.values())) if c in area_model.BOARD_FEATURES]
            expected = table.get(block, dict.fromkeys(features))
            assert _close(tuple(row[c] for c in features), tuple(expected[c] for c in features))
        assert row["label"] == label.get(block, 0.0) and row["split"] == split.get(block, row["split"])
