"""Row-level dataflows: per-row vendor features, the two-snapshot row comparison and its model.

Pooled features, per-year feature tables, the 2018/2019 row comparison, the
scaled and indexed model table and the boosted-tree evaluation.  They keep
their historical definitions (including per-row "proportions" and the
leaked label) so results can be compared; the area jobs in
:mod:`apsight.plans.areas` are the recommended analysis.

Intermediate tables that several steps read (georeferenced rows, the stacked
comparison input, the indexed rows) are checkpointed to the shared work
folder, which cuts lineage and avoids recomputing the spatial join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apsight.operators import encoding, model, row_features as rf, splits
from apsight.plans.georeference import georeference, georeference_rows
from apsight.plans.inputs import Dataset
from apsight.session import work_dir
from apsight.settings import AFTER, BEFORE, TRACKED_VENDORS
from apsight.sources.dumps import read_aligned, union_snapshots, validate_coordinates

# The 18 count, share and difference columns of the comparison table, in the
# order the scaling step walks them.
SCALED_DIFFERENCE_COLUMNS = [
    "q2019_Arris_Group", "q2019_Cisco_Systems_Inc", "q2019_Technicolor",
    "p2019_ARRIS_Group", "p2019_Cisco_Systems_Inc", "p2019_Technicolor",
    "q2018_Arris_Group", "q2018_Cisco_Systems_Inc", "q2018_Technicolor",
    "p2018_ARRIS_Group", "p2018_Cisco_Systems_Inc", "p2018_Technicolor",
    "difq_ARRIS_Group", "difq_Cisco_Systems_Inc", "difq_Technicolor",
    "difp_ARRIS_Group", "difp_Cisco_Systems_Inc", "difp_Technicolor",
]
# Category and area columns indexed or scaled after the differences.
CATEGORY_INDEXES = {"commune": "ComunaIndex", "wkt": "geoIndex", "oui": "FabIndex"}
AREA_CODES = {"zone": "Zona_Censal", "block": "Manzana_Censal"}
SECOND_SCALED_COLUMNS = ["ComunaIndex", "geoIndex", "FabIndex", "Zona_Censal", "Manzana_Censal"]

# The 22 model features in the order the classifier receives them, and the label.
MODEL_FEATURES = [
    "q2019_Arris_Group_Scaled", "q2019_Cisco_Systems_Inc_Scaled", "q2019_Technicolor_Scaled",
    "p2019_ARRIS_Group_Scaled", "p2019_Cisco_Systems_Inc_Scaled", "p2019_Technicolor_Scaled",
    "q2018_Arris_Group_Scaled", "q2018_Cisco_Systems_Inc_Scaled", "q2018_Technicolor_Scaled",
    "p2018_ARRIS_Group_Scaled", "p2018_Cisco_Systems_Inc_Scaled", "p2018_Technicolor_Scaled",
    "difq_Technicolor_Scaled", "difp_ARRIS_Group_Scaled", "difp_Cisco_Systems_Inc_Scaled",
    "difp_Technicolor_Scaled", "difq_ARRIS_Group_Scaled",
    "ComunaIndex_Scaled", "geoIndex_Scaled", "FabIndex_Scaled", "Zona_Censal_Scaled", "Manzana_Censal_Scaled",
]
MODEL_LABEL = "difq_Cisco_Systems_Inc_Scaled"
ROW_IDENTITY = ["side", "id", "block_id"]


# ---------------------------------------------------------------- building blocks


def georeferenced_pair(ds: Dataset) -> DataFrame:
    """Georeferenced rows of the two compared snapshots, materialised once per dataset."""
    if ds.placed_pair is None:
        placed = georeference(ds, (BEFORE, AFTER)).select("snapshot", *rf.ROW_KEY_COLUMNS)
        ds.placed_pair = placed.checkpoint(eager=True)
    return ds.placed_pair


def flagged_rows(ds: Dataset) -> DataFrame:
    """Georeferenced rows of every snapshot with the tracked-vendor flags."""
    return rf.vendor_flags(georeference(ds))


def snapshot_feature_tables(ds: Dataset) -> tuple[DataFrame, DataFrame]:
    """The 2018 and 2019 per-year feature tables."""
    pair = georeferenced_pair(ds)
    before = rf.snapshot_features(pair.filter(F.col("snapshot") == BEFORE), BEFORE)
    after = rf.snapshot_features(pair.filter(F.col("snapshot") == AFTER), AFTER)
    return before, after


def stacked_difference_input(ds: Dataset) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New 2019 rows, the stacked union with all 2018 rows, and the null-filled union."""
    before, after = snapshot_feature_tables(ds)
    new_rows = rf.snapshot_except(after, before)
    stacked = rf.union_by_name(new_rows, before, AFTER, BEFORE)
    cols = union_columns()
    return new_rows, stacked.select(*cols), rf.fill_nulls(stacked.select(*cols))


def union_columns() -> list[str]:
    cols = ["side", *rf.ROW_KEY_COLUMNS]
    for year in (AFTER, BEFORE):
        cols += [rf.q_col(v, year) for v in TRACKED_VENDORS] + [rf.p_col(v, year) for v in TRACKED_VENDORS]
    return cols


def difference_table(ds: Dataset, as_coded: bool = True) -> DataFrame:
    """The row-level comparison of 2018 and 2019.

    The stacked input is checkpointed: its totals and its rows read it. The columns added to it
    are cheap, so callers may read the result several times.
    """
    _, _, filled = stacked_difference_input(ds)
    filled = filled.checkpoint(eager=True)
    return rf.difference_columns(filled, BEFORE, AFTER, as_coded).select(*rf.difference_table_columns(BEFORE, AFTER))


def scaled_differences(ds: Dataset, rounded: bool) -> DataFrame:
    diff = difference_table(ds)
    scaled = encoding.minmax_scale(diff, SCALED_DIFFERENCE_COLUMNS)
    names = [f"{c}_Scaled" for c in SCALED_DIFFERENCE_COLUMNS]
    if rounded:
        scaled = encoding.round_columns(scaled, names)
    return scaled


def model_table_full(ds: Dataset) -> DataFrame:
    """The compared rows with all scaled, indexed and rounded model columns.

    Joining the indexes moves every row, so the joined rows are checkpointed, with the columns
    still needed, before they are read for the second scaling.
    """
    scaled = scaled_differences(ds, rounded=True)
    indexed = encoding.index_categories(scaled, CATEGORY_INDEXES)
    indexed = indexed.withColumns({new: F.col(old) for old, new in AREA_CODES.items()})
    scaled_names = [f"{c}_Scaled" for c in SCALED_DIFFERENCE_COLUMNS]
    indexed = indexed.select(*ROW_IDENTITY, *scaled_names, *SECOND_SCALED_COLUMNS).checkpoint(eager=True)
    second = encoding.minmax_scale(indexed, SECOND_SCALED_COLUMNS)
    return encoding.round_columns(second, [f"{c}_Scaled" for c in SECOND_SCALED_COLUMNS])


def model_table_columns() -> list[str]:
    return ROW_IDENTITY + [f"{c}_Scaled" for c in SCALED_DIFFERENCE_COLUMNS] + [
        f"{c}_Scaled" for c in SECOND_SCALED_COLUMNS
    ]


def assembled(ds: Dataset) -> tuple[DataFrame, DataFrame]:
    """Model rows as (side, id, block_id, features, label), and the rows left out for null features."""
    table = model_table_full(ds)
    ok = encoding.no_nulls(MODEL_FEATURES)
    rows = table.filter(ok).select(
        *ROW_IDENTITY,
        encoding.assemble_array(MODEL_FEATURES).alias("features"),
        F.col(MODEL_LABEL).cast("double").alias("label"),
    )
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in MODEL_FEATURES]))
    rejected = table.filter(~ok).select(*ROW_IDENTITY, missing.alias("null_features"))
    return rows, rejected


def _split_rows(ds: Dataset) -> DataFrame:
    rows, _ = assembled(ds)
    return splits.train_test_split(rows, ROW_IDENTITY, 0.2, seed=0)


def _input_paths(ds: Dataset) -> list[str]:
    return [d.path for d in ds.dumps((BEFORE, AFTER))] + [ds.path("oui_registry"), ds.path("census_blocks")]


def fitted_row_model(ds: Dataset, params: model.BoostingParams | None = None):
    """Split rows and the boosted trees fitted on the training side (saved and reused)."""
    params = params or model.BoostingParams()
    rows = _split_rows(ds)
    fp = model.input_fingerprint(ds.spark, _input_paths(ds))
    fitted = model.fit_or_load(ds.spark, rows.filter(F.col("split") == "train"), params, "row_model", fp)
    return rows, fitted


def row_predictions(ds: Dataset) -> DataFrame:
    """Predictions for every split row (train and test)."""
    rows, fitted = fitted_row_model(ds)
    return model.predict(fitted, rows)


def test_predictions(ds: Dataset) -> DataFrame:
    return row_predictions(ds).filter(F.col("split") == "test")


# ---------------------------------------------------------------- jobs


def vendor_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per georeferenced row, one 0/1 flag per tracked vendor."""
    flags = [rf.q_col(v) for v in TRACKED_VENDORS]
    return flagged_rows(Dataset(spark, folder)).select("snapshot", "id", "block_id", "vendor", *flags)


def tracked_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot, the tracked-vendor row counts that the row shares divide by."""
    return rf.tracked_total(flagged_rows(Dataset(spark, folder)))


def row_vendor_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per georeferenced row, one over its snapshot's tracked-row total where flagged."""
    shares = [rf.p_col(v) for v in TRACKED_VENDORS]
    # The rows feed both the per-snapshot totals and the shares: materialise them once.
    out = rf.row_vendor_share(flagged_rows(Dataset(spark, folder)).drop("updated", "data").checkpoint(eager=True))
    return out.select("snapshot", "id", "block_id", "vendor", *shares)


def tag_snapshot_columns(spark: SparkSession, folder: str) -> DataFrame:
    """2019 rows with flags and shares under their year-tagged names."""
    ds = Dataset(spark, folder)
    placed = georeference(ds, (AFTER,)).drop("updated", "data").checkpoint(eager=True)
    rows = rf.row_vendor_share(rf.vendor_flags(placed))
    tagged = rf.tag_snapshot_columns(rows, AFTER)
    cols = [rf.q_col(v, AFTER) for v in TRACKED_VENDORS] + [rf.p_col(v, AFTER) for v in TRACKED_VENDORS]
    return tagged.select(*rf.ROW_KEY_COLUMNS, *cols)


def pooled_vendor_features(spark: SparkSession, folder: str) -> DataFrame:
    """All dumps pooled and deduplicated, georeferenced, with row flags and shares."""
    ds = Dataset(spark, folder)
    pooled = union_snapshots(spark, ds.dumps())
    valid, _ = validate_coordinates(pooled)
    placed = georeference_rows(valid, ds.lookup(), ds.layer()).select(*rf.ROW_KEY_COLUMNS).checkpoint(eager=True)
    flagged = rf.vendor_flags(placed)
    total = flagged.agg(
        sum((F.coalesce(F.sum(rf.q_col(v)), F.lit(0)) for v in TRACKED_VENDORS[1:]),
            F.coalesce(F.sum(rf.q_col(TRACKED_VENDORS[0])), F.lit(0)))
    ).scalar()
    out = flagged.withColumns({rf.p_col(v): rf.share(F.col(rf.q_col(v)), total) for v in TRACKED_VENDORS})
    return out.select(
        *rf.ROW_KEY_COLUMNS,
        *[rf.q_col(v) for v in TRACKED_VENDORS],
        *[rf.p_col(v) for v in TRACKED_VENDORS],
    )


def snapshot_features_2018(spark: SparkSession, folder: str) -> DataFrame:
    """The 2018 per-year feature table: flags, shares, deduplicated, year-tagged."""
    ds = Dataset(spark, folder)
    return rf.snapshot_features(georeference(ds, (BEFORE,)).drop("updated", "data").checkpoint(eager=True), BEFORE)


def snapshot_features_2019(spark: SparkSession, folder: str) -> DataFrame:
    """The 2019 per-year feature table: flags, shares, deduplicated, year-tagged."""
    ds = Dataset(spark, folder)
    return rf.snapshot_features(georeference(ds, (AFTER,)).drop("updated", "data").checkpoint(eager=True), AFTER)


def snapshot_except(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct 2019 feature rows with no equal 2018 row."""
    before, after = snapshot_feature_tables(Dataset(spark, folder))
    return rf.snapshot_except(after, before)


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """New 2019 rows stacked with all 2018 rows by name, missing year columns null."""
    _, stacked, _ = stacked_difference_input(Dataset(spark, folder))
    return stacked


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """The stacked comparison input with null numbers replaced by 0."""
    _, _, filled = stacked_difference_input(Dataset(spark, folder))
    return filled


def row_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level 2018/2019 comparison in its historical form (share minus the 2018 flag)."""
    return difference_table(Dataset(spark, folder), as_coded=True)


def row_differences_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level 2018/2019 comparison with share differences taken between shares."""
    return difference_table(Dataset(spark, folder), as_coded=False)


def _diff_projection(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    return difference_table(Dataset(spark, folder)).select("side", "id", "block_id", "vendor", *cols)


def carry_forward_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The 2019 flags recomputed from the vendor name on every stacked row."""
    return _diff_projection(spark, folder, [rf.q_col(v, AFTER) for v in TRACKED_VENDORS])


def rebase_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Both years' per-row shares recomputed over the stacked rows."""
    cols = [rf.p_col(v, AFTER) for v in TRACKED_VENDORS] + [rf.p_col(v, BEFORE) for v in TRACKED_VENDORS]
    return _diff_projection(spark, folder, cols)


def row_count_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per-row difference of the 2019 and 2018 flags."""
    return _diff_projection(spark, folder, [rf.difq_col(v) for v in TRACKED_VENDORS])


def row_share_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per-row 2019 share minus the 2018 flag, the historical share difference."""
    return _diff_projection(spark, folder, [rf.difp_col(v) for v in TRACKED_VENDORS])


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """The 18 comparison columns min-max scaled over the whole table (not rounded)."""
    scaled = scaled_differences(Dataset(spark, folder), rounded=False)
    return scaled.select(*ROW_IDENTITY, *[f"{c}_Scaled" for c in SCALED_DIFFERENCE_COLUMNS])


def vector_head_round(spark: SparkSession, folder: str) -> DataFrame:
    """The scaled comparison columns rounded to four decimals, halves up."""
    scaled = scaled_differences(Dataset(spark, folder), rounded=True)
    return scaled.select(*ROW_IDENTITY, *[f"{c}_Scaled" for c in SCALED_DIFFERENCE_COLUMNS])


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Commune, point text and prefix indexed by falling frequency."""
    diff = difference_table(Dataset(spark, folder))
    out = encoding.index_categories(diff, CATEGORY_INDEXES)
    return out.select(*ROW_IDENTITY, "commune", "wkt", "oui", *CATEGORY_INDEXES.values())


def model_table(spark: SparkSession, folder: str) -> DataFrame:
    """The row-level training table: 18 scaled differences plus 5 scaled codes and indexes."""
    return model_table_full(Dataset(spark, folder)).select(*model_table_columns())


def assemble_vector(spark: SparkSession, folder: str) -> DataFrame:
    """The 22 model features as one array per row, beside the label."""
    rows, _ = assembled(Dataset(spark, folder))
    return rows


def rejected_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that :func:`assemble_vector` leaves out, with the names of their null features."""
    _, rejected = assembled(Dataset(spark, folder))
    return rejected


def row_label(spark: SparkSession, folder: str) -> DataFrame:
    """The row-level dependent variable and its leak flag.

    The label is the scaled Cisco count difference, which is the difference
    of two columns that are also features, so every row carries the leak.
    """
    table = encoding.minmax_scale(difference_table(Dataset(spark, folder)), [MODEL_LABEL.removesuffix("_Scaled")])
    return encoding.round_columns(table, [MODEL_LABEL]).select(
        *ROW_IDENTITY, F.col(MODEL_LABEL).cast("double").alias("label"), F.lit(True).alias("leak")
    )


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split of the model table by a hash of each row's identity."""
    table = difference_table(Dataset(spark, folder)).select(*ROW_IDENTITY)
    return splits.train_test_split(table, ROW_IDENTITY, 0.2, seed=0)


def gbt_train(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the boosted trees on the training split; returns the feature importances."""
    _, fitted = fitted_row_model(Dataset(spark, folder))
    return model.feature_importances(spark, fitted, MODEL_FEATURES)


def gbt_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class and class-1 probability for each test row."""
    pred = test_predictions(Dataset(spark, folder))
    return pred.select(*ROW_IDENTITY, "label", "prediction", "probability")


def predicted_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Number of test rows predicted positive, beside the number of test rows."""
    pred = test_predictions(Dataset(spark, folder))
    return pred.agg(
        F.count_if(F.col("prediction") == 1).alias("n_positive"), F.count(F.lit(1)).alias("n_test")
    )


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Test accuracy of the boosted trees."""
    return model.accuracy(test_predictions(Dataset(spark, folder)))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows by true and predicted class."""
    return model.confusion_matrix(test_predictions(Dataset(spark, folder)))


def split_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test accuracy beside each split's majority-class rate."""
    return model.split_scores(row_predictions(Dataset(spark, folder)))


def evaluation_row(pred: DataFrame) -> DataFrame:
    """One row of counts and scores from predictions over both splits."""
    test = F.col("split") == "test"
    train = F.col("split") == "train"
    right = F.col("prediction") == F.col("label")
    pos_l, pos_p = F.col("label") == 1, F.col("prediction") == 1
    return pred.agg(
        F.count_if(train).alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.count_if(test & pos_p).alias("predicted_positives"),
        F.try_divide(F.count_if(test & right), F.count_if(test)).alias("accuracy"),
        F.try_divide(F.count_if(train & right), F.count_if(train)).alias("train_score"),
        F.try_divide(F.count_if(test & right), F.count_if(test)).alias("test_score"),
        F.count_if(test & ~pos_l & ~pos_p).alias("tn"),
        F.count_if(test & ~pos_l & pos_p).alias("fp"),
        F.count_if(test & pos_l & ~pos_p).alias("fn"),
        F.count_if(test & pos_l & pos_p).alias("tp"),
    ).select(
        F.col("n_train").cast("long"), F.col("n_test").cast("long"), F.col("predicted_positives").cast("long"),
        F.col("accuracy").cast("double"), F.col("train_score").cast("double"), F.col("test_score").cast("double"),
        *[F.col(c).cast("long") for c in ("tn", "fp", "fn", "tp")],
    )


def train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Split, fit on the leaked label, and report counts, accuracy, confusion cells and scores."""
    return evaluation_row(row_predictions(Dataset(spark, folder)))


def reference_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every row-level dataflow in one go: pooled features, per-year tables, comparison, model.

    Returns the model report with the sizes of the intermediate tables.
    """
    ds = Dataset(spark, folder)
    work_dir(spark)
    pooled = pooled_vendor_features(spark, folder)
    before, after = snapshot_feature_tables(ds)
    report = evaluation_row(row_predictions(ds))
    return report.select(
        pooled.agg(F.count(F.lit(1))).scalar().alias("n_pooled_rows"),
        before.agg(F.count(F.lit(1))).scalar().alias(f"n_rows_{BEFORE}"),
        after.agg(F.count(F.lit(1))).scalar().alias(f"n_rows_{AFTER}"),
        "*",
    )
