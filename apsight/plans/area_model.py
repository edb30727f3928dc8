"""The leak-free block model: features from earlier dumps, a later label, spatial hold-out.

Rows are blocks seen in 2017 or 2018.  Features are the block's size, mix,
position and parent-comparison features in each of those snapshots plus the
2017 -> 2018 turnover; the label says whether the block's Cisco network count
changes from 2018 to 2019.  Whole communes go to train, validation or test,
scaling statistics come from training rows only, and the boosted trees are
the same as the row model's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apsight.operators import area_features as feat
from apsight.operators import encoding, model, splits
from apsight.operators.regions import with_buffer
from apsight.plans.georeference import georeference
from apsight.plans.inputs import Dataset
from apsight.session import join_dimension

FEATURE_YEARS = (2017, 2018)
LABEL_YEARS = (2018, 2019)
PER_SNAPSHOT_FEATURES = [
    "n_networks", "n_vendors", "n_ouis", "n_tracked", "tracked_share", "top_vendor_share",
    "vendor_hhi", "vendor_entropy", "focus_rank",
    "n_positions", "mean_lat", "mean_lon", "std_lat", "std_lon",
    "share_of_parent", "block_focus_share", "parent_focus_share", "focus_lift",
]
TURNOVER_FEATURES = [
    "n_kept", "n_new", "n_moved_in", "n_gone", "churn_rate", "growth_rate", "focus_new", "focus_gone",
]
# The training board's features, without the year of the snapshot they describe.
BOARD_FEATURES = [
    "n_networks", "n_vendors", "n_ouis", "n_tracked", "tracked_share", "top_vendor_share", "vendor_hhi", "vendor_entropy",
    "focus_rank", "n_kept", "n_new", "n_moved_in", "n_gone", "churn_rate", "growth_rate", "focus_new", "focus_gone",
    "n_positions", "mean_lat", "mean_lon", "std_lat", "std_lon", "share_of_parent", "block_focus_share",
    "parent_focus_share", "focus_lift",
]
# Below every feature's values, so that trees can tell undefined ones apart.
UNDEFINED = -1e6
# Value given to a feature that is undefined for a block (absent in a snapshot,
# single position, no focus vendor) after scaling to [0, 1].
MISSING = -1.0
SPLIT_WEIGHTS = (0.6, 0.2, 0.2)


def feature_names() -> list[str]:
    return [f"{c}_{y}" for y in FEATURE_YEARS for c in PER_SNAPSHOT_FEATURES] + TURNOVER_FEATURES


def extra_features(georef: DataFrame) -> DataFrame:
    """One wide row per block seen in the feature snapshots, with ``commune_code``.

    The per-snapshot tables are aggregates keyed by (snapshot, block); they
    are joined on that key and pivoted by a conditional aggregate, then the
    turnover (one row per block) is joined on the block.
    """
    rows = georef.filter(F.col("snapshot").isin(*FEATURE_YEARS))
    key = ["snapshot", "block_id"]
    per_snapshot = (
        feat.area_size_mix_features(rows)
        .join(feat.area_position_features(rows), key)
        .join(feat.area_parent_features(rows), key)
    )
    pivot = per_snapshot.groupBy("block_id").agg(
        F.max("commune_code").alias("commune_code"),
        *[
            F.max(F.when(F.col("snapshot") == y, F.col(c))).cast("double").alias(f"{c}_{y}")
            for y in FEATURE_YEARS
            for c in PER_SNAPSHOT_FEATURES
        ],
    )
    turnover = feat.area_turnover_features(rows, *FEATURE_YEARS)
    out = pivot.join(turnover, "block_id", "left")
    return out.select(
        "block_id", "commune_code",
        *[F.col(c).cast("double") for c in feature_names()],
    )


def labelled_blocks(georef: DataFrame) -> DataFrame:
    """Blocks seen in the label snapshots with their commune and the change label."""
    return feat.area_label(georef, *LABEL_YEARS, attributes=("commune_code",))


def commune_split(df: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``split`` by hashing the commune, so whole communes stay together."""
    return splits.three_way_split(df, ["commune_code"], SPLIT_WEIGHTS, seed)


def training_table(ds: Dataset) -> DataFrame:
    """Feature rows with label and split, checkpointed to the work folder."""
    georef = georeference(ds).drop("updated", "data").checkpoint(eager=True)
    features = extra_features(georef)
    label = feat.area_label(georef, *LABEL_YEARS).select("block_id", "label")
    table = features.join(label, "block_id", "left").withColumn("label", F.coalesce(F.col("label"), F.lit(0.0)))
    return commune_split(table).checkpoint(eager=True)


def fit_and_score(ds: Dataset, params: model.BoostingParams | None = None) -> DataFrame:
    """Per split: rows, positives, accuracy and majority rate of the block model."""
    params = params or model.BoostingParams()
    table = training_table(ds)
    names = feature_names()
    train = table.filter(F.col("split") == "train")
    stats = encoding.fit_min_max(train, names)
    scaled = encoding.minmax_scale(table, names, suffix="", stats=stats)
    scaled = scaled.withColumn(
        "features", F.array(*[F.coalesce(F.col(c), F.lit(MISSING)) for c in names])
    )
    paths = [d.path for d in ds.dumps()] + [ds.path("oui_registry"), ds.path("census_blocks")]
    fp = model.input_fingerprint(ds.spark, paths)
    fitted = model.fit_or_load(ds.spark, scaled.filter(F.col("split") == "train"), params, "block_model", fp)
    pred = model.predict(fitted, scaled)
    return pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        (F.greatest(F.count_if(F.col("label") == 1), F.count_if(F.col("label") != 1)) / F.count(F.lit(1))).alias(
            "majority_rate"
        ),
    )


def board_features(georef: DataFrame, before: int, after: int) -> DataFrame:
    """One row per block seen in either snapshot: its features in the later one and the turnover.

    Features that a block has no rows for are null. The names carry no year, so a model fitted
    on one pair of dumps reads the next pair too.
    """
    rows = georef.filter(F.col("snapshot").isin(before, after))
    late = rows.filter(F.col("snapshot") == after)
    tables = (feat.area_size_mix_features(late), feat.area_position_features(late), feat.area_parent_features(late).drop("commune_code"))
    out = feat.area_turnover_features(rows, before, after)
    for table in tables:
        out = out.join(table.drop("snapshot"), "block_id", "left")
    return out.select("block_id", *BOARD_FEATURES)


def training_board(ds: Dataset, georef: DataFrame) -> DataFrame:
    """Blocks with features from the feature dumps, the label of the later ones and their split."""
    label = feat.area_label(georef, *LABEL_YEARS).select("block_id", "label")
    board = board_features(georef, *FEATURE_YEARS).join(label, "block_id", "left")
    board = join_dimension(board, ds.layer().select("block_id", "commune_code"), "block_id")
    label = F.coalesce(F.col("label"), F.lit(0.0)).alias("label")
    return commune_split(board.select("block_id", "commune_code", *BOARD_FEATURES, label))


def with_vector(board: DataFrame) -> DataFrame:
    """Add ``features`` for the trees, undefined ones set apart far below all others."""
    return board.withColumn("features", F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(UNDEFINED)) for c in BOARD_FEATURES]))


def forecast(ds: Dataset, georef: DataFrame, before: int, after: int, params: model.BoostingParams) -> DataFrame:
    """Chance that each block's focus-vendor count changes after the snapshot ``after``.

    The trees learn from all rows of the training board and are applied to the same features of
    later dumps. With a single label to learn from, every block gets that label.
    """
    board = with_vector(training_board(ds, georef)).select("features", "label")
    paths = [d.path for d in ds.dumps()] + [ds.path("oui_registry"), ds.path("census_blocks")]
    fitted = model.fit_or_load(ds.spark, board, params, "change_forecast", model.input_fingerprint(ds.spark, paths))
    count = feat.area_label(georef, before, after).select("block_id", f"count_{after}")
    chances = model.predict(fitted, with_vector(board_features(georef, before, after)))
    return count.join(chances, "block_id").select(
        "block_id", f"count_{after}", "probability", (F.col("probability") > 0.5).cast("double").alias("prediction")
    )


def area_training_board(spark: SparkSession, folder: str) -> DataFrame:
    """The block model's training table: 2018 features, turnover since 2017, label for 2019 and split."""
    ds = Dataset(spark, folder)
    # Six tables are drawn from the georeferenced rows.
    return training_board(ds, georeference(ds).drop("updated", "data").checkpoint(eager=True))


def next_change_forecast(spark: SparkSession, folder: str, params: model.BoostingParams | None = None) -> DataFrame:
    """Per block of the 2018 and 2019 dumps: will Cisco's network count change in the year after?"""
    ds = Dataset(spark, folder)
    georef = georeference(ds).drop("updated", "data").checkpoint(eager=True)
    return forecast(ds, georef, *LABEL_YEARS, params or model.BoostingParams())


def area_extra_features(spark: SparkSession, folder: str) -> DataFrame:
    """Forty-four block features from the 2017 and 2018 dumps, one wide row per block."""
    ds = Dataset(spark, folder)
    # Materialise the georeferenced rows once: five feature tables read them.
    return extra_features(georeference(ds, FEATURE_YEARS).drop("updated", "data").checkpoint(eager=True))


def three_way_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 60/20/20 train, validation and test assignment of labelled blocks."""
    ds = Dataset(spark, folder)
    label = feat.area_label(georeference(ds, LABEL_YEARS), *LABEL_YEARS).select("block_id")
    return splits.three_way_split(label, ["block_id"], SPLIT_WEIGHTS, seed=0)


def commune_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled blocks assigned to splits by commune, so no commune spans two splits."""
    ds = Dataset(spark, folder)
    blocks = labelled_blocks(georeference(ds, LABEL_YEARS)).select("block_id", "commune_code")
    return commune_split(blocks)


def buffered_holdout_split(spark: SparkSession, folder: str, metres: float = 500.0) -> DataFrame:
    """The split by commune, without training blocks close to held-out ones."""
    split = commune_holdout_split(spark, folder).checkpoint(eager=True)
    return with_buffer(split, Dataset(spark, folder).layer(), metres).select("block_id", "commune_code", "split")


def area_model_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the block model on 2017/2018 features and report metrics per split."""
    return fit_and_score(Dataset(spark, folder))
