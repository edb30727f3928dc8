"""Choosing the block model's parameters, and forecasting which networks will be gone."""

from __future__ import annotations

from dataclasses import replace
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apsight.operators import model, splits
from apsight.plans.area_model import training_board, with_vector
from apsight.plans.georeference import georeference
from apsight.plans.inputs import Dataset
from apsight.session import join_dimension

DEPTHS, STEP_SIZES = (2, 3, 5), (0.05, 0.1)
SEARCH_SCHEMA = (
    "max_depth int, step_size double, rounds int, validation_log_loss double, validation_accuracy double, "
    "chosen boolean, test_accuracy double, test_majority double"
)
SURVIVAL_PARAMS = model.BoostingParams(max_iter=30, max_depth=4)
SURVIVAL_FEATURES = [
    "n_rows", "n_blocks", "height", "width", "lat", "lon", "rows_before", "blocks_before", "vendor_networks", "vendor_gone_share",
]


def _fingerprint(ds: Dataset) -> str:
    return model.input_fingerprint(ds.spark, [d.path for d in ds.dumps()] + [ds.path("oui_registry"), ds.path("census_blocks")])


def search(board: DataFrame, params: model.BoostingParams, fingerprint: str) -> DataFrame:
    """Fit trees of every depth and step size on the training rows and choose by the validation rows.

    ``board`` has ``features``, ``label`` and ``split``. The chosen model is fitted again with
    its best number of rounds, saved, and measured on the test rows, which decide nothing.
    """
    spark = board.sparkSession
    train, validation, test = [board.filter(F.col("split") == s).select("features", "label") for s in ("train", "validation", "test")]

    def fit(settings: model.BoostingParams) -> model.GBTClassificationModel | model.ConstantModel:
        return model.fit_or_load(spark, train, settings, "parameter_search", fingerprint)

    def measure(choice: tuple[int, float]) -> tuple[float, int, float] | None:
        fitted = fit(replace(params, max_depth=choice[0], step_size=choice[1]))
        best = model.scores_by_round(fitted, validation).orderBy("log_loss", "round").first()
        return best and (best["log_loss"], best["round"], best["accuracy"])

    choices = list(product(DEPTHS, STEP_SIZES))
    # The fits are independent jobs of many small stages, so they run side by side.
    with ThreadPool(len(choices)) as pool:
        found = dict(zip(choices, pool.map(inheritable_thread_target(spark)(measure), choices)))
    measured = [c for c in choices if found[c]]
    chosen = min(measured, key=lambda c: (found[c][0], c)) if measured else (DEPTHS[-1], STEP_SIZES[-1])
    rounds = {c: found[c][1] if found[c] else params.max_iter for c in choices}
    kept = fit(replace(params, max_depth=chosen[0], step_size=chosen[1], max_iter=rounds[chosen]))
    scores = model.split_scores(model.predict(kept, test.withColumn("split", F.lit("test")))).first()
    rows = [
        (*c, rounds[c], found[c] and found[c][0], found[c] and found[c][2], c == chosen,
         scores["accuracy"] if scores and c == chosen else None, scores and scores["majority_rate"])
        for c in choices
    ]
    return spark.createDataFrame(rows, SEARCH_SCHEMA)


def model_parameter_search(spark: SparkSession, folder: str, params: model.BoostingParams | None = None) -> DataFrame:
    """The boosted trees' depth and step size, chosen on the training board's validation blocks."""
    ds = Dataset(spark, folder)
    board = training_board(ds, georeference(ds).drop("updated", "data").checkpoint())
    board = with_vector(board).select("features", "label", "split").checkpoint()
    return search(board, params or model.BoostingParams(), _fingerprint(ds))


def networks_by_snapshot(georef: DataFrame) -> DataFrame:
    """One row per network and snapshot: its vendor, rows, blocks and extent."""
    # Blocks first, so that a network seen everywhere is small before it reaches one task.
    places = georef.groupBy("snapshot", "bssid", "vendor", "block_id").agg(
        F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for c in ("lat", "lon") for f in (F.min, F.max)]
    )
    return places.groupBy("snapshot", "bssid", "vendor").agg(
        F.sum("n").cast("double").alias("n_rows"),
        F.count(F.lit(1)).cast("double").alias("n_blocks"),
        (F.max("max_lat") - F.min("min_lat")).alias("height"),
        (F.max("max_lon") - F.min("min_lon")).alias("width"),
        F.min("min_lat").alias("lat"),
        F.min("min_lon").alias("lon"),
    )


def survival_features(networks: DataFrame, before: int, own: int) -> DataFrame:
    """``bssid``, ``vendor`` and ``features`` of the networks in snapshot ``own``, drawn from it and the one before."""
    old = networks.filter(F.col("snapshot") == before).select(
        "bssid", "vendor", F.col("n_rows").alias("rows_before"), F.col("n_blocks").alias("blocks_before")
    )
    both = networks.filter(F.col("snapshot") == own).join(old, ["bssid", "vendor"], "full")
    vendors = both.groupBy("vendor").agg(
        F.count("n_rows").cast("double").alias("vendor_networks"),
        F.try_divide(F.count_if(F.col("n_rows").isNull()).cast("double"), F.count("rows_before")).alias("vendor_gone_share"),
    )
    found = join_dimension(both.filter("n_rows IS NOT NULL"), vendors, "vendor")
    values = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in SURVIVAL_FEATURES]
    return found.select("bssid", "vendor", F.array(*values).alias("features"))


def network_survival_forecast(spark: SparkSession, folder: str, params: model.BoostingParams = SURVIVAL_PARAMS) -> DataFrame:
    """Chance that a network is gone from the next dump: for all of 2019, and for a held-out fifth of 2018.

    The model learns from the other networks of 2018. Their label is 1 if 2019 has no row of them.
    """
    ds = Dataset(spark, folder)
    networks = networks_by_snapshot(georeference(ds)).checkpoint()
    still = networks.filter("snapshot = 2019").select("bssid", F.lit(0.0).alias("label"))
    known = survival_features(networks, 2017, 2018).join(still, "bssid", "left").fillna(1.0, ["label"])
    out = splits.unit_hash(["bssid"], seed=0) < 0.2
    fitted = model.fit_or_load(spark, known.filter(~out).select("features", "label"), params, "network_survival", _fingerprint(ds))
    newest = survival_features(networks, 2018, 2019).withColumn("label", F.lit(None).cast("double"))
    asked = known.filter(out).withColumn("snapshot", F.lit(2018)).unionByName(newest.withColumn("snapshot", F.lit(2019)))
    prediction = (F.col("probability") > 0.5).cast("double").alias("prediction")
    return model.predict(fitted, asked).select("snapshot", "bssid", "vendor", "label", "probability", prediction)
