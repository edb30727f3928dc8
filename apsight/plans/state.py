"""Access-point state job: upsert each dump, in order, into a bssid-keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apsight.operators.state import dump_state, merge_state, state_view
from apsight.plans.inputs import Dataset
from apsight.session import run_folder
from apsight.sources.dumps import Dump, snapshot_ingest


def upsert_dump(spark: SparkSession, state_path: str | None, dump: Dump, target: str) -> str:
    """Merge one dump into the state stored at ``state_path`` and write the result to ``target``.

    Every version is a written table, so each merge starts from stored data
    rather than a growing lineage.
    """
    observations, _ = snapshot_ingest(spark, [dump])
    state = spark.read.parquet(state_path) if state_path else None
    merge_state(state, dump_state(observations)).write.mode("overwrite").parquet(target)
    return target


def access_point_state_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One current-state row per access point after upserting 2017, 2018 and 2019 in order."""
    base = run_folder(spark, "ap_state")
    path = None
    for i, dump in enumerate(Dataset(spark, folder).dumps()):
        path = upsert_dump(spark, path, dump, f"{base}/v{i}")
    return state_view(spark.read.parquet(path))
