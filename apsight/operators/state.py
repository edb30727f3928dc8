"""A current-state table of access points, keyed by MAC, maintained by upserts.

Each dump is first reduced to one row per ``bssid`` (partial aggregation, so
a device seen very often costs one row per task), then merged into the state
with a full outer join.  The merge takes set unions and maxima only, so
merging a dump twice, or in another order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dump_state(observations: DataFrame) -> DataFrame:
    """Per ``bssid``: the snapshots seen and the preferred row.

    The preferred row is the one in the latest snapshot with the greatest id,
    ties broken by the smallest lat, then lon; it is kept as an orderable
    struct ``best = (snapshot, id, -lat, -lon)`` so that merges can take the
    maximum.
    """
    rows = observations.filter(F.col("bssid").isNotNull())
    key = F.struct(
        F.col("snapshot").cast("int").alias("snapshot"),
        F.col("id").alias("id"),
        (-F.col("lat")).alias("neg_lat"),
        (-F.col("lon")).alias("neg_lon"),
    )
    return rows.groupBy("bssid").agg(
        F.array_sort(F.collect_set(F.col("snapshot").cast("int"))).alias("snapshots"),
        F.max(key).alias("best"),
    )


def merge_state(state: DataFrame | None, update: DataFrame) -> DataFrame:
    """Upsert a reduced dump into the state table (idempotent, order-independent)."""
    if state is None:
        return update.select("bssid", "snapshots", "best")
    old = state.select("bssid", F.col("snapshots").alias("_s_old"), F.col("best").alias("_b_old"))
    new = update.select("bssid", F.col("snapshots").alias("_s_new"), F.col("best").alias("_b_new"))
    merged = old.join(new, "bssid", "full_outer")
    snaps = F.array_sort(
        F.array_union(
            F.coalesce(F.col("_s_old"), F.array().cast("array<int>")),
            F.coalesce(F.col("_s_new"), F.array().cast("array<int>")),
        )
    )
    best = F.greatest(F.col("_b_old"), F.col("_b_new"))
    return merged.select("bssid", snaps.alias("snapshots"), best.alias("best"))


def state_view(state: DataFrame) -> DataFrame:
    """The state table in its reporting form."""
    return state.select(
        "bssid",
        F.array_min("snapshots").cast("int").alias("first_seen"),
        F.array_max("snapshots").cast("int").alias("last_seen"),
        F.size("snapshots").cast("int").alias("n_snapshots"),
        F.col("best.id").alias("id"),
        (-F.col("best.neg_lat")).alias("lat"),
        (-F.col("best.neg_lon")).alias("lon"),
    )
