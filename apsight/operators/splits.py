"""Reproducible splits: each row's split is a fixed function of its key and a seed.

Hashing the key (instead of sampling in row order) gives the same split on
every rerun and partitioning, and keeps equal keys together; hashing a parent
area gives a spatial hold-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1_000_000


def unit_hash(keys: list[str], seed: int = 0) -> Column:
    """A value in [0, 1) that depends only on the key columns and the seed."""
    h = F.xxhash64(F.lit(seed).cast("long"), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(_BUCKETS)).cast("double") / F.lit(float(_BUCKETS))


def assign_split(keys: list[str], weights: dict[str, float], seed: int = 0) -> Column:
    """Name of the split whose cumulative weight range holds the key's hash."""
    total = float(sum(weights.values()))
    u = unit_hash(keys, seed)
    expr = None
    upper = 0.0
    items = list(weights.items())
    for i, (name, w) in enumerate(items):
        upper += w / total
        if i == len(items) - 1:
            expr = F.lit(name) if expr is None else expr.otherwise(F.lit(name))
        else:
            cond = u < F.lit(upper)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def train_test_split(df: DataFrame, keys: list[str], test_fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Add ``split`` = 'train' or 'test' from the keys' hash; not stratified."""
    return df.withColumn("split", assign_split(keys, {"train": 1.0 - test_fraction, "test": test_fraction}, seed))


def three_way_split(
    df: DataFrame, keys: list[str], weights: tuple[float, float, float] = (0.6, 0.2, 0.2), seed: int = 0
) -> DataFrame:
    """Add ``split`` = 'train', 'validation' or 'test' from the keys' hash."""
    w = dict(zip(("train", "validation", "test"), weights))
    return df.withColumn("split", assign_split(keys, w, seed))
