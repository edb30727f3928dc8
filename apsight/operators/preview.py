"""Deterministic previews of a stage."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, key: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``key``: a top-k, so only ``n`` rows per task are kept."""
    return df.orderBy(*key).limit(n)
