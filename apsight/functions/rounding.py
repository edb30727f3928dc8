"""Decimal rounding used by the feature tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column, digits: int = 4) -> Column:
    """Round to ``digits`` decimals with halves going up: floor(x * 10^d + 0.5) / 10^d.

    For the non-negative scaled features this is rounding half away from zero,
    so 0.03125 gives 0.0313 and 0.00025 gives 0.0003.
    """
    scale = float(10**digits)
    return F.floor(value * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
