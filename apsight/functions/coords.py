"""Coordinate text validation and parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apsight.settings import BoundingBox

# A coordinate is a plain decimal number: optional sign, digits with an
# optional fraction, and an optional exponent.  Blank, decimal-comma, NaN and
# other text do not match.
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_decimal_text(text: Column) -> Column:
    """True when ``text`` without surrounding spaces is a decimal number; false for null."""
    return F.coalesce(F.trim(text).rlike(DECIMAL_NUMBER), F.lit(False))


def parse_decimal(text: Column) -> Column:
    """The double value of a valid coordinate text, else null (never raises)."""
    return F.when(is_decimal_text(text), F.trim(text).cast("double"))


def in_box(lat: Column, lon: Column, box: BoundingBox) -> Column:
    """Inclusive box test on double coordinates."""
    return (
        (lat >= F.lit(box.lat_min))
        & (lat <= F.lit(box.lat_max))
        & (lon >= F.lit(box.lon_min))
        & (lon <= F.lit(box.lon_max))
    )
