"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column, places: int = 7) -> Column:
    """Round half up to ``places`` decimals: floor(v * 10^p + 0.5) / 10^p.

    Spelled out rather than ``F.round`` so the result equals the published
    reports bit for bit, whatever the engine's own rounding mode.
    """
    scale = float(10 ** places)
    return F.floor(value * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def mean_of(total: Column, count: Column) -> Column:
    """Mean from a merged sum and count; null when the count is zero."""
    return F.when(count > 0, total.cast("double") / count)
