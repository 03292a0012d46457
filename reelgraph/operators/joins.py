"""Joins whose broadcast side is proven small.

Spark's adaptive execution already turns a shuffle join into a broadcast join
when the measured shuffle output of one side is small; a hint is only added
here for dimension tables after counting, with an early stop, that they hold at
most ``max_rows`` rows.  Beyond that bound the plain shuffle join is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSION_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (stops counting early)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when its row count is within ``max_rows``, else ``df``."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def join_update(state: DataFrame, updates: DataFrame, on: str,
                update: dict[str, Column]) -> DataFrame:
    """Left join ``updates`` onto ``state``; matched rows take the ``update``
    expressions, unmatched rows keep their values.  ``updates`` must hold at
    most one row per key and name its columns apart from ``state``'s."""
    marker = "_matched"
    joined = state.join(updates.withColumn(marker, F.lit(True)), on, "left")
    out = joined
    for name, expr in update.items():
        out = out.withColumn(name, F.when(F.col(marker), expr).otherwise(F.col(name)))
    return out.select(*state.columns)
