"""Top-k reports and positions.

``top_k`` sorts with a limit, which Spark plans as ``TakeOrderedAndProject``:
every task keeps only its best k rows, so only k rows per task cross the
network.  ``top_k_per_group`` uses ``row_number`` with a filter, which Spark
turns into a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.operators.iteration import materialize


def top_k(df: DataFrame, k: int, order: Sequence[Column], position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must break all ties), numbered from 1."""
    best = df.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], k: int, order: Sequence[Column],
                    position: str = "position") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1 per group."""
    window = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(position, F.row_number().over(window).cast("int"))
              .filter(F.col(position) <= k))


def global_positions(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Number all rows 1..n by ``order`` without moving them into one task.

    Rows are range-partitioned and sorted on the order; inside each sorted
    partition the generated row id minus the partition's base gives the local
    row number, so no further shuffle is needed.  A running total over the
    per-partition counts (one row per partition, broadcast) gives each
    partition its offset.  The numbered rows are checkpointed once so both
    uses see the same partitioning.
    """
    part, local, offset = "_part", "_local", "_offset"
    base = F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    numbered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn(part, F.spark_partition_id())
                  .withColumn(local, F.monotonically_increasing_id() - base + 1))
    numbered = materialize(numbered)
    counts = numbered.groupBy(part).agg(F.max(local).alias("_n"))
    offsets = counts.select(part, F.coalesce(F.sum("_n").over(
        Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(offset))
    return (numbered.join(F.broadcast(offsets), part)
                    .withColumn(position, (F.col(offset) + F.col(local)).cast("bigint"))
                    .drop(part, local, offset))
