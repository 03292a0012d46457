"""Loop support for iterative jobs.

Each round of an iterative job is written to the session's checkpoint folder
(a reliable checkpoint), so the plan of the next round starts from files: it
stays the same size every round, and a lost executor only costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelgraph.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_in(df: DataFrame, partitions: int) -> DataFrame:
    """``materialize`` with at least so many shuffle partitions, for groups that the plain number would crowd.

    Adaptive execution merges partitions that turn out small, but it never splits those of an aggregation.
    """
    conf = df.sparkSession.conf
    usual = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(max(partitions, int(usual))))
    try:
        return materialize(df.select("*"))
    finally:
        conf.set("spark.sql.shuffle.partitions", usual)


def lay_out(df: DataFrame, *keys: str) -> DataFrame:
    """``materialize`` for a table that many rounds join on ``keys``: it is neither shuffled nor sorted again.

    Adaptive execution may change partitions until a job ends, so a copy that it writes forgets them.
    """
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    parts = int(conf.get("spark.sql.shuffle.partitions"))
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return materialize(df.repartition(parts, *keys).sortWithinPartitions(*keys))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def next_round(df: DataFrame) -> DataFrame:
    """``materialize`` for loops of any length: the written copy forgets how it was made.

    A checkpoint keeps the planner's estimate of its size.  For a join that is the product of
    both sides, so a loop that joins its own last round squares it each time, until planning
    spends all its time on multiplying numbers with millions of digits.
    """
    spark, written = df.sparkSession, materialize(df)._jdf
    return DataFrame(spark._jsparkSession.createDataFrame(written.toJavaRDD(), written.schema()), spark)
