"""Set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(tag_column: str = "tag", **tagged: DataFrame) -> DataFrame:
    """UNION ALL of differently shaped inputs, each row tagged with its input's
    name; columns an input lacks are null."""
    parts = [df.withColumn(tag_column, F.lit(name)) for name, df in tagged.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
