"""Running a function over the texts of a table, batch by batch.

Tasks get Arrow batches, so columns that pass through keep their exact types.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from reelgraph.session import workspace

#: Rows that a function sees at once; long texts keep such a slice within tens of megabytes.
ROWS = 256


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def map_texts(docs: DataFrame, make: Callable[[], Callable[[list, list], Sequence[list]]],
              schema: str, key: str = "doc_id") -> DataFrame:
    """Rows of ``schema`` from ``f(keys, texts)``, where ``make()`` builds ``f`` once per task.

    ``f`` returns the columns of its rows; null texts arrive as empty ones.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        function = make()
        for batch in slices(batches):
            columns = function(batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, fields)], schema=fields)

    return docs.select(key, "text").mapInArrow(run, schema)


def filter_texts(docs: DataFrame, make: Callable[[], Callable[[list], Sequence[bool]]]) -> DataFrame:
    """The rows of ``docs`` whose text passes ``f(texts)``; all columns stay as they are."""
    text = docs.columns.index("text")

    def run(batches):
        function = make()
        for batch in slices(batches):
            yield batch.filter(pa.array(function([t or "" for t in batch.column(text).to_pylist()]), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as compressed Parquet under the checkpoint folder and continue from the written copy."""
    path = workspace(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
