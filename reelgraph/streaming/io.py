"""Stream sources and replay-safe sinks.

Sources are folders of Parquet files read as a file stream: files that land
later are picked up by the next micro-batch, and the checkpoint records which
files were consumed, so a restart neither skips nor repeats one.

``ChangelogTable`` is the result table of an aggregation in update mode: each
micro-batch writes the rows it changed into its own folder ``batch=N``
(overwriting it when a failed batch is replayed), and readers take the row of
the newest batch per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelgraph.sources.state import child_names, fs_path


def parquet_stream(spark: SparkSession, path: str, schema: StructType, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream (optionally only names matching
    ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_stream(spark: SparkSession, folder: str, name: str, *columns: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` of ``folder`` read as a stream, be it a folder of part files or one file."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    fs, hpath = fs_path(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        df = parquet_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    else:  # a file stream reads folders, so a single file is picked by its name
        df = parquet_stream(spark, folder, schema, f"{name}.parquet", max_files_per_trigger)
    return df.select(*columns) if columns else df


class ChangelogTable:
    """Upsert target fed by ``foreachBatch``; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id:012d}")

    def read(self, schema: str | None = None) -> DataFrame:
        if not any(n.startswith("batch=") for n in child_names(self.spark, self.root)):
            if schema is None:
                raise ValueError(f"no batch written to {self.root}")
            return self.spark.createDataFrame([], schema)
        log = self.spark.read.parquet(self.root)
        values = [c for c in log.columns if c not in self.keys and c != "batch"]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
