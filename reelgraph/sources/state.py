"""Durable job state kept as Parquet folders.

A folder counts as written only when Spark's job commit has left its
``_SUCCESS`` marker in it; a folder without the marker is a half-finished
write and is ignored (and overwritten by the next attempt).  Paths go through
the Hadoop file system of the session, so the same code works on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = fs_path(spark, path)
    return fs.exists(hpath)


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def is_committed(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/{SUCCESS}")


def numbered_folders(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers n of committed sub-folders ``<prefix>=n`` of ``root``, ascending."""
    pattern = re.compile(rf"^{re.escape(prefix)}=(\d+)$")
    found = []
    for name in child_names(spark, root):
        m = pattern.match(name)
        if m and is_committed(spark, f"{root}/{name}"):
            found.append(int(m.group(1)))
    return sorted(found)


class VersionedTable:
    """A table written as whole versions ``root/v=N``; readers see the newest
    committed version.  A merge writes the next version from the previous one
    plus the incoming rows, so a failed merge leaves the table as it was."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        return numbered_folders(self.spark, self.root, "v")

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def read(self) -> DataFrame | None:
        versions = self.versions()
        return self.spark.read.parquet(self.path(versions[-1])) if versions else None

    def commit(self, df: DataFrame) -> DataFrame:
        versions = self.versions()
        target = self.path((versions[-1] + 1) if versions else 1)
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)


class RoundStore:
    """Per-round snapshots ``root/round=N`` of an iterative job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, round_no: int) -> str:
        return f"{self.root}/round={round_no:05d}"

    def completed(self) -> list[int]:
        return numbered_folders(self.spark, self.root, "round")

    def write(self, round_no: int, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(round_no))
        return self.read(round_no)

    def read(self, round_no: int) -> DataFrame:
        return self.spark.read.parquet(self.path(round_no))

    def read_many(self, rounds: list[int]) -> DataFrame:
        return self.spark.read.parquet(*[self.path(r) for r in rounds])
