"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every document hashes to a cell of the ring and belongs to the next virtual node
clockwise.  A shard takes rows up to its bound; the rest continue clockwise to
the next shards with room.  With a slack of 0 the shards' row counts are at most
one apart; more slack moves fewer rows when shards are added.

Only the row count of each cell reaches the driver: at most ``CELLS`` numbers,
however many documents there are.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelgraph.sources.tables import read_table

CELLS = 1 << 14
VIRTUAL_NODES = 64


def shards_clockwise(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[list[int]]:
    """For each cell, all shards in the order in which its rows try them."""
    place = lambda s, v: int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=8).digest(), "big") % CELLS
    nodes = sorted((place(s, v), s) for s in range(shards) for v in range(virtual_nodes))
    after, order = [[]] * CELLS, list(range(shards))
    for at, shard in reversed(nodes + nodes):  # the second turn sees what lies beyond the last cell
        order = [shard] + [s for s in order if s != shard]
        after[at] = order
    order = after[nodes[0][0]]
    for cell in reversed(range(CELLS)):
        order = after[cell] = after[cell] or order
    return after


def place_cells(counts: dict[int, int], shards: int, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """(cell, first, last, shard, slot) intervals: the rows ranked first..last of a cell go
    to a shard, from that slot on.  Counts are of rows; every row is in one interval."""
    total = sum(counts.values())
    room = [max(math.ceil(total * (1 + slack) / shards) if slack else 0, total // shards + (s < total % shards))
            for s in range(shards)]
    order, used = shards_clockwise(shards), [0] * shards
    left, done, out = dict(sorted(counts.items())), dict.fromkeys(counts, 0), []
    for step in range(shards):
        for cell, n in list(left.items()):
            shard = order[cell][step]
            if taken := min(n, room[shard] - used[shard]):
                out.append((cell, done[cell] + 1, done[cell] + taken, shard, used[shard]))
                done[cell] += taken
                used[shard] += taken
                left[cell] = n - taken
            if not left[cell]:
                del left[cell]
    return out


def assign_shards(docs: DataFrame, shards: int = 16, slack: float = 0.0) -> DataFrame:
    """doc_id, size (UTF-8 bytes plus 1), text_crc32, shard and slot of every row.

    Slots count from 0 in each shard without gaps.  Null texts count as empty, null ids
    hash by their text, and repeated rows each get a slot.  An empty table gives no row.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    point = F.xxhash64(F.coalesce("doc_id", F.col("text_crc32")))
    rows = rows.withColumn("cell", F.pmod(point, F.lit(CELLS)).cast("int"))
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        place_cells(counts, shards, slack), "at int, first bigint, last bigint, shard int, base bigint")
    ranked = rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")))
    inside = (F.col("cell") == F.col("at")) & F.col("rank").between(F.col("first"), F.col("last"))
    return ranked.join(F.broadcast(plan), inside).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("rank") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str) -> None:
    """Write ``docs`` as Parquet folders ``shard=N``; doc_id must be unique in both."""
    docs.join(assigned.select("doc_id", "shard"), "doc_id").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table over 16 shards whose row counts are at most one apart."""
    return assign_shards(read_table(spark, folder, "documents", "doc_id", "text")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
