"""Resampling of a corpus towards a target distribution by hashed n-gram importance weights.

Runs of words are hashed into buckets.  A bucket's gain says how much more of the target's
runs than of the corpus's fall into it, a document's weight is the sum over its runs, and
the documents are drawn by weight plus Gumbel noise, which samples without replacement.

A document is scanned once, with one space before each word, and the running CRC-32 after
every word is kept.  CRCs are linear over GF(2): the CRC of any run of words is the value at
its end, less the value at its start moved on by the run's length.  So runs of any number of
words cost a few array operations, and no run is ever put together as a string.

Counts are summed in each task before they are shuffled, at most one row per bucket.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.batches import slices, store
from reelgraph.operators.ranking import global_positions
from reelgraph.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 1             # words in a run
MIN_WORDS = 20          # of a document that can be drawn
PERCENT = 10            # of these documents are drawn
SEED = 2024

#: ASCII capitals as small letters; every other ASCII character that is no letter or digit as a space.
_NORMAL = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

_BYTE = np.array([zlib.crc32(bytes([b ^ 255])) ^ 0xFF000000 for b in range(256)], np.uint32)


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """The linear map given by one table per byte."""
    out = tables[0][crc & 255]
    for k in (1, 2, 3):
        out = out ^ tables[k][(crc >> np.uint32(8 * k)) & 255]
    return out


def _shifts() -> list[np.ndarray]:
    """Tables that move a CRC on by 1, 2, 4, ... bytes."""
    b = np.arange(256, dtype=np.uint32)
    tables = [np.stack([_BYTE, b, b << np.uint32(8), b << np.uint32(16)])]
    while len(tables) < 40:
        tables.append(np.stack([_apply(tables[-1], t) for t in tables[-1]]))
    return tables


_SHIFTS = _shifts()


def moved_on(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What ``crc`` adds to the CRC of a text that goes on for ``length`` bytes."""
    crc = crc.copy()
    for bit in range(int(length.max(initial=0)).bit_length()):
        some = np.flatnonzero(length >> bit & 1)
        crc[some] = _apply(_SHIFTS[bit], crc[some])
    return crc


def run_crcs(text: str, longest: int = LONGEST) -> tuple[int, np.ndarray]:
    """The number of words, and the CRC-32 of every run of 1 to ``longest`` words joined by spaces."""
    words = text.encode("utf-8", "surrogatepass").translate(_NORMAL).split()
    crc, crc32 = 0, zlib.crc32
    ends = np.array([crc := crc32(w, crc32(b" ", crc)) for w in words], np.uint32)
    before = ~np.concatenate([np.zeros(1, np.uint32), ends])[:len(words)]
    starts = ~(_BYTE[(before ^ 32) & 255] ^ (before >> np.uint32(8)))     # after the space before each word
    length = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(length + 1)
    begin = end - length
    return len(words), np.concatenate([
        ends[n:] ^ moved_on(starts[:len(words) - n], end[n:] - begin[:len(words) - n])
        for n in range(min(longest, len(words)))] or [ends])


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of the column ``text`` fall into each bucket."""
    def run(batches):
        n = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            crcs = np.concatenate([run_crcs(text or "", longest)[1] for text in batch.column(0).to_pylist()])
            n += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the target's share to the corpus's, one added to every count, in thousandths."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """doc_id, n_words, n_features and the sum of the gains of its runs."""
    def run(batches):
        for batch in slices(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                n, crcs = run_crcs(text or "", longest)
                rows.append((n, len(crcs), int(gains[crcs % np.uint32(len(gains))].sum())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in zip(*rows))],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS,
             min_words: int = MIN_WORDS, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Every document with its weight and score, and its rank if it is drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn, the highest
    scores first, ties to the smaller doc_id.  Null and empty texts have no runs and weigh
    0; repeated rows count each time, and with the same doc_id they have the same score; an
    empty target makes rare words weigh more; no documents give no rows.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / float(1 << 32)
    scored = store(document_weights(docs, gains, longest)
                   .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "importance_sampling")
    able = F.col("n_words") >= min_words
    drawn = scored.filter(able).count() * percent // 100
    ranked = global_positions(scored.filter(able), [F.desc("score"), F.asc("doc_id")], "rank")
    rest = scored.filter(~able).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(rest)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``resample`` of ``documents`` towards the texts of ``benchmark``."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return resample(docs, read_table(spark, folder, "benchmark", "text")).select(
        "doc_id", "n_features", "weight", "score", "rank")
