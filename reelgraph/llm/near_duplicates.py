"""Near-duplicate classes by ProbMinHash signatures.

A text is a weighted set of five-word shingles.  Each shingle sends arrivals of a
Poisson process, at a rate of its weight, to random registers; a register keeps
its first arrival, and the processes stop once no register can still improve.
Two texts agree in a register with their probability Jaccard similarity.  Texts
that agree in a whole band of registers are candidates, and the exact Jaccard
similarity of their shingle sets decides.

Texts with the same words are collapsed first.  Within a band, texts are compared
with the band's hubs before they are compared with each other, so that large groups
come together in work that grows with the number of texts: first with the smallest
id, which most bands of a group share, then, where classes still differ, with a
random and the largest one of each band.  Bands that still hold several classes are
cut into blocks, and tasks compare the blocks with each other, so every pair of a band
is either in one class already or compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.batches import map_texts
from reelgraph.llm.word_hash import lower_bytes, mix, shingle_hashes, word_hashes
from reelgraph.operators.graph import connected_components
from reelgraph.operators.iteration import materialize
from reelgraph.operators.joins import broadcast_if_small
from reelgraph.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5     # a pair at the threshold shares a band with probability 0.9996
BLOCK = 50_000          # shingles in a block of a band, about; a task compares two blocks at a time
_U = np.uint64


def signature(shingles: np.ndarray, weights: np.ndarray, registers: int = BANDS * ROWS) -> np.ndarray:
    """The ProbMinHash signature of different ``shingles`` with positive ``weights``."""
    first, value = np.full(registers, np.inf), np.zeros(registers, np.uint64)
    block = max(1, 4 * registers // max(len(shingles), 1))   # arrivals that each shingle makes at a time
    time, arrival = np.zeros(len(shingles)), 0
    while len(shingles):
        steps = np.arange(arrival + 1, arrival + block + 1, dtype=np.uint64) * _U(0xD1342543DE82EF95)
        draw = mix(shingles[:, None] ^ steps)
        gaps = -np.log(((draw >> _U(12)).astype(np.float64) + 0.5) / 2.0 ** 52)
        times = time[:, None] + np.cumsum(gaps, axis=1) / weights[:, None]
        early = times < first.max()
        at, register = times[early], (mix(draw[early]) % _U(registers)).astype(np.int64)
        who = np.broadcast_to(shingles[:, None], times.shape)[early]
        order = np.argsort(-at)                              # the earliest arrival is written last
        at, register, who = at[order], register[order], who[order]
        new, new_value = np.full(registers, np.inf), np.zeros(registers, np.uint64)
        new[register], new_value[register] = at, who
        better = new < first
        first[better], value[better] = new[better], new_value[better]
        live = times[:, -1] < first.max()
        shingles, weights, time, arrival = shingles[live], weights[live], times[live, -1], arrival + block
    return value


def band_keys(values: np.ndarray) -> np.ndarray:
    rows = values.reshape(BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key * _U(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def _signatures(keys: list, texts: list) -> tuple:
    same, bands, sizes = [], [], []
    for text in texts:
        raw = lower_bytes(text)
        words, _ = word_hashes(raw)
        same.append(hashlib.blake2b(words.tobytes() or raw, digest_size=16).digest())
        shingles, counts = np.unique(shingle_hashes(words, WORDS) if len(words) else words, return_counts=True)
        bands.append(band_keys(signature(shingles, 1 + np.log(counts))) if len(shingles) else [])
        sizes.append(len(shingles))
    return keys, same, bands, sizes


def _shingle_sets(keys: list, texts: list) -> tuple:
    """Shingles as 32-bit hashes: half the size, and a chance collision moves a similarity by under 1 %."""
    sets = []
    for text in texts:
        words, _ = word_hashes(lower_bytes(text))
        sets.append(np.unique((shingle_hashes(words, WORDS) >> _U(32)).astype(np.uint32)).view(np.int32)
                    if len(words) else [])
    return keys, sets


def shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and shingles of the ``docs`` in ``ids``."""
    return map_texts(docs.join(broadcast_if_small(ids), "doc_id", "left_semi"), lambda: _shingle_sets,
                     "doc_id bigint, shingles array<int>")


def verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (src, dst) whose shingle sets reach the similarity."""
    sets = shingle_sets(docs, pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct())
    both = (pairs.join(sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("a")), "src")
                 .join(sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("b")), "dst"))
    shared = F.size(F.array_intersect("a", "b"))
    return (both.select("src", "dst", shared.alias("shared"), (F.size("a") + F.size("b")).alias("total"))
                .filter(F.col("shared") >= SIMILARITY * (F.col("total") - F.col("shared"))).select("src", "dst"))


def links_between_classes(ids: np.ndarray, classes: np.ndarray, sizes: np.ndarray, shingles: np.ndarray,
                          compared: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all classes with a similar pair, one end of which is among ``compared``.

    ``shingles`` holds the sets one after the other, ``sizes`` their lengths, none of them zero.
    """
    links, classes = [], classes.copy()
    begins = np.cumsum(sizes) - sizes
    different, codes = np.unique(shingles, return_inverse=True)
    for k in compared:
        if (classes == classes[k]).all():
            continue
        own = np.zeros(len(different), bool)
        own[codes[begins[k]:begins[k] + sizes[k]]] = True
        shared = np.add.reduceat(own[codes], begins, dtype=np.int64)
        near = np.flatnonzero((shared >= SIMILARITY * (sizes + sizes[k] - shared)) & (classes != classes[k]))
        joined, first = np.unique(classes[near], return_index=True)
        links += [(int(ids[k]), int(ids[j])) for j in near[first]]
        classes[np.isin(classes, joined)] = classes[k]
    return links


def _compare_blocks(cell: pa.Table) -> pa.Table:
    sets = cell["shingles"].combine_chunks()
    column = lambda name: cell[name].to_numpy()
    compared = np.flatnonzero(column("block") == column("low"))
    links = links_between_classes(column("first"), column("class"), sets.value_lengths().to_numpy().astype(np.int64),
                                  sets.flatten().to_numpy(), compared)
    return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})


def remaining_links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Links (src, dst) between similar texts that share a band but not yet a class.

    ``members`` has band, first, size and class.  One end of such a pair is outside the
    largest class of the band, so blocks of that class are not compared with each other.
    """
    parts = members.groupBy("band", "class").agg(F.sum("size").alias("size"))
    bands = parts.groupBy("band").agg(F.max_by("class", F.struct("size", "class")).alias("main"),
                                      F.max("size").alias("inside"), F.sum("size").alias("all"), F.count("*").alias("n"))
    bands = bands.filter("n > 1").select(
        "band", "main", F.ceil((F.col("all") - F.col("inside")) / BLOCK).alias("outer"),
        F.ceil(F.col("inside") / BLOCK).alias("inner"))
    salt = F.xxhash64("first", "band")
    main = F.col("class") == F.col("main")
    last = F.when(main, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    blocks = materialize(members.join(bands, "band").select(
        "band", "first", "class", last.alias("last"),
        F.when(main, F.col("outer") + F.pmod(salt, "inner")).otherwise(F.pmod(salt, "outer")).alias("block")))
    sets = shingle_sets(docs, blocks.select(F.col("first").alias("doc_id")).distinct())
    cells = (blocks.join(sets.withColumnRenamed("doc_id", "first"), "first")
                   .select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), "last")).alias("other"))
                   .select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                           "block", "first", "class", "shingles"))
    return cells.groupBy("band", "low", "high").applyInArrow(_compare_blocks, "src bigint, dst bigint")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest doc_id of its class, for every row of ``docs``.

    doc_id must be unique and not null.  Texts under five words are one shingle.  Null
    texts count as empty; texts without words are alike only if they are equal.
    """
    docs = docs.select("doc_id", "text")
    signed = materialize(map_texts(docs, lambda: _signatures,
                                   "doc_id bigint, same binary, bands array<bigint>, size bigint"))
    texts = signed.groupBy("same").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"),
                                      F.first("size").alias("size"))
    members = materialize(texts.select("first", "size", F.explode("bands").alias("band")))
    hubs = materialize(members.groupBy("band").agg(
        F.count("*").alias("n"), F.min("first").alias("least"), F.max("first").alias("largest"),
        F.min_by("first", F.xxhash64("first", "band")).alias("random")).filter("n > 1"))
    near = members.join(hubs, "band")
    pairs = materialize(near.filter(F.col("first") != F.col("least"))
                            .select(F.col("least").alias("src"), F.col("first").alias("dst")).distinct())
    links = materialize(verified(docs, pairs))
    classes = connected_components(links)
    label = lambda name: classes.select(F.col("id").alias(name), F.col("component_id").alias(f"{name}_class"))
    more = (near.select(F.col("first").alias("src"), F.explode(F.array("random", "largest")).alias("dst"))
                .filter(F.col("src") != F.col("dst"))
                .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
                .join(label("src"), "src", "left").join(label("dst"), "dst", "left")
                .filter(F.coalesce("src_class", "src") != F.coalesce("dst_class", "dst"))
                .select("src", "dst").join(pairs, ["src", "dst"], "left_anti"))
    found = materialize(verified(docs, materialize(more)))
    if not found.isEmpty():
        links = links.union(found)
        classes = connected_components(links)
    # the hubs of a band of three are all its texts
    larger = (members.join(hubs.filter("n > 3").select("band"), "band")
                     .join(classes.select(F.col("id").alias("first"), "component_id"), "first", "left")
                     .select("band", "first", "size", F.coalesce("component_id", "first").alias("class")))
    found = materialize(remaining_links(docs, materialize(larger)))
    if not found.isEmpty():
        classes = connected_components(links.union(found))
    first = texts.select("same", "first").join(classes, F.col("first") == F.col("id"), "left").select(
        "same", F.coalesce("component_id", "first").alias("class_id"))
    return signed.select("doc_id", "same").join(first, "same").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest doc_id."""
    extra = near_duplicate_classes(docs).filter(F.col("doc_id") != F.col("class_id")).select("doc_id")
    return docs.join(broadcast_if_small(materialize(extra)), "doc_id", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """``near_duplicate_classes`` of the ``documents`` table."""
    return near_duplicate_classes(read_table(spark, folder, "documents", "doc_id", "text"))
