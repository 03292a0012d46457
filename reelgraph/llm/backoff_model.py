"""Stupid-backoff language-model scores, computed relationally.

A word that the corpus holds after the word before it scores their pair's share among
the pairs with the same first word.  Any other word backs off to ``BACKOFF`` times its
own share of all words.  The first word of a text follows a start mark.

``score_against`` scores texts under the counts of another corpus.  ``score_documents``
scores a corpus under its own counts, where every pair is known and no word backs off.
So a text's score is a sum of logarithms, one for each of its pairs and one for each
first word, and these keys cross the network only once: they are dealt by hash range,
packed in sorted order, and each range is counted and looked up where it arrives.  Each
text's sums return to one place in the same way.  The few keys that make up much of the corpus would fill their ranges; they are counted
beforehand and looked up inside the tasks that read the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.batches import slices
from reelgraph.llm.word_hash import lower_bytes, mix, word_hashes
from reelgraph.operators.joins import broadcast_if_small
from reelgraph.sources.tables import read_table

BACKOFF = 0.4
PLACES = 1 << 20     # words that a task handles at once
RANGE = 1 << 21      # keys in one hash range, about
FREQUENT = 20_000    # a key is frequent if it is one in so many of the words that a task handles
_U = np.uint64
_START = _U(1)       # stands before the first word
_NO_ID = -(1 << 63)  # stands for a null doc_id inside the tasks


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(doc_ids, index into them, word, word before it) of about ``PLACES`` words at a time.

    Each text is in doc_ids, also one without words; a very long one is in several chunks.
    """
    held, places, rows = [], 0, 0

    def joined():
        ids, *columns = (np.concatenate(c) for c in zip(*held))
        for at in range(0, max(len(columns[0]), 1), PLACES):
            yield ids, *(c[at:at + PLACES] for c in columns)

    for batch in slices(batches):
        raws = [lower_bytes(t or "") for t in batch.column(1).to_pylist()]
        words, starts = word_hashes(b"\n".join(raws))
        text = np.searchsorted(np.cumsum([len(r) + 1 for r in raws]), starts, "right")
        before = np.concatenate([[_START], words[:-1]])[:len(words)]
        before[np.flatnonzero(np.diff(text, prepend=-1))] = _START
        held.append((batch.column(0).fill_null(_NO_ID).to_numpy(), text + rows, words, before))
        places, rows = places + len(words), rows + batch.num_rows
        if places >= PLACES:
            yield from joined()
            held, places, rows = [], 0, 0
    if held:
        yield from joined()


def _keys(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Keys of the pairs, which are odd, and then of their first words, which are even."""
    first = mix(before)
    return np.concatenate([mix(first + words) | _U(1), first & ~_U(1)])


def _logs(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """What each place of a key adds to its text: a pair's count is divided by its first word's."""
    return np.where(keys & _U(1), 1.0, -1.0) * np.log(n)


def _frequent_keys(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Frequent keys in order, their exact counts, and the number of words in the corpus.

    A key that makes up one in ``FREQUENT`` of all words does so in some chunk, which
    reports it.  Which keys are frequent changes no score, only where it is worked out.
    """
    def report(batches):
        for _, _, words, before in _chunks(batches):
            keys, n = np.unique(_keys(words, before), return_counts=True)
            often = n * FREQUENT >= len(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(keys[often].view(np.int64), 0)), pa.array(np.append(n[often], len(words)))],
                ["key", "n"])

    found = (texts.mapInArrow(report, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
                  .orderBy(F.desc("n"), "key").limit(2 * FREQUENT + 1).toArrow())
    keys, n = found["key"].to_numpy().view(np.uint64), found["n"].to_numpy()
    total = int(n[keys == 0].sum())
    keys = np.sort(keys[keys != 0])
    if not len(keys):
        return keys, keys.astype(np.int64), total

    def count(batches):
        counts = np.zeros(len(keys), np.int64)
        for _, _, words, before in _chunks(batches):
            own = _keys(words, before)
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            counts += np.bincount(at[keys[at] == own], minlength=len(keys))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(keys))), pa.array(counts)], ["at", "n"])

    exact = texts.mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    return keys, exact["n"].to_numpy()[np.argsort(exact["at"].to_numpy())], total


def _pack(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: alike bytes side by side compress well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _binary_rows(rows: list[tuple], names: list[str]) -> pa.Table:
    fields = [(names[0], pa.int32()), *((name, pa.binary()) for name in names[1:])]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table([pa.array(c, t) for c, (_, t) in zip(columns, fields)], pa.schema(fields))


def score_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_words and the mean log probability of a word, for every doc_id.

    Documents without words, null texts too, have a null score; rows that share a doc_id,
    or have none, are scored together.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    frequent, counts, total = _frequent_keys(texts)
    known = _logs(frequent, counts)
    ranges = 2 * total // RANGE + 1
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def deal(batches):
        """Per chunk a row for each hash range, with its keys and their documents, and one row with
        the documents' words and the sums over their frequent keys."""
        for ids, text, words, before in _chunks(batches):
            keys, place = _keys(words, before), np.concatenate([text, text])
            n_words, sums = np.bincount(text, minlength=len(ids)), np.zeros(len(ids))
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
                found = frequent[at] == keys
                sums = np.bincount(place[found], known[at[found]], len(ids))
                keys, place = keys[~found], place[~found]
            order = np.argsort(keys)
            keys, owners = keys[order], ids[place[order]]
            cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
            own = int(mix(ids[:1].astype(np.uint64))[0] % _U(ranges))
            rows = [(own, None, _pack(ids), _pack(n_words), _pack(sums))]
            rows += [(i, _pack(np.diff(keys[a:b], prepend=_U(0))), _pack(owners[a:b]), None, None)
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield from _binary_rows(rows, ["range", "keys", "ids", "n_words", "sums"]).to_batches()

    def score(table: pa.Table) -> pa.Table:
        """Counts one range of keys, and sends what they add to each text on to the range of its doc_id."""
        keys, owners, out = [], [], []
        for _, packed, ids, n_words, sums in zip(*(c.to_pylist() for c in table.columns)):
            if packed is None:
                out.append((_unpack(ids, np.int64), _unpack(n_words, np.int64), _unpack(sums, np.float64)))
            else:
                keys.append(np.cumsum(_unpack(packed, np.uint64), dtype=np.uint64))
                owners.append(_unpack(ids, np.int64))
        if keys:
            different, at, n = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
            again = n[at] > 1  # the logarithm of one adds nothing
            ids, owner = np.unique(np.concatenate(owners)[again], return_inverse=True)
            out.append((ids, np.zeros(len(ids), np.int64), np.bincount(owner, _logs(different, n)[at[again]], len(ids))))
        columns = [np.concatenate(c) for c in zip(*out)]
        spread = mix(columns[0].view(np.uint64))
        order = np.argsort(spread)
        cuts = np.concatenate([[0], np.searchsorted(spread[order], edges), [len(order)]])
        rows = [(i, *(_pack(c[order[a:b]]) for c in columns)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return _binary_rows(rows, ["range", "ids", "n_words", "sums"])

    def mean(table: pa.Table) -> pa.Table:
        ids, n_words, sums = (np.concatenate([_unpack(x, kind) for x in table[name].to_pylist()])
                              for name, kind in (("ids", np.int64), ("n_words", np.int64), ("sums", np.float64)))
        ids, at = np.unique(ids, return_inverse=True)
        n_words = np.bincount(at, n_words).astype(np.int64)
        means = np.bincount(at, sums) / np.maximum(n_words, 1)
        return pa.table([pa.array(ids, mask=ids == _NO_ID), n_words, pa.array(means, mask=n_words == 0)],
                        ["doc_id", "n_words", "mean_log_p"])

    dealt = texts.mapInArrow(deal, "range int, keys binary, ids binary, n_words binary, sums binary")
    sums = dealt.groupBy("range").applyInArrow(score, "range int, ids binary, n_words binary, sums binary")
    return sums.groupBy("range").applyInArrow(mean, "doc_id bigint, n_words bigint, mean_log_p double")


def _means(sums: DataFrame) -> DataFrame:
    n_words = F.sum("n_words")
    return sums.groupBy("doc_id").agg(
        n_words.alias("n_words"), F.when(n_words > 0, F.sum("sum") / n_words).alias("mean_log_p"))


def _pairs(docs: DataFrame) -> DataFrame:
    """doc_id, first, last and n: how often each text holds each pair.  A text without words has a row of nulls."""
    def run(batches):
        for ids, text, words, before in _chunks(batches):
            bare = np.setdiff1d(np.arange(len(ids)), text)
            column = lambda x: pa.concat_arrays([pa.array(x.view(np.int64)), pa.nulls(len(bare), pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[np.concatenate([text, bare]).astype(np.int64)]), column(before), column(words)],
                ["doc_id", "first", "last"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, first bigint, last bigint")
    return rows.groupBy("doc_id", "first", "last").agg(F.count("last").alias("n"))


def score_against(docs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Like ``score_documents``, under the counts of ``corpus``, which has the same columns.

    A word that the corpus lacks counts as if it had been there once.
    """
    pairs = _pairs(corpus).filter("n > 0").groupBy("first", "last").agg(F.sum("n").alias("n_pair"))
    firsts = pairs.groupBy("first").agg(F.sum("n_pair").alias("n_first"))
    lasts = pairs.groupBy("last").agg(F.sum("n_pair").alias("n_last"))
    total = lasts.agg(F.sum("n_last")).first()[0] or 1
    seen = F.log(F.col("n_pair") / F.col("n_first"))
    backed_off = F.log(F.coalesce("n_last", F.lit(1)) / F.lit(total)) + math.log(BACKOFF)
    scored = (_pairs(docs).join(pairs, ["first", "last"], "left")
                          .join(broadcast_if_small(firsts), "first", "left")
                          .join(broadcast_if_small(lasts), "last", "left"))
    return _means(scored.select(F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), F.col("n").alias("n_words"),
                                (F.col("n") * F.coalesce(seen, backed_off)).alias("sum")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """``score_documents`` of the ``documents`` table under its own counts."""
    return score_documents(read_table(spark, folder, "documents", "doc_id", "text"))
