"""Packing of documents into training sequences: concatenate and cut.

All documents, each followed by an end token, form one stream of tokens that is cut every
``LENGTH`` tokens, so only the last sequence can be short.  The first pass encodes every
document once and notes how many tokens come before it in its partition.  Prefix sums over
the partitions' totals, one row per partition, then give each document its place in the
whole stream, and the second pass cuts it there.  No document is shuffled.

Token ids are binary, four bytes each, the lowest first.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgraph.llm.batches import slices, store
from reelgraph.sources.tables import read_table

LENGTH = 1024
END = 0                  # id after each document
TOKENIZER = "byte_bpe_50k.json"
STRETCH = 1 << 20        # characters of a long text that are cut into pieces at once
CACHED = 400_000         # pieces of at most CACHED_LENGTH characters in each of two generations
CACHED_LENGTH = 24

_SPACES = "\t-\r \x85\xa0\u1680\u180e\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "A-Za-z\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5"    # kana and Chinese characters too
_MARKS = "\u3001\u3002\uff01\uff08\uff09\uff0c\uff1a\uff1b\uff1f"
#: Pieces that the tokenizer never joins: white space goes with what follows it, and letters
#: end before a mark.  Encoded one by one they give the ids of the whole text.
_PIECE = re.compile(f"[{_SPACES}]*(?:[{_LETTERS}]++(?![^\\x00-\\x7f{_MARKS}])|[^{_SPACES}]+)|[{_SPACES}]+")
_GAP = re.compile(f"(?<=[^{_SPACES}])(?=[{_SPACES}])")


def _stretches(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > STRETCH and (gap := _GAP.search(text, at + STRETCH)):
        yield text[at:gap.start()]
        at = gap.start()
    yield text[at:]


class Encoder:
    """Token ids of texts, as the tokenizers library gives them; frequent pieces are encoded once."""

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"     # Spark's tasks use the cores already
        self.tokenizer = Tokenizer.from_str(model)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}       # filled before ``known``; what is used again moves over

    def _encode(self, pieces: list[str]) -> bytes:
        known, older, new = self.known, self.older, []
        for piece in set(pieces):
            if piece not in known:
                if piece in older:
                    known[piece] = older[piece]
                else:
                    new.append(piece)
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[piece] = array("I", found.ids).tobytes()
        ids = b"".join([known[p] for p in pieces])
        for piece in new:
            if len(piece) > CACHED_LENGTH:
                del known[piece]
        if len(known) > CACHED:
            self.older, self.known = known, {}
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        return [b"".join(self._encode(_PIECE.findall(part)) for part in _stretches(t)) for t in texts]


@lru_cache(maxsize=1)
def encoder(model: str) -> Encoder:
    """The encoder of this Python process, so that later tasks find the pieces of earlier ones."""
    return Encoder(model)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's file, by default from the folder in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: str, end: int = END) -> DataFrame:
    """doc_id, ids, the partition and how many tokens come before the document there.

    The result is written, so that places in the stream stay as they are.
    """
    def run(batches):
        part, before, last = TaskContext.get().partitionId(), 0, array("I", [end]).tobytes()
        for batch in slices(batches):
            ids = [i + last for i in encoder(model).encode([t or "" for t in batch.column(1).to_pylist()])]
            places = []
            for i in ids:
                places.append(before)
                before += len(i) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array([part] * len(ids), pa.int32()),
                 pa.array(places, pa.int64())], ["doc_id", "ids", "part", "before"])

    return store(docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids binary, part int, before bigint"),
                 "token_packing")


def pack(encoded: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per piece of a document: where it begins in the document and in its sequence."""
    n = F.octet_length("ids") / 4
    totals = encoded.groupBy("part").agg(F.max(F.col("before") + n).cast("bigint").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)     # one row per partition
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    placed = encoded.join(F.broadcast(offsets), "part").select(
        "doc_id", "ids", n.cast("bigint").alias("doc_tokens"), (F.col("offset") + F.col("before")).alias("begin"))
    begin, end = F.col("begin"), F.col("begin") + F.col("doc_tokens")

    def piece(sequence):
        low = F.greatest(begin, sequence * length)
        high = F.least(end, (sequence + 1) * length)
        return F.struct(
            (low - begin).alias("start"), (high - low).alias("length"), sequence.alias("sequence_id"),
            (low - sequence * length).alias("offset"),
            F.substring("ids", (4 * (low - begin) + 1).cast("int"), (4 * (high - low)).cast("int")).alias("ids"))

    whole = lambda place: F.floor(place / length).cast("bigint")
    pieces = F.transform(F.sequence(whole(begin), whole(end - 1)), piece)
    return placed.select("doc_id", "doc_tokens", F.inline(pieces))


def pack_documents(docs: DataFrame, model: str, length: int = LENGTH) -> DataFrame:
    """``pack`` of the documents' tokens: doc_id, doc_tokens, start, length, sequence_id, offset and ids.

    Null and empty texts have the end token only; repeated rows are packed each time; an
    empty table gives no rows.
    """
    return pack(encode_documents(docs, model), length)


def sequences(pieces: DataFrame, length: int = LENGTH, padding: int = END) -> DataFrame:
    """The sequences themselves: ids, number of tokens and the boundaries of the documents within.

    A sequence that is short is padded to ``length``, unless its own length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids")))
    out = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
    missing = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(length - F.col("n_tokens")).cast("int")
    pad = F.unhex(F.repeat(F.lit(padding.to_bytes(4, "little").hex()), missing))
    ids = F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"]))
    return out.select("sequence_id", "n_tokens", F.concat(ids, pad).alias("ids"),
                      F.transform("parts", lambda p: p.dropFields("ids")).alias("boundaries"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every row of ``documents`` lies, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents", "doc_id", "text"), read_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
