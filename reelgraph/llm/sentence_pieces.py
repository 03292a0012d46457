"""SentencePiece encoding with byte spans, and decoding.

The text first passes the model's compiled character map: at each place the
longest matching prefix is replaced, and the place is recorded, so that every
piece can be projected back to the bytes of the original text.  The normalised
text is then cut before each space.  No piece of these vocabularies reaches over
such a cut, so the library encodes each different word once per task and the ids
equal those of the whole text.

The model must fall back to bytes for unknown characters.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache
from sys import getsizeof

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from reelgraph.llm.batches import map_texts
from reelgraph.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Bytes of words and their ids that a Python process remembers.
REMEMBERED = 48 << 20


def _fields(message: bytes) -> dict[int, int | bytes]:
    """The last value of each field of a protobuf message."""
    found, at = {}, 0

    def number():
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            found[tag >> 3] = number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            found[tag >> 3] = message[at:at + size]
            at += size
    return found


class CharacterMap:
    """Longest-prefix replacement through a compiled character map.

    The map is a double-array trie over UTF-8 bytes, after its size in bytes, and
    the zero-ended replacements that its leaves point into.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """(length, replacement) of the longest entry that starts at byte ``at``."""
        units, found = self.units, None
        offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node = offset(units[0])
        for k in range(at, len(text)):
            node ^= text[k]
            unit = units[node]
            if unit & 0x800000FF != text[k]:
                break
            node ^= offset(unit)
            if unit >> 8 & 1:
                found = k + 1 - at, units[node] & 0x7FFFFFFF
        if found:
            return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]

    def apply(self, text: str) -> list[tuple[str, int]]:
        """The pieces that replace the text in turn, each with the bytes it stands for."""
        raw, at, out = text.encode(), 0, []
        while at < len(raw):
            match = self.longest(raw, at)
            if not match:
                size = 1 + (raw[at] >= 0xC0) + (raw[at] >= 0xE0) + (raw[at] >= 0xF0)
                match = size, raw[at:at + size]
            out.append((match[1].decode(), match[0]))
            at += match[0]
        return out


class SpanEncoder:
    """Encodes texts into ids with their byte spans, and decodes ids."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        is_byte = [self.model.is_byte(i) for i in range(size)]
        if not any(is_byte) or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("the model must have byte pieces and no piece that reaches over a space")
        self.width = np.array([1 if b else len(p.replace(SPACE, " ").encode()) for p, b in zip(pieces, is_byte)])
        self.space = self.model.piece_to_id(SPACE)
        rules = _fields(_fields(model).get(3, b""))
        self.map = CharacterMap(rules[2]) if rules.get(2) else None
        self.prefix, self.trim = rules.get(3, 1), rules.get(4, 1)
        self.known: dict[str, bytes] = {}
        self.held = 0

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The text with plain spaces, and for each of its bytes (and its end) the
        original byte it comes from; None if they are the same."""
        if not self.map and not self.trim and SPACE not in text:
            return text, None
        parts = self.map.apply(text) if self.map else [(c, len(c.encode())) for c in text]
        out, source, at = [], [], 0
        for part, size in parts:
            for c in part.replace(SPACE, " "):
                if not (self.trim and c == " " and (not out or out[-1] == " ")):
                    out.append(c)
                    source += [at] * len(c.encode())
            at += size
        while self.trim and out and out[-1] == " ":
            out.pop()
            at = source.pop()
        return "".join(out), np.array(source + [at])

    def _learn(self, words: set[str]) -> None:
        """Encode new words; each begins with the space that the library adds by itself.

        What was known before is forgotten once it takes too much room: texts without
        spaces are one long word each."""
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        new = [w for w in words if w not in self.known]
        for word, ids in zip(new, self.model.encode([w[1:] for w in new], num_threads=1)):
            self.known[word] = packed = np.array(ids if word != " " else [self.space], np.int32).tobytes()
            self.held += getsizeof(word) + getsizeof(packed) + 100  # and the place in the table

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids and, one more than ids, the byte edges: piece i covers
        the original bytes from edge i to edge i + 1."""
        normal = [self.normalise(t) for t in texts]
        words = [re.findall(" +[^ ]*", " " + t if self.prefix or t[:1] != " " else t) if t else []
                 for t, _ in normal]
        out = []
        for (text, source), own in zip(normal, words):
            try:
                packed = b"".join(map(self.known.__getitem__, own))
            except KeyError:
                self._learn(set(own))
                packed = b"".join(map(self.known.__getitem__, own))
            ids = np.frombuffer(packed, np.int32)
            edges = np.zeros(len(ids) + 1, np.int64)
            np.cumsum(self.width[ids], out=edges[1:])
            edges[1:] -= 1  # the added space has no byte in the text
            out.append((ids, edges if source is None else source[edges]))
        return out

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> SpanEncoder:
    """One encoder per Python process, so later tasks know the words of earlier ones."""
    return SpanEncoder(model)


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; by default from the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, token_ids and the byte ``edges`` of the pieces, a row for each row of ``docs``.

    Null and empty texts have no ids and the single edge 0.
    """
    def make():
        encoder = _encoder(model)

        def run(keys, texts):
            found = encoder.encode(texts)
            return keys, [ids for ids, _ in found], [edges for _, edges in found]
        return run

    return map_texts(docs, make, "doc_id bigint, token_ids array<int>, edges array<bigint>")


def round_trip_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row of ``docs``: the number of ids, the SHA-256 of the ids in decimal with commas
    between them, the SHA-256 of the decoded text, and whether the last edge is the text's end."""
    def make():
        encoder = _encoder(model)
        decimal = [str(i) for i in range(len(encoder.width))]
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

        def run(keys, texts):
            columns = keys, [], [], [], []
            for text, (ids, edges) in zip(texts, encoder.encode(texts)):
                plain = ids.tolist()
                columns[1].append(len(plain))
                columns[2].append(sha(",".join(map(decimal.__getitem__, plain))))
                columns[3].append(sha(encoder.model.decode(plain) if plain else ""))
                columns[4].append(int(edges[-1]) == len(text.encode()))
            return columns
        return run

    return map_texts(docs, make, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, "
                                 "spans_cover_text boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """``round_trip_digests`` of the ``documents`` table."""
    return round_trip_digests(read_table(spark, folder, "documents", "doc_id", "text"), read_model())
